"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel value for a null `doc_id`.
MAX_DOC_ID = 2**63 - 1

# Composite key that identifies a document in tables that do not include its text.
DOC_KEY = ("doc_id", "text_hash")

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions for the `DOC_KEY` columns, which are never null."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return [doc_id.alias("doc_id"), F.hash(text_or_empty()).alias("text_hash")]


def restore_nullable_id(name: str) -> Column:
    """Convert the `MAX_DOC_ID` sentinel in an id column back to null."""
    return F.nullif(F.col(name), F.lit(MAX_DOC_ID)).alias(name)


def split_words(text: Column) -> Column:
    """Tokenize text into `WORD_PATTERN` words.

    Splitting on a single character is cheaper than matching each word with the regex.
    """
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_ngrams(words: Column, width: int) -> Column:
    """Return the n-grams of `width` words as structs. Shorter input yields one, null-padded."""
    count = F.greatest(F.size(words) - (width - 1), F.lit(1))
    return F.arrays_zip(
        *(F.slice(words, i + 1, count).alias(f"w{i}") for i in range(width))
    )


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = "_added"
    while name in existing_names:
        name = f"_{name}"
    return name


def _flatten_struct(
    df: DataFrame, name: str, exclude: tuple[str, ...] = ()
) -> DataFrame:
    fields = (field for field in df.schema[name].dataType.names if field not in exclude)
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = _unused_column_name(df)
    return _flatten_struct(df.withColumn(temp_col, struct), temp_col)


def join_on_doc_key(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join documents to per-document attributes on `DOC_KEY`, avoiding ambiguous column names."""
    temp_col = _unused_column_name(docs)
    packed = attributes.select(F.struct("*").alias(temp_col))
    join_conditions = [
        column == F.col(temp_col)[key] for key, column in zip(DOC_KEY, key_columns())
    ]
    joined = docs.join(packed, join_conditions, how)
    return (
        _flatten_struct(joined, temp_col, DOC_KEY)
        if temp_col in joined.columns
        else joined
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent `[start, end)` spans into sorted `spans`."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("opens").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", run_id)
        .groupBy(*DOC_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def join_spans(docs: DataFrame, merged_spans: DataFrame, how: str) -> DataFrame:
    """Join documents to their spans with a shuffle hash join.

    Spans grow with the corpus, so they aren't broadcast, and a hash join avoids sorting the text.
    """
    return join_on_doc_key(docs, merged_spans.hint("shuffle_hash"), how)


def with_removed_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add `removed_spans` from a materialized `merge_spans` result, or an empty array if none."""
    spans = F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    joined = join_spans(
        docs, merged_spans.withColumnRenamed("spans", "removed_spans"), "left"
    )
    return joined.withColumn("removed_spans", spans)


def covered_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def concat_outside_spans(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Concatenate `slice_fn(1-based position, length)` over the ranges not covered by `spans`."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, size.cast("long"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: slice_fn((start + 1).cast("int"), (end - start).cast("int")),
    )
    return F.concat_ws("", parts)
