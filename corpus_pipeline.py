"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. The first stage drops null and empty texts, along with
anything else that fails the quality rules, and the second drops duplicate rows. Each stage can also
run on its own, handling edge cases as its operator does. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import queries
from changeflow.llm.corpus import WORD_PATTERN
from changeflow.llm.decontamination import drop_contaminated
from changeflow.llm.quality import apply_quality_rules
from changeflow.llm.simhash import drop_near_duplicates
from changeflow.llm.substring_dedup import remove_repeated_passages
from changeflow.scratch import Scratch


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Pack all input columns into a `row` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return apply_quality_rules(_pack_input_columns(docs)).filter("kept").select("row.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, dropping documents this leaves empty."""
    deduped = remove_repeated_passages(_pack_input_columns(docs), min_words=13)
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    return (
        deduped.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, queries.read_benchmark(spark, sf_dir))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode each document with BPE dropout and verify that it decodes to the original text."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.release_all_but(docs)
    return docs
