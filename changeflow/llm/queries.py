"""Predefined queries that run each operator on a directory of `documents` and `benchmark` tables.

For operators that produce text or files, the query reports sizes and digests, which is enough to
compare two runs. Tokenizer files are loaded from `tokenizer_dir`, by default `TOKENIZER_DIR`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once
from changeflow.llm import quality
from changeflow.llm.corpus import with_struct_fields, text_or_empty, split_words
from changeflow.llm.decontamination import find_contamination
from changeflow.llm.license_templates import KEY_PHRASES
from changeflow.llm.licenses import scan_licenses
from changeflow.llm.merge_dropout import encode_pieces
from changeflow.llm.simhash import near_duplicate_groups
from changeflow.llm.substring_dedup import remove_repeated_passages
from changeflow.llm.suffix_dedup import remove_repeated_bytes
from changeflow.llm.token_counts import count_tokens
from changeflow.llm.token_shards import TokenShards, write_token_shards
from changeflow.llm.vocabulary import resolve_tokenizer_path
from changeflow.scratch import new_folder
from changeflow.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_QUALITY_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode with merge dropout and return `doc_id`, `ids`, `n_tokens` and a `round_trip` flag."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encode_pieces(docs, model_path).select(
        "doc_id", "ids", n_tokens, "round_trip"
    )


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with merge dropout, and check that it decodes to the original text."""
    return encode_and_verify(read_documents(spark, data_dir), tokenizer_dir)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to documents containing at least 80% of its five-word shingles."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules. `base_failed` flags documents that are too short or repetitive."""
    evaluated_df = quality.apply_quality_rules(
        read_documents(spark, data_dir), report=_QUALITY_SIGNALS
    )
    signals = {name: F.col(name) for name in _QUALITY_SIGNALS}
    base_failed = quality.TOO_SHORT.rejects(signals) | quality.REPEATED_PHRASES.rejects(
        signals
    )
    return evaluated_df.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, and report each document's counts and digest."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licences. The `base` columns cover key phrase matches only."""
    key_phrase_names = [template.name for template in KEY_PHRASES]
    base_findings = F.filter(
        "findings", lambda finding: finding.template.isin(key_phrase_names)
    )
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            F.concat_ws(",", F.sort_array(F.array_distinct("base.label"))).alias(
                "base_labels"
            ),
            F.concat_ws(",", "labels").alias("labels"),
            "score",
        )
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    counts_df = count_tokens(read_documents(spark, data_dir), model_path)
    return counts_df.select("doc_id", n_bytes, "n_tokens")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of four-word shingles, linking at Hamming distance <= 4."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards to the shared scratch directory, and summarize them."""
    output_dir = new_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_shards(
        read_documents(spark, data_dir), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    stored_df = TokenShards(spark, output_dir).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents, and report word counts and digests."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=13
    )
    summary = bind_once(
        split_words(text_or_empty()),
        lambda kept_words: F.struct(
            (F.size(kept_words) + F.col("n_removed")).alias("n_words"),
            F.sha2(F.concat_ws(" ", kept_words), 256).alias("kept_sha256"),
        ),
    )
    return with_struct_fields(deduplicated_df, summary).select(
        "doc_id", "n_words", "n_removed", "kept_sha256"
    )
