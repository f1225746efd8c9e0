"""Read captured Server-Sent Events from a directory of UTF-8 files named in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file metadata. Lines have no timestamp, so `received_at` is the file's mtime."""
    return text_df.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.make_valid_utf8("value").alias("line"),
    )


def read_capture(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Read all lines of a capture, using LF as the only line separator."""
    return _with_file_metadata(spark.read.text(str(capture_dir), lineSep="\n"))


def stream_capture(
    spark: SparkSession, capture_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from completed capture files as they are moved into `capture_dir`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(str(capture_dir), lineSep="\n"))
