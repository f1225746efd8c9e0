"""Read a directory of exported Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from changeflow import schemas
from changeflow.filesystem import FileSystem, escape_glob

TABLE_SCHEMAS = {
    "raw_events": schemas.EVENT_SCHEMA,
    "feed_lines": schemas.FEED_LINE_SCHEMA,
    "change_events": schemas.DELIVERY_SCHEMA,
    "counter_keys": schemas.COUNTER_LISTING_SCHEMA,
    "board_scores": schemas.LEADERBOARD_LISTING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported event table."""
    return read_table(spark, data_dir, "raw_events")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded but unvalidated deliveries."""
    return read_table(spark, data_dir, "change_events")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured feed lines."""
    return read_table(spark, data_dir, "feed_lines")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest file first.

    Without a limit, each micro-batch includes all unprocessed files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{escape_glob(parent_dir)}{separator}{{{escape_glob(file_name)}}}"
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **limits: int | None
) -> DataFrame:
    """Replay an exported table as a stream, passing the batch `limits` to `stream_parquet`."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], **limits
    )
