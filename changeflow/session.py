"""SparkSession helpers. Jobs that need their own configuration run in an isolated session."""

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Use RocksDB to keep unbounded streaming state, such as event ids, on disk instead of on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

WRITER_SETTINGS = {
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up shuffle files after each write; they are no longer needed and would fill the disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _ALLOW_DUPLICATE_JSON_KEYS: "true",
}

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the call site of every expression makes micro-batch planning much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An ingest batch generates more classes than the default limit of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone. Omit `master` to defer to `spark-submit`."""
    builder = SparkSession.builder.appName("changeflow").config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value.

    Spark only exposes this as a config of the session that executes the plan, so lazy operators
    that parse payloads must set it on the caller's session. The library changes no other config
    on that session.
    """
    spark.conf.set(_ALLOW_DUPLICATE_JSON_KEYS, "true")


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark` plus `settings`, leaving `spark` unchanged."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # getOrCreate() on an existing session also records configs that cannot be set at runtime.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return `df` bound to `spark`, so it is planned and executed with that session's config."""
    view_name = f"changeflow_{uuid.uuid4().hex}"
    # Dropping a view uncaches any identical plan, so add a no-op filter to make the plans differ.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
