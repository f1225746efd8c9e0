"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from changeflow.filesystem import FileSystem
from changeflow.session import (
    WRITER_SETTINGS,
    rebind_to_session,
    create_isolated_session,
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only local mode, where all executors run on one machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/changeflow/{label}-{uuid.uuid4().hex}"


class Scratch:
    """Truncates lineage by writing DataFrames to Parquet under the shared directory.

    Unlike an RDD checkpoint, Parquet provides size statistics and column pruning, so Spark can
    optimize downstream joins. Writes run in an isolated session configured with `settings`.
    """

    def __init__(
        self, spark: SparkSession, label: str, settings: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._writer = create_isolated_session(
            spark, WRITER_SETTINGS | dict(settings or {})
        )
        self._folder = new_folder(spark, label)
        self._paths: dict[DataFrame, str] = {}

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly write `rows` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rebind_to_session(self._writer, rows).write.parquet(path)
        saved_df = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[saved_df] = path
        return saved_df

    def save_measuring(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Save `rows` and collect aggregate metrics during the write, avoiding a second pass."""
        observation = Observation()
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        # An Observation only receives metrics from queries that run in its own session.
        saved_df = self.save(
            rebind_to_session(self._writer, rows).observe(observation, *metric_exprs)
        )
        return saved_df, observation.get

    def release(self, saved_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `save`. It must not be read again."""
        FileSystem(self._spark, self._folder).remove(self._paths.pop(saved_df))

    def release_all_but(self, *retained_dfs: DataFrame) -> None:
        """Release all saved DataFrames except `retained_dfs`, which the final result depends on."""
        for saved_df in self._paths.keys() - retained_dfs:
            self.release(saved_df)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        """Delete the scratch directory and everything saved in it."""
        FileSystem(self._spark, self._folder).remove(self._folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
