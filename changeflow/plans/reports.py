"""Plans that write dashboard snapshots and console reports and read them back."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs import snapshots
from changeflow.operators.reports import SCOPES
from changeflow.plans import EXPORTED_AT, create_store
from changeflow.sources.tables import read_events, read_table


def _read_deduplicated_listings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read and deduplicate the exported counters and leaderboards, which may repeat entries."""
    tables = (
        read_table(spark, data_dir, name) for name in ("counter_keys", "board_scores")
    )
    return [df.drop("expires_at").distinct() for df in tables]


def history_dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    window_hours: float = 1,
    limit: int = 10,
    user_type: str | None = "all",
) -> DataFrame:
    """Refresh and return the data for the dashboard's six history charts."""
    return snapshots.refresh_history_dashboard(
        create_store(spark),
        read_events(spark, data_dir),
        as_of,
        window_hours,
        limit,
        user_type,
    )


def history_console_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Write and return the first 20 rows of each of the eight standard history reports."""
    return snapshots.write_history_report(
        create_store(spark), read_events(spark, data_dir), as_of
    )


def realtime_dashboard_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Refresh and return the data for the dashboard's real-time section."""
    counters, leaderboards = _read_deduplicated_listings(spark, data_dir)
    return snapshots.refresh_realtime_dashboard(
        create_store(spark), counters, leaderboards, as_of
    )


def realtime_console_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORTED_AT,
    scopes: Iterable[str] = SCOPES,
) -> DataFrame:
    """Report counters, top users and the spike score for the given scopes (today, 5m, 1h, all)."""
    counters, leaderboards = _read_deduplicated_listings(spark, data_dir)
    return snapshots.write_realtime_report(
        create_store(spark), counters, leaderboards, as_of, scopes
    )
