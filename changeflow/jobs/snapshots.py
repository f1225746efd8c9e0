"""Publish dashboard snapshots and console reports, atomically overwriting the previous version."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import reports, store_health
from changeflow.stores.layouts import Table
from changeflow.stores.store import Store

log = logging.getLogger(__name__)

HISTORY_DASHBOARD = Table(
    "history_dashboard", "chart string, item string, measure string, value double"
)
HISTORY_REPORT = Table(
    "history_report",
    "report string, position int, minute_ts timestamp, label string, measure string, value double",
)
REALTIME_DASHBOARD = Table(
    "realtime_dashboard", "section string, item string, value double"
)
REALTIME_REPORT = Table(
    "realtime_report", "scope string, section string, item string, value double"
)
MALFORMED_KEYS = Table("malformed_keys", "store string, entry_key string")


def _write_snapshot(store: Store, table: Table, df: DataFrame) -> DataFrame:
    store.commit(store.overwrite(table, df))
    return store.read(table)


def refresh_history_dashboard(
    store: Store,
    events: DataFrame,
    as_of: datetime | None = None,
    window_hours: float = 1,
    limit: int = 10,
    user_type: str | None = "all",
) -> DataFrame:
    """Write the six history charts for the given `as_of` time and dashboard filters."""
    charts = reports.history_dashboard(events, as_of, window_hours, limit, user_type)
    return _write_snapshot(store, HISTORY_DASHBOARD, charts)


def write_history_report(
    store: Store, events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Write the first rows of each of the eight standard analytics queries."""
    return _write_snapshot(
        store, HISTORY_REPORT, reports.history_console(events, as_of)
    )


def refresh_realtime_dashboard(
    store: Store, counters: DataFrame, boards: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Write the realtime dashboard: rolling totals, top users and the spike score."""
    return _write_snapshot(
        store,
        REALTIME_DASHBOARD,
        reports.build_realtime_dashboard(counters, boards, as_of),
    )


def write_realtime_report(
    store: Store,
    counters: DataFrame,
    boards: DataFrame,
    as_of: datetime | None = None,
    scopes: Iterable[str] = reports.SCOPES,
) -> DataFrame:
    """Write the counters and top users for each scope. An unknown scope raises an error."""
    report = reports.build_realtime_console_report(counters, boards, as_of, scopes)
    return _write_snapshot(store, REALTIME_REPORT, report)


def audit_counter_store(
    store: Store, counters: DataFrame, boards: DataFrame
) -> DataFrame:
    """Write keys that match no known format to `MALFORMED_KEYS`, and audit the valid keys."""
    malformed_df = _write_snapshot(
        store, MALFORMED_KEYS, store_health.find_malformed_keys(counters, boards)
    )
    if n_malformed := malformed_df.count():
        log.warning(
            "skipped %d malformed keys; see the table %s",
            n_malformed,
            MALFORMED_KEYS.name,
        )
    return store_health.audit_counters(counters, boards)


def sort_for_display(report: DataFrame) -> DataFrame:
    """Sort a realtime or closing report for display: counters by name, top users by score."""
    score = F.when(F.col("section") == "top_user", F.col("value"))
    return report.orderBy("scope", "section", score.desc(), "item")
