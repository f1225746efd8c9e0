"""Inspect stored events directly or with ad hoc SQL."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.schemas import ABUSE_FILTER_LOG_TYPE


def preview_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return up to `limit` arbitrary events, scanning only as much of the table as needed."""
    return events.limit(limit)


def inspect_log_events(
    events: DataFrame, log_type: str = ABUSE_FILTER_LOG_TYPE
) -> DataFrame:
    """Return all events of the given log type, newest first.

    A global sort reads its input twice, so the few matching rows are repartitioned first to avoid
    a second table scan.
    """
    log_events = events.filter(F.col("log_type") == log_type).repartition("id")
    return log_events.orderBy(F.desc("dt"), "id")


def query_events(
    events: DataFrame,
    statement: str,
    parameters: Sequence[Any] | Mapping[str, Any] = (),
) -> DataFrame:
    """Run a SQL query with `events` exposed as `raw_events`.

    Pass a sequence for positional `?` markers or a mapping for named `:name` markers. Spark binds
    parameters after parsing, so their values cannot inject SQL. `raw_events` is a common table
    expression, which leaves the session's views untouched and restricts the statement to queries.
    """
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return events.sparkSession.sql(
        "WITH raw_events AS (SELECT * FROM {events}) (\n" + query + "\n)",
        sql_args,
        events=events,
    )
