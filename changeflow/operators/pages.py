"""Page-level revision analytics: reverts, edit wars, page state and patrol backlog."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import resolve_clock, seconds_between
from changeflow.functions.measures import sum_columns
from changeflow.operators.filters import filter_page_revisions
from changeflow.operators.ordering import with_previous_row
from changeflow.schemas import PAGE_KEY, require_columns


def with_previous_revision(revisions: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
    """Add `previous`, a struct from the page's previous revision, ordered by event time and id."""
    return with_previous_row(revisions, PAGE_KEY, ["dt", "id"], lag_cols)


def find_probable_reverts(events: DataFrame) -> DataFrame:
    """Find edits that exactly reverse the size change of a different user's preceding edit."""
    edits = filter_page_revisions(require_columns(events, "user"), ("edit",))
    length = F.col("length").cast("bigint")
    return (
        with_previous_revision(edits, ["id", "dt", "user", "length"])
        .filter((length != 0) & (length + F.col("previous.length") == 0))
        .filter(F.col("user") != F.col("previous.user"))
        .select(
            "id",
            *PAGE_KEY,
            "user",
            "length",
            F.col("previous.id").alias("undone_id"),
            F.col("previous.user").alias("undone_user"),
            seconds_between("previous.dt", "dt").alias("delay_seconds"),
        )
    )


def find_edit_wars(events: DataFrame) -> DataFrame:
    """Find pages where two users have reverted each other, with revert counts for each user."""
    first_user = F.least("user", "undone_user")
    return (
        find_probable_reverts(events)
        .groupBy(
            *PAGE_KEY,
            first_user.alias("first_user"),
            F.greatest("user", "undone_user").alias("second_user"),
        )
        .agg(
            F.count_if(F.col("user") == first_user).alias("reverts_by_first"),
            F.count_if(F.col("user") != first_user).alias("reverts_by_second"),
            F.min("delay_seconds").alias("fastest_seconds"),
        )
        .filter(F.least("reverts_by_first", "reverts_by_second") > 0)
    )


def merge_page_states(states: DataFrame) -> DataFrame:
    """Merge each page's partial states by summing the totals and keeping the latest revision."""
    revision_cols = ("last_id", "last_dt", "last_user", "last_patrolled")
    latest_revision = F.max_by(F.struct(*revision_cols), F.struct("last_dt", "last_id"))
    return (
        states.groupBy(*PAGE_KEY)
        .agg(*sum_columns("revisions", "net_length"), latest_revision.alias("latest"))
        .select(*PAGE_KEY, "revisions", "net_length", "latest.*")
    )


def page_states(events: DataFrame) -> DataFrame:
    """Return each page's totals and latest revision, ordered by event time and then id."""
    partial_states = filter_page_revisions(require_columns(events, "user")).select(
        *PAGE_KEY,
        F.lit(1).alias("revisions"),
        F.coalesce("length", F.lit(0)).alias("net_length"),
        *(
            F.col(name).alias(f"last_{name}")
            for name in ("id", "dt", "user", "patrolled")
        ),
    )
    return merge_page_states(partial_states)


def patrol_backlog(states: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count pages with an unpatrolled latest revision per wiki, broken down by age.

    `states` is the output of `page_states`. Pages whose latest revision has a null patrol flag
    are excluded.
    """
    as_of = resolve_clock(as_of)
    waiting_since = F.when(~F.col("last_patrolled"), F.col("last_dt"))
    return (
        states.filter(F.col("last_patrolled").isNotNull())
        .groupBy("wiki")
        .agg(
            F.count("*").alias("pages"),
            F.count(waiting_since).alias("waiting"),
            F.count_if(waiting_since < as_of - timedelta(hours=1)).alias(
                "waiting_over_hour"
            ),
            F.count_if(waiting_since < as_of - timedelta(days=1)).alias(
                "waiting_over_day"
            ),
            F.min(waiting_since).alias("oldest_waiting"),
        )
    )
