"""Maintain page state and user sessions, which arbitrarily late events can still update.

Events can arrive weeks late, so a watermark would either drop them or retain weeks of state. State
is kept in stored tables instead, and each micro-batch writes only its changes. Each job returns
its table.
"""

from pyspark.sql import DataFrame

from changeflow.functions.clock import DAY_SECONDS
from changeflow.operators import pages, users
from changeflow.operators.filters import filter_named_users, filter_page_revisions
from changeflow.schemas import PAGE_KEY
from changeflow.stores.layouts import TimePartitioner, Table
from changeflow.stores.store import Store
from changeflow.streaming.runner import (
    UNTIL_DRAINED,
    RunLimits,
    run_incremental_aggregation,
)

PAGE_STATE = Table(
    "page_state",
    "wiki string, title string, revisions bigint, net_length bigint, "
    "last_id string, last_dt timestamp, last_user string, last_patrolled boolean",
    fold=pages.merge_page_states,
)
USER_SESSIONS = Table(
    "user_sessions",
    "user string, session_start timestamp, session_end timestamp, "
    "events bigint, edits bigint, net_length bigint",
    TimePartitioner("session_start", DAY_SECONDS),
    fold=users.merge_daily_sessions,
)


def keep_page_state(
    store: Store, events: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Upsert each page's totals and latest revision. A late, older event only updates totals."""
    revisions = filter_page_revisions(events).select(
        *PAGE_KEY, "type", "id", "dt", "user", "patrolled", "length"
    )
    return run_incremental_aggregation(
        store, PAGE_STATE, revisions, pages.page_states, limits
    )


def keep_user_sessions(
    store: Store, events: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Upsert each user's sessions. A late event can extend a session or merge two sessions.

    Sessions are partitioned by day, so merge-on-read only applies to days with multiple writes.
    """
    user_events = filter_named_users(events).select("user", "dt", "type", "length")
    daily_sessions = run_incremental_aggregation(
        store, USER_SESSIONS, user_events, users.daily_sessions, limits
    )
    return users.merge_sessions_across_midnight(daily_sessions)
