"""Join abuse filter hits to their follow-up edits, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import DAY_SECONDS, add_seconds, period_number
from changeflow.operators import followups
from changeflow.operators.followups import ACTOR_KEY, FOLLOWUP_SECONDS
from changeflow.operators.skew import broadcast_if_small
from changeflow.schemas import ABUSE_FILTER_LOG_TYPE
from changeflow.scratch import cached
from changeflow.stores.layouts import TimePartitioner, Table
from changeflow.stores.store import TableChange, Store
from changeflow.streaming.runner import UNTIL_DRAINED, CommitFn, RunLimits, run_stream

_DAILY_PARTITIONING = TimePartitioner("dt", DAY_SECONDS)
_SLOT_KEY = [*ACTOR_KEY, "slot"]
_HIT_SCHEMA = "id string, dt timestamp, wiki string, user string"

FOLLOWUPS = Table(
    "filter_followups",
    f"{_HIT_SCHEMA}, edits bigint, first_edit_dt timestamp",
    _DAILY_PARTITIONING,
    fold=followups.merge_followups,
)
_HITS = Table(
    "filter_followups_hits",
    f"{_HIT_SCHEMA}, is_edit boolean, slot bigint",
    _DAILY_PARTITIONING,
)
_EDITS = Table(
    "filter_followups_edits",
    "user string, wiki string, dt timestamp, slot bigint, edits bigint",
    _DAILY_PARTITIONING,
)


def _with_time_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", period_number("dt", FOLLOWUP_SECONDS))


def _get_adjacent_slots(df: DataFrame, offset_seconds: int) -> DataFrame:
    """Return each row's actor key with its own time slot and the slot `offset_seconds` away."""
    timestamps = F.explode(
        F.array(F.col("dt"), add_seconds("dt", offset_seconds))
    ).alias("dt")
    return _with_time_slot(df.select(*ACTOR_KEY, timestamps))


def _filter_by_slots(df: DataFrame, slots: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(slots.select(_SLOT_KEY).distinct()), _SLOT_KEY, "left_semi"
    )


def _join_new_followups(store: Store, hits: DataFrame, edits: DataFrame) -> DataFrame:
    """Join new hits to both new and stored edits, and new edits to stored hits.

    This ensures that each (hit, edit) pair is counted in exactly one batch.
    """
    lookahead_slots = _get_adjacent_slots(hits, FOLLOWUP_SECONDS)
    stored_edits = store.read(_EDITS, _EDITS.partitions_of(lookahead_slots))
    candidate_edits = _filter_by_slots(edits.unionByName(stored_edits), lookahead_slots)
    matches = followups.with_empty_followups(hits).union(
        followups.join_followup_edits(hits, candidate_edits)
    )
    if store.folders(_HITS):
        lookback_slots = _get_adjacent_slots(edits, -FOLLOWUP_SECONDS)
        stored_hits = _filter_by_slots(
            store.read(_HITS, _HITS.partitions_of(lookback_slots)), lookback_slots
        )
        matches = matches.union(followups.join_followup_edits(stored_hits, edits))
    return followups.merge_followups(matches)


def keep_filter_followups(
    store: Store, events: DataFrame, limits: RunLimits = UNTIL_DRAINED
) -> DataFrame:
    """Maintain and return a table of each hit's follow-up edit count and first edit time."""

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with (
            cached(
                _with_time_slot(followups.select_abuse_filter_hits(batch_df))
            ) as hits,
            cached(
                _with_time_slot(followups.count_edits_by_timestamp(batch_df))
            ) as edits,
        ):
            matches = _join_new_followups(store, hits, edits)
            commit(
                TableChange(FOLLOWUPS, matches),
                TableChange(_HITS, hits),
                TableChange(_EDITS, edits),
            )

    hits_and_edits = events.filter(
        (F.col("log_type") == ABUSE_FILTER_LOG_TYPE) | (F.col("type") == "edit")
    )
    stream = hits_and_edits.select("id", "dt", "type", "log_type", *ACTOR_KEY)
    run_stream(store, FOLLOWUPS.name, stream, process_batch, limits)
    return store.read(FOLLOWUPS)
