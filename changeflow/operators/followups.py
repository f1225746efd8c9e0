"""Count the edits users make shortly after triggering an abuse filter.

A range join would pair every hit with every edit in its window, which is quadratic for a bot that
triggers filters all day. Instead, time is split into buckets one tenth of the window wide, each
sorted independently. A window then consists of a suffix of one bucket and a prefix of each of the
next ten, and each part is computed from running totals within its bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.filters import filter_named_users
from changeflow.schemas import ABUSE_FILTER_LOG_TYPE, require_columns

FOLLOWUP_SECONDS = 600

ACTOR_KEY = ("user", "wiki")

_BUCKETS_PER_WINDOW = 10

_HIT_COLUMNS = ("id", "dt", "wiki", "user")


def select_abuse_filter_hits(events: DataFrame) -> DataFrame:
    """Select abuse filter hits. `is_edit` flags hits that must not count as their own follow-up."""
    hits = require_columns(events, "user").filter(
        F.col("log_type") == ABUSE_FILTER_LOG_TYPE
    )
    return hits.select(*_HIT_COLUMNS, F.col("type").eqNullSafe("edit").alias("is_edit"))


def _filter_known_actors(df: DataFrame) -> DataFrame:
    return filter_named_users(df).filter(F.col("wiki").isNotNull())


def count_edits_by_timestamp(events: DataFrame) -> DataFrame:
    """Count `edits` per user, wiki and timestamp."""
    edits = _filter_known_actors(events).filter(F.col("type") == "edit")
    return edits.groupBy(*ACTOR_KEY, "dt").agg(F.count("*").alias("edits"))


def merge_followups(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per hit."""
    return parts.groupBy(*_HIT_COLUMNS).agg(
        F.sum("edits").alias("edits"), F.min("first_edit_dt").alias("first_edit_dt")
    )


def with_empty_followups(hits: DataFrame) -> DataFrame:
    """Return a partial aggregate with zero follow-up edits for each hit."""
    return hits.select(
        *_HIT_COLUMNS,
        F.lit(0).alias("edits"),
        F.lit(None).cast("timestamp").alias("first_edit_dt"),
    )


def _time_bucket_start(time: str, bucket_micros: int) -> Column:
    return F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(bucket_micros))


def _explode_probe_times(bucket_micros: int) -> Column:
    """Explode a hit into its own timestamp and the last in-window timestamp of each later bucket."""
    window_end = F.unix_micros("dt") + bucket_micros * _BUCKETS_PER_WINDOW
    bucket_end = _time_bucket_start("dt", bucket_micros) + (bucket_micros - 1)
    later_bucket_ends = F.sequence(
        bucket_end + bucket_micros,
        bucket_end + bucket_micros * _BUCKETS_PER_WINDOW,
        F.lit(bucket_micros),
    )
    prefix_ends = F.transform(
        later_bucket_ends, lambda end: F.timestamp_micros(F.least(end, window_end))
    )
    return F.explode(F.array_prepend(prefix_ends, F.col("dt")))


def join_followup_edits(
    hits: DataFrame, edit_counts: DataFrame, window_seconds: int = FOLLOWUP_SECONDS
) -> DataFrame:
    """Return partial aggregates for hits with follow-up edits within the window.

    `edit_counts` is the output of `count_edits_by_timestamp`.
    """
    hit = F.struct("id", "dt", "is_edit").alias("hit")
    bucket_micros = window_seconds * 1_000_000 // _BUCKETS_PER_WINDOW
    timeline = (
        _filter_known_actors(hits)
        .select(
            *ACTOR_KEY,
            hit,
            _explode_probe_times(bucket_micros).alias("at"),
            F.lit(0).alias("edits"),
        )
        .unionByName(
            edit_counts.withColumnRenamed("dt", "at"), allowMissingColumns=True
        )
        .withColumn("slot", _time_bucket_start("at", bucket_micros))
    )
    bucket_window = Window.partitionBy(*ACTOR_KEY, "slot")
    prefix_window = bucket_window.orderBy("at")
    suffix_window = bucket_window.orderBy(F.unix_micros("at").desc())
    exclusive_suffix_window = suffix_window.rangeBetween(Window.unboundedPreceding, -1)

    def aggregate_edits(window: Window) -> Column:
        first_edit_time = F.min(F.when(F.col("edits") > 0, F.col("at"))).over(window)
        edit_count = F.coalesce(F.sum("edits").over(window), F.lit(0))
        return F.struct(edit_count.alias("edits"), first_edit_time.alias("first"))

    probes = timeline.withColumns(
        {
            "head": aggregate_edits(prefix_window),
            "tail": aggregate_edits(suffix_window),
            "later": aggregate_edits(exclusive_suffix_window),
        }
    )
    is_window_start = F.col("at") == F.col("hit.dt")
    edits_excluding_hit = F.col("tail.edits") - F.col("hit.is_edit").cast("int")
    first_edit_dt = (
        F.when(~is_window_start, F.col("head.first"))
        .when(edits_excluding_hit > F.col("later.edits"), F.col("at"))
        .otherwise(F.col("later.first"))
    )
    return (
        probes.filter(F.col("hit").isNotNull())
        .select(
            "hit.id",
            "hit.dt",
            "wiki",
            "user",
            F.when(is_window_start, edits_excluding_hit)
            .otherwise(F.col("head.edits"))
            .alias("edits"),
            first_edit_dt.alias("first_edit_dt"),
        )
        .filter(F.col("edits") > 0)
    )


def count_filter_hit_followups(
    events: DataFrame, window_seconds: int = FOLLOWUP_SECONDS
) -> DataFrame:
    """For each hit, count the user's edits on the same wiki over the next `window_seconds`."""
    hits = select_abuse_filter_hits(events)
    return merge_followups(
        with_empty_followups(hits).union(
            join_followup_edits(hits, count_edits_by_timestamp(events), window_seconds)
        )
    )
