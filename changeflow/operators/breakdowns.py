"""Event counts, percentages and averages by wiki, user, type and flag."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.measures import (
    flag_label,
    rounded_mean,
    rounded_ratio,
    sum_columns,
    type_counts,
)
from changeflow.operators.filters import USER_TYPES, filter_today
from changeflow.schemas import MAIN_TYPES, require_columns

CUBE_DIMENSIONS = ("wiki", "type", "bot")


def _sort_by_measures_desc(df: DataFrame, *measures: str) -> DataFrame:
    """Sort by the measures descending, breaking ties by the grouping key in the first column."""
    return df.orderBy(*map(F.desc, measures), F.asc_nulls_last(df.columns[0]))


def event_count(events: DataFrame) -> DataFrame:
    """Count the stored events."""
    return events.agg(F.count("*").alias("total"))


def _type_counts_by(events: DataFrame, key: str) -> DataFrame:
    counts = events.groupBy(key).agg(F.count("*").alias("total_count"), *type_counts())
    return _sort_by_measures_desc(counts, "total_count")


def wiki_type_counts(events: DataFrame) -> DataFrame:
    """Count events per wiki and main type. Null wikis form a group; totals include other types."""
    return _type_counts_by(events, "wiki")


def wiki_type_counts_today(
    events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count today's events per non-null wiki and main type."""
    return wiki_type_counts(
        filter_today(events, as_of).filter(F.col("wiki").isNotNull())
    )


def user_type_counts(events: DataFrame) -> DataFrame:
    """Count events per user and main type. Null users form a group; totals include other types."""
    return _type_counts_by(require_columns(events, "user"), "user")


def _value_counts(events: DataFrame, key: str) -> DataFrame:
    count_col = f"{key}_count"
    counts = (
        events.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(count_col))
    )
    return _sort_by_measures_desc(counts, count_col)


def namespace_counts(events: DataFrame) -> DataFrame:
    """Count events per non-null namespace."""
    return _value_counts(events, "namespace")


def log_type_counts(events: DataFrame) -> DataFrame:
    """Count events per non-null log type, regardless of event type."""
    return _value_counts(events, "log_type")


def avg_size(events: DataFrame) -> DataFrame:
    """Return one row with the average signed size change for all, bot and human events."""
    length, bot = F.col("length"), F.col("bot")
    return events.agg(
        rounded_mean(length).alias("all_avg_length"),
        rounded_mean(F.when(bot, length)).alias("bot_avg_length"),
        rounded_mean(F.when(~bot, length)).alias("human_avg_length"),
    )


def avg_size_long(events: DataFrame) -> DataFrame:
    """Unpivot `avg_size` to one row per segment for charting. Empty segments default to 0."""
    means = avg_size(events).toDF(*USER_TYPES).fillna(0)
    return means.unpivot([], list(USER_TYPES), "segment", "avg_length")


def user_avg_size(events: DataFrame, more_than: int = 10) -> DataFrame:
    """Return the average size change per user with over `more_than` non-null `length` values."""
    user_stats = (
        require_columns(events, "user")
        .filter(F.col("length").isNotNull())
        .groupBy("user")
        .agg(
            F.count("*").alias("user_events"),
            rounded_mean("length").alias("avg_length"),
        )
        .filter(F.col("user_events") > more_than)
    )
    return _sort_by_measures_desc(user_stats, "user_events", "avg_length")


def _class_distribution(
    events: DataFrame, key: str, class_conditions: dict[str, Column]
) -> DataFrame:
    """Return the count of each non-empty class and its percentage of the total across classes.

    All classes are aggregated into a single row, so the total needs no window or join.
    """
    counts = [F.count_if(condition) for condition in class_conditions.values()]
    counts_by_class = F.map_from_arrays(F.lit(list(class_conditions)), F.array(*counts))
    return (
        events.agg(counts_by_class.alias("by_class"), sum(counts).alias("total"))
        .select(F.explode("by_class").alias(key, "event_count"), "total")
        .filter(F.col("event_count") > 0)
        .select(
            key,
            "event_count",
            rounded_ratio(F.col("event_count") * 100, F.col("total")).alias("pct"),
        )
    )


def _type_distribution(events: DataFrame) -> DataFrame:
    return _class_distribution(
        events, "type", {name: F.col("type") == name for name in MAIN_TYPES}
    )


def type_share(events: DataFrame) -> DataFrame:
    """Return each main type's percentage. Other types are also excluded from the denominator."""
    return _sort_by_measures_desc(_type_distribution(events).drop("event_count"), "pct")


def type_share_today(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each main type's count and percentage for today's events."""
    return _sort_by_measures_desc(
        _type_distribution(filter_today(events, as_of)), "event_count"
    )


def minor_major_share(events: DataFrame) -> DataFrame:
    """Return the percentages of minor and major changes among events with a non-null `minor`."""
    shares = _class_distribution(
        events, "change_size", {"minor": F.col("minor"), "major": ~F.col("minor")}
    )
    return _sort_by_measures_desc(shares.drop("event_count"), "pct")


def _patrol_counts(events: DataFrame, key: Column) -> DataFrame:
    patrolled = F.col("patrolled")
    counts = (
        events.filter(patrolled.isNotNull() & F.col("bot").isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(patrolled).alias("patrolled_count"),
            F.count_if(~patrolled).alias("unpatrolled_count"),
        )
    )
    return _sort_by_measures_desc(counts, "event_count")


def patrol_by_type(events: DataFrame) -> DataFrame:
    """Count patrolled and unpatrolled events per type, excluding null patrol or bot flags."""
    return _patrol_counts(events, F.col("type").alias("event_type"))


def patrol_by_actor(events: DataFrame) -> DataFrame:
    """Count patrolled and unpatrolled events per user type (bot or human)."""
    return _patrol_counts(events, flag_label("bot", "bot", "human").alias("user_type"))


def patrol_by_actor_today(
    events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count today's patrolled and unpatrolled events per user type (bot or human)."""
    return patrol_by_actor(filter_today(events, as_of))


def patrol_status_long(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Unpivot `patrol_by_actor_today` to one row per user type and status, including zeros."""
    status_by_column = {
        "patrolled_count": "patrolled",
        "unpatrolled_count": "unpatrolled",
    }
    return (
        patrol_by_actor_today(events, as_of)
        .withColumnsRenamed(status_by_column)
        .unpivot(
            "user_type",
            list(status_by_column.values()),
            "patrol_status",
            "status_count",
        )
    )


def _cube_keys() -> Column:
    """Explode a row into one grouping key per subset of the cube dimensions."""
    keys = [
        F.struct(
            F.lit(",".join(grouping_set) or "none").alias("grouped_by"),
            *(
                F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
                for name in CUBE_DIMENSIONS
            ),
        )
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for grouping_set in combinations(CUBE_DIMENSIONS, size)
    ]
    return F.inline(F.array(*keys))


def activity_cube(events: DataFrame) -> DataFrame:
    """Aggregate events over every grouping set of wiki, type and bot flag.

    `grouped_by` identifies the grouping set, distinguishing subtotals from null keys. Events are
    pre-aggregated to one row per user and cell, then repartitioned by user. Unlike
    `DataFrame.cube`, the 8x expansion preserves that partitioning, so distinct users are counted
    without shuffling the expanded rows.
    """
    measures = {
        "events": F.count("*"),
        "minor_count": F.count_if("minor"),
        "unpatrolled_count": F.count_if(~F.col("patrolled")),
        "net_length": F.sum("length"),
        "sized_events": F.count("length"),
    }
    keys = ["grouped_by", *CUBE_DIMENSIONS]
    return (
        require_columns(events, "user")
        .groupBy(*CUBE_DIMENSIONS, "user")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .repartition("user")
        .select("user", *measures, _cube_keys())
        .groupBy(*keys, "user")
        .agg(*sum_columns(*measures))
        .groupBy(*keys)
        .agg(
            *sum_columns("events"),
            F.count("user").alias("users"),
            *sum_columns("minor_count", "unpatrolled_count"),
            rounded_ratio(F.sum("net_length"), F.sum("sized_events")).alias(
                "avg_length"
            ),
        )
    )
