"""Dashboard snapshots and console reports, each a long-format table for a single `as_of` time."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    day_start,
    in_time_range,
    format_utc_minute,
    truncate_to_minute,
    resolve_clock,
)
from changeflow.functions.measures import (
    LONG_WINDOW_MINUTES,
    SHORT_WINDOW_MINUTES,
    flag_label,
    rounded_ratio,
    type_counts,
)
from changeflow.operators import breakdowns, listings, rolling, time_series
from changeflow.operators.counters import METRIC_KEY, top_users_all_time
from changeflow.operators.filters import filter_time_range, normalize_user_type
from changeflow.operators.ordering import top_n_per_group
from changeflow.schemas import MAIN_TYPES, require_columns

WINDOW_SCOPES = {"5m": SHORT_WINDOW_MINUTES, "1h": LONG_WINDOW_MINUTES}
SCOPES = ("today", *WINDOW_SCOPES, "all")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _unpivot_measures(
    rows: DataFrame, keys: list[Column], measures: list[str]
) -> DataFrame:
    """Unpivot `measures` into `measure` and `value` (double) columns, keeping the key columns."""
    projected_df = rows.select(
        *keys, *(F.col(name).cast("double") for name in measures)
    )
    return projected_df.unpivot(
        projected_df.columns[: len(keys)], measures, "measure", "value"
    )


class _ReportSection(NamedTuple):
    """A history report section: its grouping and a map of measure names to source columns."""

    grouping: str
    measures: dict[str, str]


def _make_section(grouping: str, *measures: str) -> _ReportSection:
    return _ReportSection(grouping, {name: name for name in measures})


_EVENT_MEASURES = {"events": "event_count"}
_PATROL_MEASURES = {"patrolled": "patrolled_count", "unpatrolled": "unpatrolled_count"}

_CHART_SECTIONS = {
    "per_minute": _ReportSection("chart_minute", _EVENT_MEASURES),
    "top_users": _ReportSection("user", _EVENT_MEASURES),
    "top_wikis": _ReportSection("wiki", _EVENT_MEASURES),
    "type_mix": _ReportSection("type", _EVENT_MEASURES | {"pct": "pct"}),
    "patrol": _ReportSection("actor", _PATROL_MEASURES),
}

_CONSOLE_SECTIONS = {
    "user_events_per_minute_today": _make_section("user_minute", "event_count"),
    "top_users_today": _make_section("user", "event_count"),
    "top_wikis_today": _make_section("wiki", "event_count"),
    "events_per_minute_filled": _ReportSection("chart_minute", _EVENT_MEASURES),
    "type_share_today": _make_section("type", "event_count", "pct"),
    "wiki_type_counts_today": _ReportSection(
        "wiki",
        {"total_count": "event_count"}
        | {f"{t}_count": f"{t}_count" for t in MAIN_TYPES},
    ),
    "patrol_by_actor_today": _make_section(
        "actor", "event_count", *_PATROL_MEASURES.values()
    ),
}


def _count_by_section(
    events: DataFrame,
    sections: dict[str, _ReportSection],
    as_of: datetime,
    window_hours: float,
    user_type: str | None,
) -> DataFrame:
    """Count events by `section`, `minute_ts` and `label`.

    A single scan covers both today and the chart window.
    """
    today_start = day_start(as_of)
    chart_range = time_series.get_chart_time_range(as_of, window_hours)
    tomorrow_start = today_start + timedelta(days=1)
    user_type = normalize_user_type(user_type)
    is_today = F.col("dt") >= today_start
    actor = flag_label("bot", "bot", "human")

    def build_grouping(label: Column, minute: Column | None = None) -> tuple:
        return is_today & label.isNotNull(), minute, label

    # Each grouping is a tuple of (row filter, minute key, label key).
    groupings = {
        "chart_minute": (
            in_time_range("dt", *chart_range),
            truncate_to_minute("dt"),
            None,
        ),
        "user_minute": build_grouping(F.col("user"), truncate_to_minute("dt")),
        "user": build_grouping(
            F.when((actor == user_type) | (user_type == "all"), F.col("user"))
        ),
        "wiki": build_grouping(F.col("wiki")),
        "type": build_grouping(F.when(F.col("type").isin(*MAIN_TYPES), F.col("type"))),
        "actor": build_grouping(F.when(F.col("patrolled").isNotNull(), actor)),
    }
    key_schema = (
        "struct<section: string, applies: boolean, minute_ts: timestamp, label: string>"
    )
    grouping_keys = (
        F.struct(*map(F.lit, (name, *groupings[section.grouping]))).cast(key_schema)
        for name, section in sections.items()
    )
    minute_spine = time_series.build_minute_spine(
        events.sparkSession, as_of, window_hours
    ).toDF("dt")
    return (
        filter_time_range(
            require_columns(events, "user"),
            min(chart_range[0], today_start),
            tomorrow_start,
        )
        .withColumn("is_event", F.lit(True))
        .unionByName(minute_spine, allowMissingColumns=True)
        .select("is_event", "type", "patrolled", F.inline(F.array(*grouping_keys)))
        .filter("applies")
        .groupBy("section", "minute_ts", "label")
        .agg(
            F.count("is_event").alias("event_count"),
            *type_counts(),
            F.count_if("patrolled").alias("patrolled_count"),
            F.count_if(~F.col("patrolled")).alias("unpatrolled_count"),
        )
    )


def _unpivot_top_rows(
    counts: DataFrame,
    sections: dict[str, _ReportSection],
    group_cols: list[str],
    rows: int,
    limit: int,
) -> DataFrame:
    """Keep the top `rows` rows per group, add `position` and unpivot to `measure` and `value`.

    All main types are retained because their percentages depend on the full total. Sections
    prefixed with `top_` are truncated to `limit`.
    """
    epoch_seconds = F.unix_seconds("minute_ts")
    time_sort_key = F.when(F.col("label").isNull(), epoch_seconds).otherwise(
        -epoch_seconds
    )
    order_by = [time_sort_key.asc(), F.desc("event_count"), F.asc("label")]
    group_total = F.sum("event_count").over(Window.partitionBy(*group_cols))

    def build_measure_map(section: _ReportSection) -> Column:
        values = F.array(
            *(F.col(col_name).cast("double") for col_name in section.measures.values())
        )
        return F.map_from_arrays(F.lit(list(section.measures)), values)

    measure_maps = (
        F.when(F.col("section") == name, build_measure_map(section))
        for name, section in sections.items()
    )
    return (
        top_n_per_group(counts, group_cols, order_by, max(rows, len(MAIN_TYPES)))
        .withColumn("pct", rounded_ratio(F.col("event_count") * 100, group_total))
        .filter((F.col("position") <= limit) | ~F.col("section").startswith("top_"))
        .select("*", F.explode(F.coalesce(*measure_maps)).alias("measure", "value"))
    )


def history_dashboard(
    events: DataFrame,
    as_of: datetime | None = None,
    window_hours: float = 1,
    limit: int = 10,
    user_type: str | None = "all",
) -> DataFrame:
    """Return the six history charts as `chart`, `item`, `measure` and `value` columns.

    One scan covers today and the chart window; a second computes average sizes across all dates.
    """
    counts = _count_by_section(
        events, _CHART_SECTIONS, resolve_clock(as_of), window_hours, user_type
    )
    item = F.coalesce("label", format_utc_minute("minute_ts")).alias("item")
    avg_sizes = breakdowns.avg_size_long(events)
    return (
        _unpivot_top_rows(
            counts, _CHART_SECTIONS, ["section", "minute_ts"], limit, limit
        )
        .select(F.col("section").alias("chart"), item, "measure", "value")
        .union(
            avg_sizes.select(
                F.lit("avg_size"), "segment", F.lit("avg_length"), "avg_length"
            )
        )
    )


def history_console(
    events: DataFrame, as_of: datetime | None = None, rows: int = 20, limit: int = 10
) -> DataFrame:
    """Return the first `rows` rows of each of the eight standard reports, in long format.

    One scan covers today and the last hour; a second computes average sizes across all dates.
    """
    counts = _count_by_section(
        events, _CONSOLE_SECTIONS, resolve_clock(as_of), 1, "all"
    )
    avg_sizes = breakdowns.avg_size(events)
    key_cols = [F.lit("avg_size").alias("section"), F.lit(1).alias("position")]
    return (
        _unpivot_top_rows(counts, _CONSOLE_SECTIONS, ["section"], rows, limit)
        .select("section", "position", "minute_ts", "label", "measure", "value")
        .unionByName(
            _unpivot_measures(avg_sizes, key_cols, avg_sizes.columns),
            allowMissingColumns=True,
        )
        .filter(F.col("position") <= rows)
        .withColumnRenamed("section", "report")
    )


def _to_report_items(
    rows: DataFrame, item: Column, value_col: str, **dimensions: Column | str
) -> DataFrame:
    """Project rows to the report schema: the `dimensions` columns, `item` and `value` (double)."""
    return rows.select(
        *(F.lit(dimension).alias(name) for name, dimension in dimensions.items()),
        item.alias("item"),
        F.col(value_col).cast("double").alias("value"),
    )


def _to_metric_items(counters: DataFrame, **dimensions: Column | str) -> DataFrame:
    return _to_report_items(
        counters, F.concat_ws(":", *METRIC_KEY), "value", **dimensions
    )


def _to_user_items(users: DataFrame, **dimensions: Column | str) -> DataFrame:
    return _to_report_items(users, F.col("user"), "events", **dimensions)


def _window_scope_label() -> Column:
    window_size = F.col("window_minutes")
    return F.coalesce(
        *(
            F.when(window_size == minutes, name)
            for name, minutes in WINDOW_SCOPES.items()
        )
    )


def _get_recent_top_users(
    leaderboards: DataFrame, as_of: datetime, window_sizes: list[int], limit: int
) -> DataFrame:
    user_buckets = listings.minute_boards(leaderboards, as_of, max(window_sizes))
    return rolling.rolling_top_users(user_buckets, as_of, window_sizes, limit)


def build_realtime_dashboard(
    counters: DataFrame,
    leaderboards: DataFrame,
    as_of: datetime | None = None,
    limit: int = 10,
) -> DataFrame:
    """Build the real-time dashboard (`section`, `item`, `value`) from deduplicated listings.

    Counters include minutes after `as_of` to tolerate clock skew, so a dashboard whose clock lags
    the ingest job's still shows the latest traffic.
    """
    as_of = resolve_clock(as_of)
    buckets = listings.minute_counters(counters)
    totals = rolling.rolling_counters(buckets, as_of, open_ended=True)
    top_users = _get_recent_top_users(
        leaderboards, as_of, [SHORT_WINDOW_MINUTES], limit
    )
    score_df = rolling.spike_score(buckets, as_of, open_ended=True)
    return _union_all(
        [
            _to_metric_items(
                totals, section=F.concat(F.lit("counters_"), _window_scope_label())
            ),
            _to_user_items(top_users, section="top_users_5m"),
            _to_report_items(
                _unpivot_measures(score_df, [], score_df.columns),
                F.col("measure"),
                "value",
                section="cards",
            ),
        ]
    )


def build_realtime_console_report(
    counters: DataFrame,
    leaderboards: DataFrame,
    as_of: datetime | None = None,
    scopes: Iterable[str] = SCOPES,
    limit: int = 10,
) -> DataFrame:
    """Build the console report (`scope`, `section`, `item`, `value`) from deduplicated listings.

    Every scope includes counters, and all except `today` include top users. `5m` also includes
    the spike score, unless there were no events in the last hour.
    """
    scopes = set(scopes)
    if not scopes or not scopes.issubset(SCOPES):
        raise ValueError(
            f"scopes must be among {', '.join(SCOPES)}; got {sorted(scopes)}"
        )
    as_of = resolve_clock(as_of)
    buckets = listings.minute_counters(counters)
    section_dfs = []
    if "today" in scopes:
        totals = listings.day_counters(counters, as_of.date())
        section_dfs.append(_to_metric_items(totals, scope="today", section="counter"))
    if window_sizes := [
        minutes for name, minutes in WINDOW_SCOPES.items() if name in scopes
    ]:
        totals = rolling.rolling_counters(buckets, as_of, window_sizes)
        top_users = _get_recent_top_users(leaderboards, as_of, window_sizes, limit)
        section_dfs.append(
            _to_metric_items(totals, scope=_window_scope_label(), section="counter")
        )
        section_dfs.append(
            _to_user_items(top_users, scope=_window_scope_label(), section="top_user")
        )
    if "5m" in scopes:
        score_df = rolling.spike_score(buckets, as_of).filter(F.col("events_1h") > 0)
        section_dfs.append(
            _to_report_items(
                score_df, F.lit("score"), "spike_score", scope="5m", section="spike"
            )
        )
    if "all" in scopes:
        totals = listings.parse_all_time_counters(counters)
        top_users = top_users_all_time(
            listings.parse_all_time_leaderboard(leaderboards), limit
        )
        section_dfs.append(_to_metric_items(totals, scope="all", section="counter"))
        section_dfs.append(_to_user_items(top_users, scope="all", section="top_user"))
    return _union_all(section_dfs)


def build_ingest_summary(
    events: DataFrame,
    counters: DataFrame,
    leaderboards: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize an ingest run with the stored event count plus today's and rolling metrics."""
    event_count_df = breakdowns.event_count(events)
    stored_items = _to_report_items(
        event_count_df, F.lit("total"), "total", scope="table", section="stored"
    )
    return stored_items.union(
        build_realtime_console_report(
            counters, leaderboards, as_of, ("today", *WINDOW_SCOPES)
        )
    )
