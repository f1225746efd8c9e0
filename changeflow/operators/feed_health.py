"""Feed health metrics: arrival lag, disconnects and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clock import (
    truncate_to_minute,
    parse_iso_time,
    period_number,
    seconds_between,
)
from changeflow.functions.json_values import json_kind, parse_json_value
from changeflow.operators.decoding import extract_sse_payloads
from changeflow.operators.ordering import (
    compute_exact_percentiles,
    with_previous_row_range_partitioned,
)
from changeflow.session import allow_duplicate_json_keys

# Maximum expected delay before the feed capture reconnects.
RECONNECT_SECONDS = 10

_MICROS_PER_SECOND = 1_000_000
_LAG_PERCENTILES = {"median_seconds": 50, "p99_seconds": 99, "max_seconds": 100}


def arrival_lag_by_wiki(deliveries: DataFrame) -> DataFrame:
    """Return the exact median, 99th percentile and maximum arrival lag per wiki.

    `other_minute` counts deliveries that fall into different minutes in the counters, which use
    arrival time, and the event table, which uses event time.
    """
    histogram = (
        deliveries.withColumn("dt", parse_iso_time(F.col("meta.dt")))
        .groupBy(
            "wiki", (F.unix_micros("received_at") - F.unix_micros("dt")).alias("value")
        )
        .agg(
            F.count("dt").alias("rows"),
            F.count_if(
                truncate_to_minute("dt") != truncate_to_minute("received_at")
            ).alias("other_minute"),
        )
        .filter(F.col("rows") > 0)
    )
    lags = compute_exact_percentiles(
        histogram, "wiki", _LAG_PERCENTILES, _MICROS_PER_SECOND, totals=["other_minute"]
    )
    return lags.select(
        "wiki",
        F.col("rows").alias("deliveries"),
        "other_minute",
        *((F.col(name) / _MICROS_PER_SECOND).alias(name) for name in _LAG_PERCENTILES),
    )


def find_feed_gaps(
    lines: DataFrame, threshold_seconds: int = RECONNECT_SECONDS
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` in which no lines arrived.

    Such a gap cannot fit inside a time bucket of that width, so only the first and last arrival
    in each bucket need to be compared.
    """
    buckets = lines.groupBy(
        period_number("received_at", threshold_seconds).alias("slot")
    ).agg(
        F.min("received_at").alias("first_line"),
        F.max("received_at").alias("last_line"),
    )
    return (
        with_previous_row_range_partitioned(buckets, [], ["first_line"], ["last_line"])
        .select(
            F.col("previous.last_line").alias("silent_from"),
            F.col("first_line").alias("silent_until"),
            seconds_between("previous.last_line", "first_line").alias("silent_seconds"),
        )
        .filter(F.col("silent_seconds") > threshold_seconds)
    )


def profile_feed_fields(lines: DataFrame) -> DataFrame:
    """Return the count and first/last seen times per top-level payload field and JSON type."""
    allow_duplicate_json_keys(lines.sparkSession)
    fields = parse_json_value(F.col("payload"), "map<string, variant>")
    return (
        extract_sse_payloads(lines)
        .select("received_at", F.explode(fields).alias("field_name", "value"))
        .groupBy("field_name", json_kind(F.col("value")).alias("json_kind"))
        .agg(
            F.count("*").alias("lines"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
