"""Aggregate and ratio expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.schemas import MAIN_TYPES

# The spike score compares the short window with the long window's average.
SHORT_WINDOW_MINUTES = 5
LONG_WINDOW_MINUTES = 60
DEFAULT_WINDOWS = (SHORT_WINDOW_MINUTES, LONG_WINDOW_MINUTES)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding HALF_UP to 2 decimal places; null for a zero denominator.

    Uses decimal division because a double cannot represent ties such as 201/200 exactly.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, 2).cast("double")


def rounded_mean(column: Column | str) -> Column:
    """Average the non-null integers in a group to 2 decimal places; null if there are none."""
    return rounded_ratio(F.sum(column), F.count(column))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group; 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in names]


def type_counts() -> list[Column]:
    """Count events of each main type, aliased as `edit_count`, `new_count` and so on."""
    return [
        F.count_if(F.col("type") == name).alias(f"{name}_count") for name in MAIN_TYPES
    ]


def actor_counts() -> list[Column]:
    """Count bot and human events as `bots` and `humans`, excluding rows where `bot` is null."""
    return [F.count_if("bot").alias("bots"), F.count_if(~F.col("bot")).alias("humans")]


def flag_label(flag: str, if_true: str, if_false: str) -> Column:
    """Map a boolean column to one of two labels, preserving nulls."""
    return F.when(F.col(flag), if_true).when(~F.col(flag), if_false)


def spike_ratio(events_5m: Column, events_1h: Column) -> Column:
    """Divide the 5-minute count by the hour's 5-minute average; 0 if the hour has no events."""
    windows_per_hour = LONG_WINDOW_MINUTES / SHORT_WINDOW_MINUTES
    return F.when(events_1h > 0, events_5m * windows_per_hour / events_1h).otherwise(
        0.0
    )
