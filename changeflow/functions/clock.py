"""Date and time helpers. Periods are aligned to UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# ISO 8601 with seconds, an optional fraction and a required UTC offset. Year 0000 is rejected.
_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def resolve_clock(as_of: datetime | None) -> datetime:
    """Return `as_of` in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)


def minute_start(as_of: datetime | None) -> datetime:
    """Return `as_of` truncated to the minute."""
    return resolve_clock(as_of).replace(second=0, microsecond=0)


def day_start(as_of: datetime | None) -> datetime:
    """Return `as_of` truncated to the start of its UTC day."""
    return minute_start(as_of).replace(hour=0, minute=0)


def trailing_time_range(
    as_of: datetime | None, minutes: int
) -> tuple[datetime, datetime]:
    """Return `[start, end)` for the last `minutes` whole minutes, including that of `as_of`."""
    end = minute_start(as_of) + timedelta(minutes=1)
    return end - timedelta(minutes=minutes), end


def in_time_range(time: str, start: datetime, end: datetime) -> Column:
    """Test `start <= time < end` directly on the column to allow Parquet predicate pushdown."""
    return (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end))


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its period of length `seconds`."""
    return F.timestamp_seconds(period_number(time, seconds) * seconds)


def truncate_to_minute(time: Column | str) -> Column:
    """Truncate a timestamp to the minute, aliased as `minute_ts`."""
    return period_start(time, MINUTE_SECONDS).alias("minute_ts")


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, aliased as `hour_ts`."""
    return period_start(time, HOUR_SECONDS).alias("hour_ts")


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp, aliased as `day`."""
    return F.date_from_unix_date(period_number(time, DAY_SECONDS).cast("int")).alias(
        "day"
    )


def format_utc_minute(time: Column | str) -> Column:
    """Format a timestamp to the minute in UTC. `date_format` would use the session time zone."""
    return F.to_csv(
        F.struct(time), {"timestampFormat": "yyyy-MM-dd HH:mm", "timeZone": "UTC"}
    )


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def parse_iso_time(text: Column) -> Column:
    """Read a complete ISO 8601 time. Any other text, or an impossible date, gives null."""
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))
