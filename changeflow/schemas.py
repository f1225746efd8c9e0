"""Explicit schemas for feed payloads and stored tables. Schema inference is never used."""

from pyspark.sql import DataFrame

# Fields copied unchanged from the feed payload to the event table.
PASSTHROUGH_FIELDS = {
    "type": "string",
    "namespace": "int",
    "title": "string",
    "comment": "string",
    "user": "string",
    "bot": "boolean",
    "wiki": "string",
    "minor": "boolean",
    "patrolled": "boolean",
    "log_type": "string",
}

# Event table columns. `length` is the signed change in page size, not the size itself.
EVENT_FIELDS = {
    "id": "string",
    "domain": "string",
    "dt": "timestamp",
    **PASSTHROUGH_FIELDS,
    "length": "int",
}

# Event fields in the feed's wire format.
WIRE_FIELDS = {
    "meta": "struct<id: string, domain: string, dt: string>",
    **PASSTHROUGH_FIELDS,
    "length": "struct<old: bigint, new: bigint>",
}

# Event types that reports list separately. The feed may send others.
MAIN_TYPES = ("edit", "new", "log", "categorize")

# Event types that create a new page revision.
REVISION_TYPES = ("edit", "new")

# The log type of an abuse filter hit.
ABUSE_FILTER_LOG_TYPE = "abusefilter"

PAGE_KEY = ("wiki", "title")


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


EVENT_SCHEMA = to_ddl(EVENT_FIELDS)
DELIVERY_SCHEMA = f"arrival_no bigint, received_at timestamp, {to_ddl(WIRE_FIELDS)}"
FEED_LINE_SCHEMA = "line_no bigint, received_at timestamp, line string"
COUNTER_LISTING_SCHEMA = (
    "counter_key string, counter_value bigint, expires_at timestamp"
)
LEADERBOARD_LISTING_SCHEMA = (
    "board_key string, user string, score bigint, expires_at timestamp"
)


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Return `df`, or raise `ValueError` if any required column is missing.

    Spark reports most missing columns itself, but it silently resolves a missing `user` column
    to the name of the account running the job.
    """
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df
