"""DuckDB SQL fragments shared by the other SQL modules. The connection time zone must be UTC."""

EXPORTED_AT = "TIMESTAMPTZ '2025-03-12 21:30:30+00'"
CAPTURED_UNTIL = "TIMESTAMPTZ '2025-03-13 01:30:30+00'"
TODAY = f"dt::DATE = ({EXPORTED_AT})::DATE"

EVENT_COLUMNS = (
    'id, domain, dt, type, namespace, title, comment, "user", bot, wiki, minor, patrolled, '
    "log_type, length"
)


def ratio2(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded to 2 decimals, half away from zero, using integer arithmetic."""
    n = f"({numerator})"
    d = f"nullif({denominator}, 0)"
    return f"(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})))::DOUBLE / 100"


def mean2(expr: str) -> str:
    return ratio2(f"sum({expr})", f"count({expr})")


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses a full ISO 8601 timestamp and yields null for any other input."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = (
        rf"\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})"
    )
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def explode_metrics(source: str) -> str:
    """Return SQL that emits each `source` row with a non-null type once per metric it increments."""
    rules = [
        ("events", "'total'", "true"),
        ("type", "type", "true"),
        ("namespace", "namespace::VARCHAR", "namespace IS NOT NULL"),
        ("log_type", "log_type", "type = 'log' AND log_type <> ''"),
        ("edits", "if(bot, 'bot', 'human')", "type = 'edit' AND bot IS NOT NULL"),
        ("edits", "if(minor, 'minor', 'major')", "type = 'edit' AND minor IS NOT NULL"),
        ("patrolled", "'patrolled_bot'", "bot AND patrolled"),
        ("patrolled", "'unpatrolled_bot'", "bot AND NOT patrolled"),
    ]
    metric_queries = (
        f"SELECT *, '{group}' AS metric_group, {name} AS metric_name FROM {source} "
        f"WHERE type IS NOT NULL AND {condition}"
        for group, name, condition in rules
    )
    return f"({' UNION ALL '.join(metric_queries)})"


# All decoded deliveries, flattened, with their validation status.
CHECKED_DELIVERIES = f"""(
    SELECT arrival_no, received_at, meta.id AS id, meta.domain AS domain, event_time AS dt,
        type, namespace, title, comment, "user", bot, wiki, minor, patrolled, log_type,
        delta AS length,
        CASE WHEN type IS NULL THEN 'bad_envelope'
            WHEN meta.id IS NULL THEN 'missing_id'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN has_sizes AND delta IS NULL THEN 'bad_length'
            ELSE 'accepted' END AS status
    FROM (
        SELECT * EXCLUDE (length), {parse_iso_timestamp("meta.dt")} AS event_time,
            length IS NOT NULL AS has_sizes,
            try_cast(length.new::HUGEINT - coalesce(length.old, 0) AS INT) AS delta
        FROM change_events
    )
)"""

DEDUPLICATED_DELIVERIES = f"""(
    SELECT * FROM {CHECKED_DELIVERIES} WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no) = 1
)"""

LEADERBOARD_DELIVERIES = (
    """(SELECT * FROM change_events WHERE type IS NOT NULL AND "user" <> '')"""
)
