"""DuckDB reference queries for the ingest plans."""

from changeflow.plans.common_sql import (
    CAPTURED_UNTIL,
    CHECKED_DELIVERIES,
    EVENT_COLUMNS,
    EXPORTED_AT,
    DEDUPLICATED_DELIVERIES,
    count_where,
    explode_metrics,
    parse_iso_timestamp,
)
from changeflow.plans.reports_sql import build_console_report_sql

_RETENTION_CUTOFF = f"{EXPORTED_AT} - to_hours(6)"


def _json_string(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _json_integer(path: str, data_type: str) -> str:
    raw = f"json_extract(doc, '$.{path}')::VARCHAR"
    return rf"CASE WHEN regexp_full_match({raw}, '-?\d+') THEN try_cast({raw} AS {data_type}) END"


def _json_boolean(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') = 'BOOLEAN' THEN {_json_string(path)} = 'true' END"


SSE_SCAN = r"""
    SELECT line_no, received_at, trimmed[7:] AS payload
    FROM (
        SELECT *, regexp_replace(
            line, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
        ) AS trimmed
        FROM feed_lines
    )
    WHERE starts_with(trimmed, 'data: ')
"""

_JSON_DOCUMENTS = f"""(
    SELECT line_no, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM ({SSE_SCAN})
)"""

_PARSED_FIELDS = f"""(
    SELECT *, {_json_string("meta.id")} AS id, {_json_string("meta.domain")} AS domain,
        {parse_iso_timestamp(_json_string("meta.dt"))} AS dt, {_json_string("type")} AS type,
        {_json_integer("namespace", "INT")} AS namespace, {_json_string("title")} AS title,
        {_json_string("comment")} AS comment, {_json_string("user")} AS "user", {_json_boolean("bot")} AS bot,
        {_json_string("wiki")} AS wiki, {_json_boolean("minor")} AS minor, {_json_boolean("patrolled")} AS patrolled,
        {_json_string("log_type")} AS log_type,
        try_cast(
            {_json_integer("length.new", "HUGEINT")}
            - if(json_exists(doc, '$.length.old'), {_json_integer("length.old", "HUGEINT")}, 0) AS INT
        ) AS length
    FROM {_JSON_DOCUMENTS}
)"""

_CHECKED_LINES = f"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN NOT json_exists(doc, '$.meta') OR type IS NULL THEN 'bad_envelope'
        WHEN id IS NULL THEN 'missing_id'
        WHEN dt IS NULL THEN 'bad_timestamp'
        WHEN json_exists(doc, '$.length') AND length IS NULL THEN 'bad_length'
        WHEN {_json_string("namespace")} IS NOT NULL AND namespace IS NULL
            OR {_json_string("bot")} IS NOT NULL AND bot IS NULL
            OR {_json_string("minor")} IS NOT NULL AND minor IS NULL
            OR {_json_string("patrolled")} IS NOT NULL AND patrolled IS NULL THEN 'bad_value'
        END AS fault
    FROM {_PARSED_FIELDS}
)"""

# Each data line flattened into an event row with its validation status.
CLASSIFIED_LINES = f"""(
    SELECT *, coalesce(
        fault, if(line_no = min(line_no) OVER (PARTITION BY id, fault), 'accepted', 'duplicate')
    ) AS status
    FROM {_CHECKED_LINES}
)"""

# Data lines included in the counters (valid envelope), with the namespace as a string.
COUNTED_LINES = f"""(
    SELECT * REPLACE ({_json_string("namespace")} AS namespace) FROM {_PARSED_FIELDS}
    WHERE json_exists(doc, '$.meta') AND type IS NOT NULL
)"""

PARSE_EVENTS = f"""
    SELECT * EXCLUDE (received_at, doc, length) REPLACE ({_json_string("meta.dt")} AS dt) FROM {_PARSED_FIELDS}
    WHERE json_exists(doc, '$.meta') AND type IS NOT NULL
"""

FEED_LINE_STATUS = f"SELECT line_no, status FROM {CLASSIFIED_LINES}"

INGEST_STATS = f"SELECT status, count(*) AS lines FROM {CLASSIFIED_LINES} GROUP BY 1"

INGEST_EVENT_TABLE = f"""
    WITH survivors AS (SELECT * FROM raw_events WHERE dt >= {_RETENTION_CUTOFF})
    SELECT * FROM survivors
    UNION ALL
    SELECT {EVENT_COLUMNS} FROM {CLASSIFIED_LINES} ANTI JOIN survivors USING (id)
    WHERE status = 'accepted'
"""

_EPOCH_MINUTE = "(epoch_us(received_at) // 60000000)"
_DAY_LABEL = "strftime(received_at, '%m-%d-%Y')"
_TTL_RENEWALS = "unnest([received_at + to_seconds(7200), NULL, NULL]) AS renewal"
_UNEXPIRED = f"expires_at IS NULL OR expires_at > {CAPTURED_UNTIL}"

INGEST_COUNTER_STORE = f"""
    WITH counted AS MATERIALIZED {COUNTED_LINES},
    added AS (
        SELECT period || ':' || metric_group || ':' || metric_name AS counter_key,
            count(*) AS amount, max(renewal) AS renewal
        FROM (
            SELECT metric_group, metric_name, {_TTL_RENEWALS},
                unnest(['minute:' || {_EPOCH_MINUTE}, {_DAY_LABEL}, 'all']) AS period
            FROM {explode_metrics("counted")}
        )
        GROUP BY 1
    )
    SELECT * FROM (
        SELECT counter_key, coalesce(counter_value, 0) + coalesce(amount, 0) AS counter_value,
            coalesce(renewal, expires_at) AS expires_at
        FROM (SELECT DISTINCT * FROM counter_keys) FULL JOIN added USING (counter_key)
    )
    WHERE {_UNEXPIRED}
"""

INGEST_LEADERBOARD_STORE = f"""
    WITH points AS (
        SELECT "user", {_TTL_RENEWALS}, unnest([
            'top_users:minute:' || {_EPOCH_MINUTE}, {_DAY_LABEL} || ':top_users', 'all:top_users'
        ]) AS board_key
        FROM {COUNTED_LINES} WHERE "user" <> ''
    ),
    added AS (SELECT board_key, "user", count(*) AS amount FROM points GROUP BY 1, 2),
    renewed AS (SELECT board_key, max(renewal) AS renewal FROM points GROUP BY 1)
    SELECT * FROM (
        SELECT board_key, "user", coalesce(score, 0) + coalesce(amount, 0) AS score,
            coalesce(renewal, expires_at) AS expires_at
        FROM (SELECT DISTINCT * FROM board_scores)
        FULL JOIN added USING (board_key, "user") LEFT JOIN renewed USING (board_key)
    )
    WHERE {_UNEXPIRED}
"""

_FINAL_REPORT = build_console_report_sql(
    f"({INGEST_COUNTER_STORE})", f"({INGEST_LEADERBOARD_STORE})", CAPTURED_UNTIL
)

INGEST_RUN = f"""
    SELECT * FROM ({_FINAL_REPORT}) WHERE scope <> 'all'
    UNION ALL SELECT 'table', 'stored', 'total', count(*) FROM ({INGEST_EVENT_TABLE})
"""

VALIDATE_ENVELOPE = """
    SELECT arrival_no, received_at, meta.id, type FROM change_events WHERE type IS NOT NULL
"""

LENGTH_DELTA = """
    SELECT arrival_no, length.old, length.new,
        try_cast(length.new::HUGEINT - coalesce(length.old, 0) AS INT) AS length
    FROM change_events
"""

CHECK_CONSTRAINTS = f"SELECT arrival_no, length, status FROM {CHECKED_DELIVERIES}"

FLATTEN_EVENTS = f"""
    SELECT arrival_no, {EVENT_COLUMNS} FROM {CHECKED_DELIVERIES} WHERE status = 'accepted'
"""

DEDUP_EVENTS = f"SELECT arrival_no, {EVENT_COLUMNS} FROM {DEDUPLICATED_DELIVERIES}"

APPEND_NEW_EVENTS = f"""
    SELECT {EVENT_COLUMNS} FROM {DEDUPLICATED_DELIVERIES} ANTI JOIN raw_events USING (id)
"""

EVENT_TABLE_SETUP = f"""
    SELECT unnest(string_split(replace('{EVENT_COLUMNS}', '"', ''), ', ')) AS column_name,
        unnest(range(1, 15))::INT AS position,
        unnest([
            'string', 'string', 'timestamp', 'string', 'int', 'string', 'string', 'string',
            'boolean', 'string', 'boolean', 'boolean', 'string', 'int'
        ]) AS data_type,
        unnest([{EVENT_COLUMNS}]) AS filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM raw_events)
"""

RETENTION_PRUNE = f"""
    SELECT {count_where(f"dt < {_RETENTION_CUTOFF}")} AS deleted_rows,
        {count_where(f"dt >= {_RETENTION_CUTOFF}")} AS kept_rows,
        min(dt) FILTER (WHERE dt >= {_RETENTION_CUTOFF}) AS oldest_kept
    FROM raw_events
"""

EXPIRE_BUCKETS = f"""
    SELECT * FROM (
        SELECT 'counters' AS store, counter_key AS entry_key, NULL AS "user",
            counter_value AS value, expires_at
        FROM counter_keys
        UNION SELECT 'leaderboards', * FROM board_scores
    )
    WHERE expires_at IS NULL OR expires_at > {EXPORTED_AT} + to_hours(1)
"""

STORE_FLUSH = """
    SELECT 'events' AS store, count(*) AS rows_before, 0::BIGINT AS rows_after FROM raw_events
    UNION ALL SELECT 'counters', count(DISTINCT counter_key), 0 FROM counter_keys
    UNION ALL SELECT 'leaderboards', count(DISTINCT (board_key, "user")), 0 FROM board_scores
"""

COUNTED_VERSUS_STORED = f"""
    SELECT wiki, type, count(*) AS counted,
        {count_where("outcome = 'rejected'")} AS rejected,
        {count_where("outcome = 'replayed'")} AS replayed,
        {count_where("outcome = 'repeated'")} AS repeated,
        {count_where("outcome = 'stored'")} AS stored
    FROM (
        SELECT wiki, type, CASE
            WHEN status <> 'accepted' THEN 'rejected'
            WHEN id IN (SELECT id FROM raw_events) THEN 'replayed'
            WHEN arrival_no > min(arrival_no) OVER (PARTITION BY id, status) THEN 'repeated'
            ELSE 'stored' END AS outcome
        FROM {CHECKED_DELIVERIES} WHERE type IS NOT NULL
    )
    GROUP BY 1, 2
"""

ARRIVAL_LAG_BY_WIKI = f"""
    SELECT wiki, deliveries, other_minute, lags[(deliveries + 1) // 2] AS median_seconds,
        lags[(99 * deliveries + 99) // 100] AS p99_seconds, lags[-1] AS max_seconds
    FROM (
        SELECT wiki, count(*) AS deliveries,
            {count_where("date_trunc('minute', dt) <> date_trunc('minute', received_at)")}
                AS other_minute,
            list_sort(list((epoch_us(received_at) - epoch_us(dt)) / 1e6)) AS lags
        FROM {CHECKED_DELIVERIES} WHERE dt IS NOT NULL GROUP BY 1
    )
"""

FEED_SILENCES = """
    SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM (
        SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from,
            received_at AS silent_until
        FROM feed_lines
    )
    WHERE silent_seconds > 10
"""

FEED_FIELD_CENSUS = f"""
    SELECT key AS field_name,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_kind,
        count(*) AS lines, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (
        SELECT received_at, field.key, field.type
        FROM (SELECT * FROM {_JSON_DOCUMENTS} WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS field
        QUALIFY row_number() OVER (PARTITION BY line_no, field.key ORDER BY field.id DESC) = 1
    )
    GROUP BY 1, 2
"""


def _build_retention_run_sql(run_index: int, num_runs: int) -> str:
    """Build the CTEs for one hourly run: the resulting table state and the run's report row."""
    run_at = f"({EXPORTED_AT} + to_hours({run_index}))"
    start_filter = f"received_at >= {run_at}" if run_index else "true"
    end_filter = (
        f"received_at < {run_at} + to_hours(1)" if run_index + 1 < num_runs else "true"
    )
    return f"""
        kept{run_index} AS MATERIALIZED (FROM held{run_index} WHERE dt >= {run_at} - to_hours(6)),
        added{run_index} AS MATERIALIZED (
            SELECT id, arg_min(dt, arrival_no) AS dt FROM storable ANTI JOIN kept{run_index} USING (id)
            WHERE {start_filter} AND {end_filter} GROUP BY id
        ),
        held{run_index + 1} AS MATERIALIZED (FROM kept{run_index} UNION ALL FROM added{run_index}),
        run{run_index} AS (
            SELECT {run_at} AS run_at,
                (SELECT count(*) FROM held{run_index}) - (SELECT count(*) FROM kept{run_index})
                    AS deleted_rows,
                (SELECT count(*) FROM added{run_index}) AS added_rows,
                count(*) AS table_rows, min(dt) AS oldest_dt
            FROM held{run_index + 1}
        )"""


RETENTION_CYCLES = f"""
    WITH storable AS MATERIALIZED (FROM {CHECKED_DELIVERIES} WHERE status = 'accepted'),
    held0 AS (SELECT id, dt FROM raw_events),
    {",".join(_build_retention_run_sql(run_index, 5) for run_index in range(5))}
    {" UNION ALL ".join(f"FROM run{run_index}" for run_index in range(5))}
"""

STORED_RANGE_READS = f"""
    WITH clock AS (SELECT date_trunc('minute', {EXPORTED_AT}) AS minute),
    ranges AS (
        SELECT hours || 'h' AS range_name, minute - to_hours(hours) AS since,
            minute + to_minutes(1) AS until
        FROM (SELECT minute, unnest([1, 2, 4, 6, 8]) AS hours FROM clock)
        UNION ALL
        SELECT 'today', date_trunc('day', minute), date_trunc('day', minute) + to_hours(24)
        FROM clock
    )
    SELECT range_name, date_trunc('hour', dt) AS hour_ts, count(*) AS events,
        count(DISTINCT "user") AS user_count, coalesce(sum(length), 0)::BIGINT AS net_length,
        min(dt) AS first_dt, max(dt) AS last_dt
    FROM raw_events JOIN ranges ON dt >= since AND dt < until GROUP BY 1, 2
"""


def _sum_metrics_where(condition: str) -> str:
    return f"coalesce(sum(value) FILTER (WHERE metric {condition}), 0)::BIGINT"


COUNTER_STORE_AUDIT = rf"""
    WITH amounts AS (
        SELECT regexp_extract(counter_key, '^(all|minute:\d+|\d\d-\d\d-\d{{4}}):[^:]*:', 1)
                AS period,
            counter_key[length(period) + 2:] AS metric, counter_value AS value
        FROM (SELECT DISTINCT * FROM counter_keys) WHERE period <> ''
        UNION ALL
        SELECT trim(replace(board_key, 'top_users', ''), ':'), 'scores', score
        FROM (SELECT DISTINCT * FROM board_scores)
        WHERE regexp_full_match(board_key, '(all|\d\d-\d\d-\d{{4}}):top_users|top_users:minute:\d+')
    ),
    gaps AS (
        SELECT period, {_sum_metrics_where("= 'events:total'")} AS total,
            total - {_sum_metrics_where("^@ 'type:'")} AS type_gap,
            total - {_sum_metrics_where("^@ 'namespace:'")} AS namespace_gap,
            total - {_sum_metrics_where("= 'scores'")} AS user_gap,
            {_sum_metrics_where("= 'type:log'")} - {_sum_metrics_where("^@ 'log_type:'")} AS log_gap,
            {_sum_metrics_where("= 'type:edit'")} - {_sum_metrics_where("IN ('edits:bot', 'edits:human')")} AS actor_gap,
            {_sum_metrics_where("= 'type:edit'")} - {_sum_metrics_where("IN ('edits:minor', 'edits:major')")} AS minor_gap
        FROM amounts GROUP BY 1
    )
    SELECT *, if(period = 'all', total - sum(if(period LIKE '%-%', total, 0)) OVER (), 0)::BIGINT
            AS day_gap,
        type_gap = 0 AND day_gap = 0
            AND least(namespace_gap, user_gap, log_gap, actor_gap, minor_gap) >= 0 AS consistent
    FROM gaps
"""
