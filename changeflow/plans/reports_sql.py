"""DuckDB reference queries for the report plans."""

from changeflow.plans import history_sql as history
from changeflow.plans.common_sql import EXPORTED_AT

_LAST_HOUR = f"""
    FROM ({history.EVENTS_PER_MINUTE_FILLED})
    WHERE minute_ts >= date_trunc('minute', {EXPORTED_AT}) - to_hours(1)
"""
_TOP_USERS = f"FROM ({history.TOP_USERS_TODAY}) WHERE user_type = 'all'"

# Each entry is (chart name, source query, item expression, measure name, value column).
_CHARTS = [
    (
        "per_minute",
        _LAST_HOUR,
        "strftime(minute_ts, '%Y-%m-%d %H:%M')",
        "events",
        "events",
    ),
    ("top_users", _TOP_USERS, '"user"', "events", "event_count"),
    ("top_wikis", history.TOP_WIKIS_TODAY, "wiki", "events", "event_count"),
    ("type_mix", history.TYPE_SHARE_TODAY, "type", "events", "event_count"),
    ("type_mix", history.TYPE_SHARE_TODAY, "type", "pct", "pct"),
    ("avg_size", history.AVG_SIZE_LONG, "segment", "avg_length", "avg_length"),
    (
        "patrol",
        history.PATROL_BY_ACTOR_TODAY,
        "user_type",
        "patrolled",
        "patrolled_count",
    ),
    (
        "patrol",
        history.PATROL_BY_ACTOR_TODAY,
        "user_type",
        "unpatrolled",
        "unpatrolled_count",
    ),
]

HISTORY_DASHBOARD_SNAPSHOT = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, {item} AS item, '{measure}' AS measure, "
    f"{value}::DOUBLE AS value FROM ({source})"
    for chart, source, item, measure, value in _CHARTS
)


def _build_top_rows_sql(
    report: str,
    source: str,
    order_by: str,
    measures: str,
    minute: str = "NULL",
    label: str = "NULL",
) -> str:
    return f"""
        SELECT '{report}' AS report, place::INT AS position, {minute}::TIMESTAMPTZ AS minute_ts,
            {label}::VARCHAR AS label, unnest({measures.split(", ")}) AS measure,
            unnest([{measures}]::DOUBLE[]) AS value
        FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM ({source}))
        WHERE place <= 20
    """


HISTORY_CONSOLE_REPORT = " UNION ALL ".join(
    [
        _build_top_rows_sql(
            "user_events_per_minute_today",
            history.USER_EVENTS_PER_MINUTE_TODAY,
            'minute_ts DESC, event_count DESC, "user"',
            "event_count",
            minute="minute_ts",
            label='"user"',
        ),
        _build_top_rows_sql(
            "top_users_today",
            _TOP_USERS,
            'event_count DESC, "user"',
            "event_count",
            label='"user"',
        ),
        _build_top_rows_sql(
            "top_wikis_today",
            history.TOP_WIKIS_TODAY,
            "event_count DESC, wiki",
            "event_count",
            label="wiki",
        ),
        _build_top_rows_sql(
            "events_per_minute_filled",
            _LAST_HOUR,
            "minute_ts",
            "events",
            minute="minute_ts",
        ),
        _build_top_rows_sql(
            "avg_size",
            history.AVG_SIZE,
            "all_avg_length",
            "all_avg_length, bot_avg_length, human_avg_length",
        ),
        _build_top_rows_sql(
            "type_share_today",
            history.TYPE_SHARE_TODAY,
            "event_count DESC, type",
            "event_count, pct",
            label="type",
        ),
        _build_top_rows_sql(
            "wiki_type_counts_today",
            history.WIKI_TYPE_COUNTS_TODAY,
            "total_count DESC, wiki",
            "total_count, edit_count, new_count, log_count, categorize_count",
            label="wiki",
        ),
        _build_top_rows_sql(
            "patrol_by_actor_today",
            history.PATROL_BY_ACTOR_TODAY,
            "event_count DESC, user_type",
            "event_count, patrolled_count, unpatrolled_count",
            label="user_type",
        ),
    ]
)


def _build_last_hour_ctes(counters: str, leaderboards: str, as_of: str) -> str:
    """Build the CTEs for last-hour reports; `counters` and `boards` rows get an `age` in minutes."""
    current_minute = f"epoch_us({as_of}) // 60000000"
    return rf"""
        windows (scope, width) AS (VALUES ('5m', 5), ('1h', 60)),
        listed_counters AS (
            SELECT DISTINCT counter_key, string_split(counter_key, ':') AS parts,
                coalesce(counter_value, 0) AS value
            FROM {counters}
        ),
        listed_boards AS (SELECT DISTINCT board_key, "user", score FROM {leaderboards}),
        counters AS (
            SELECT {current_minute} - try_cast(parts[2] AS HUGEINT) AS age,
                array_to_string(parts[3:], ':') AS item, value
            FROM listed_counters
            WHERE parts[1] = 'minute' AND len(parts) > 3 AND regexp_full_match(parts[2], '\d+')
        ),
        boards AS (
            SELECT {current_minute} - try_cast(split_part(board_key, ':', 3) AS HUGEINT) AS age, "user", score
            FROM listed_boards WHERE regexp_full_match(board_key, 'top_users:minute:\d+')
        ),
        top_users AS (
            SELECT scope, "user" AS item, sum(score) AS value
            FROM boards JOIN windows ON age >= 0 AND age < width GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY scope ORDER BY sum(score) DESC, "user") <= 10
        )
    """


REALTIME_DASHBOARD_SNAPSHOT = f"""
    WITH {_build_last_hour_ctes("counter_keys", "board_scores", EXPORTED_AT)},
    totals AS (
        SELECT coalesce(sum(value) FILTER (WHERE age < 5), 0)::DOUBLE AS short,
            coalesce(sum(value), 0)::DOUBLE AS long
        FROM counters WHERE item = 'events:total' AND age < 60
    )
    SELECT 'counters_' || scope AS section, item, sum(value)::DOUBLE AS value
    FROM counters JOIN windows ON age < width GROUP BY 1, 2
    UNION ALL SELECT 'top_users_5m', item, value FROM top_users WHERE scope = '5m'
    UNION ALL SELECT 'cards', unnest(['events_5m', 'events_1h', 'spike_score']),
        unnest([short, long, if(long > 0, 12 * short / long, 0)])
    FROM totals
"""


def build_console_report_sql(counters: str, leaderboards: str, as_of: str) -> str:
    """Build the console report query for all four scopes from counter and leaderboard listings."""
    return f"""
        WITH {_build_last_hour_ctes(counters, leaderboards, as_of)}
        SELECT scope, 'counter' AS section, item, sum(value)::DOUBLE AS value
        FROM counters JOIN windows ON age >= 0 AND age < width GROUP BY 1, 3
        UNION ALL
        SELECT if(parts[1] = 'all', 'all', 'today'), 'counter',
            array_to_string(parts[2:], ':'), value
        FROM listed_counters
        WHERE parts[1] IN ('all', strftime({as_of}, '%m-%d-%Y')) AND len(parts) > 2
        UNION ALL SELECT scope, 'top_user', item, value FROM top_users
        UNION ALL (
            SELECT 'all', 'top_user', "user", score FROM listed_boards
            WHERE board_key = 'all:top_users' ORDER BY score DESC, "user" DESC LIMIT 10
        )
        UNION ALL
        SELECT '5m', 'spike', 'score',
            12 * coalesce(sum(value) FILTER (WHERE age < 5), 0)::DOUBLE / sum(value)
        FROM counters WHERE item = 'events:total' AND age BETWEEN 0 AND 59 HAVING sum(value) > 0
    """


REALTIME_CONSOLE_REPORT = build_console_report_sql(
    "counter_keys", "board_scores", EXPORTED_AT
)
