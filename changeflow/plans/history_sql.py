"""DuckDB reference queries for the history plans."""

from changeflow.plans.common_sql import EXPORTED_AT, TODAY, count_where, mean2, ratio2

_MINUTE = "date_trunc('minute', dt) AS minute_ts"
_MAIN_TYPES = ("edit", "new", "log", "categorize")
_TYPE_COUNTS = ", ".join(
    count_where(f"type = '{name}'") + f" AS {name}_count" for name in _MAIN_TYPES
)
_PERCENT = ratio2("100 * count(*)", "sum(count(*)) OVER ()")
_USER_TYPE = "CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type"
_PATROL_COUNTS = f"""
    count(*) AS event_count,
    {count_where("patrolled")} AS patrolled_count,
    {count_where("NOT patrolled")} AS unpatrolled_count
    FROM raw_events WHERE patrolled IS NOT NULL AND bot IS NOT NULL
"""


def _minute_spine(hours: int) -> str:
    last_minute = f"date_trunc('minute', {EXPORTED_AT})"
    return f"generate_series({last_minute} - to_hours({hours}), {last_minute}, to_minutes(1)) AS s(minute_ts)"


EVENT_COUNT = "SELECT count(*) AS total FROM raw_events"

INSPECT_LOG_EVENTS = (
    "SELECT * FROM raw_events WHERE log_type = 'abusefilter' ORDER BY dt DESC, id"
)

QUERY_EVENTS = """
    SELECT wiki, type, count(*) AS event_count FROM raw_events
    WHERE dt >= TIMESTAMPTZ '2025-03-11 00:00:00+00' AND "user" <> 'O''Tarrvik'
    GROUP BY ALL
"""

FILTER_TODAY = f"SELECT * FROM raw_events WHERE {TODAY}"

FILTER_ACTOR = "SELECT * FROM raw_events WHERE bot"

EVENTS_PER_MINUTE_FILLED = f"""
    SELECT minute_ts, coalesce(events, 0) AS events
    FROM {_minute_spine(2)}
    LEFT JOIN (SELECT {_MINUTE}, count(*) AS events FROM raw_events GROUP BY 1) USING (minute_ts)
    ORDER BY minute_ts
"""

TYPE_MIX_PER_MINUTE_FILLED = f"""
    SELECT minute_ts, {_TYPE_COUNTS}
    FROM {_minute_spine(1)}
    LEFT JOIN (
        SELECT {_MINUTE}, type FROM raw_events WHERE dt >= {EXPORTED_AT} - to_hours(1)
    ) USING (minute_ts)
    GROUP BY 1 ORDER BY 1
"""

TYPE_MIX_PER_MINUTE = (
    f"SELECT {_MINUTE}, {_TYPE_COUNTS} FROM raw_events GROUP BY 1 ORDER BY 1"
)

TYPE_EVENTS_PER_MINUTE = f"""
    SELECT {_MINUTE}, count(*) AS event_count FROM raw_events WHERE type = 'categorize' GROUP BY 1
"""

USER_EVENTS_PER_MINUTE_TODAY = f"""
    SELECT {_MINUTE}, "user", count(*) AS event_count FROM raw_events
    WHERE {TODAY} AND "user" IS NOT NULL
    GROUP BY 1, 2 ORDER BY 1 DESC, 3 DESC, 2
"""

DISTINCT_USERS_PER_MINUTE = f"""
    SELECT {_MINUTE}, count(DISTINCT "user") AS user_count FROM raw_events
    GROUP BY 1 ORDER BY 1 DESC
"""

BOT_HUMAN_PER_MINUTE = f"""
    SELECT {_MINUTE}, {count_where("bot")} AS bots, {count_where("NOT bot")} AS humans
    FROM raw_events GROUP BY 1 ORDER BY 1 DESC
"""

AVG_SIZE_PER_MINUTE = f"""
    SELECT {_MINUTE}, {mean2("length")} AS avg_length FROM raw_events
    GROUP BY 1 HAVING count(length) > 0 ORDER BY 1
"""

TOP_USERS_TODAY = f"""
    SELECT user_type, "user", count(*) AS event_count
    FROM (
        SELECT 'all' AS user_type, * FROM raw_events
        UNION ALL SELECT {_USER_TYPE}, * FROM raw_events WHERE bot IS NOT NULL
    )
    WHERE {TODAY} AND "user" IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_type ORDER BY count(*) DESC, "user") <= 10
    ORDER BY 1, 3 DESC, 2
"""

TOP_WIKIS_TODAY = f"""
    SELECT wiki, count(*) AS event_count FROM raw_events WHERE {TODAY} AND wiki IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

TOP_PAGES_PER_WIKI = f"""
    SELECT wiki,
        (row_number() OVER (PARTITION BY wiki ORDER BY count(*) DESC, title))::INT AS position,
        title, count(*) AS revisions, count(DISTINCT nullif("user", '')) AS editors,
        coalesce(sum(length), 0)::BIGINT AS net_length
    FROM raw_events
    WHERE {TODAY} AND type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL
    GROUP BY wiki, title QUALIFY position <= 10
"""

TRENDING_PAGES = f"""
    SELECT wiki,
        (row_number() OVER (
            PARTITION BY wiki ORDER BY 24 * revisions_1h - revisions_day_before DESC, title
        ))::INT AS position,
        title, revisions_1h, revisions_day_before
    FROM (
        SELECT wiki, title, {count_where("age < 60")} AS revisions_1h,
            {count_where("age >= 60")} AS revisions_day_before
        FROM (SELECT *, date_diff('minute', dt, {EXPORTED_AT}) AS age FROM raw_events)
        WHERE age >= 0 AND age < 25 * 60
            AND type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL
        GROUP BY 1, 2 HAVING revisions_1h > revisions_day_before / 24
    )
    QUALIFY position <= 10
"""

WIKI_DAY_OVER_DAY = f"""
    WITH volumes AS (
        SELECT wiki, {count_where(TODAY)} AS events_today,
            {count_where(f"dt::DATE = ({EXPORTED_AT})::DATE - 1")} AS events_yesterday
        FROM raw_events
        WHERE wiki IS NOT NULL AND dt::TIMESTAMP::TIME <= ({EXPORTED_AT})::TIMESTAMP::TIME
        GROUP BY 1
    )
    SELECT *,
        {ratio2("100 * (events_today - events_yesterday)", "events_yesterday")} AS change_pct,
        rank() OVER (ORDER BY events_today DESC) AS rank_today,
        rank() OVER (ORDER BY events_yesterday DESC) AS rank_yesterday
    FROM volumes WHERE events_today + events_yesterday > 0
"""

WIKI_TYPE_COUNTS = f"""
    SELECT wiki, count(*) AS total_count, {_TYPE_COUNTS} FROM raw_events
    GROUP BY 1 ORDER BY 2 DESC, 1
"""

WIKI_TYPE_COUNTS_TODAY = f"""
    SELECT wiki, count(*) AS total_count, {_TYPE_COUNTS} FROM raw_events
    WHERE {TODAY} AND wiki IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

USER_TYPE_COUNTS = f"""
    SELECT "user", count(*) AS total_count, {_TYPE_COUNTS} FROM raw_events
    GROUP BY 1 ORDER BY 2 DESC, 1
"""

NAMESPACE_COUNTS = """
    SELECT namespace, count(*) AS namespace_count FROM raw_events WHERE namespace IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1
"""

LOG_TYPE_COUNTS = """
    SELECT log_type, count(*) AS log_type_count FROM raw_events WHERE log_type IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1
"""

AVG_SIZE = f"""
    SELECT {mean2("length")} AS all_avg_length,
        {mean2("CASE WHEN bot THEN length END")} AS bot_avg_length,
        {mean2("CASE WHEN NOT bot THEN length END")} AS human_avg_length
    FROM raw_events
"""

AVG_SIZE_LONG = f"""
    SELECT segment, coalesce(mean, 0) AS avg_length FROM (
        SELECT unnest(['all', 'bot', 'human']) AS segment,
            unnest([all_avg_length, bot_avg_length, human_avg_length]) AS mean
        FROM ({AVG_SIZE})
    )
"""

USER_AVG_SIZE = f"""
    SELECT "user", count(length) AS user_events, {mean2("length")} AS avg_length FROM raw_events
    GROUP BY 1 HAVING user_events > 10 ORDER BY 2 DESC, 3 DESC, 1
"""

TYPE_SHARE = f"""
    SELECT type, {_PERCENT} AS pct FROM raw_events WHERE type IN {_MAIN_TYPES}
    GROUP BY 1 ORDER BY 2 DESC, 1
"""

TYPE_SHARE_TODAY = f"""
    SELECT type, count(*) AS event_count, {_PERCENT} AS pct FROM raw_events
    WHERE {TODAY} AND type IN {_MAIN_TYPES} GROUP BY 1 ORDER BY 2 DESC, 1
"""

MINOR_MAJOR_SHARE = f"""
    SELECT if(minor, 'minor', 'major') AS change_size, {_PERCENT} AS pct FROM raw_events
    WHERE minor IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

PATROL_BY_TYPE = (
    f"SELECT type AS event_type, {_PATROL_COUNTS} GROUP BY 1 ORDER BY 2 DESC, 1"
)

PATROL_BY_ACTOR = f"SELECT {_USER_TYPE}, {_PATROL_COUNTS} GROUP BY 1 ORDER BY 2 DESC, 1"

PATROL_BY_ACTOR_TODAY = f"""
    SELECT {_USER_TYPE}, {_PATROL_COUNTS} AND {TODAY} GROUP BY 1 ORDER BY 2 DESC, 1
"""

PATROL_STATUS_LONG = f"""
    SELECT user_type, unnest(['patrolled', 'unpatrolled']) AS patrol_status,
        unnest([patrolled_count, unpatrolled_count]) AS status_count
    FROM ({PATROL_BY_ACTOR_TODAY})
"""

ACTIVITY_CUBE = f"""
    SELECT ['wiki,type,bot', 'wiki,type', 'wiki,bot', 'wiki', 'type,bot', 'type', 'bot', 'none']
            [grouping(wiki, type, bot) + 1] AS grouped_by,
        wiki, type, bot, count(*) AS events, count(DISTINCT "user") AS users,
        {count_where("minor")} AS minor_count,
        {count_where("NOT patrolled")} AS unpatrolled_count,
        {mean2("length")} AS avg_length
    FROM raw_events GROUP BY CUBE (wiki, type, bot) HAVING count(*) > 0
"""
