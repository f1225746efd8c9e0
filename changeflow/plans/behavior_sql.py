"""DuckDB reference queries for the behaviour plans that have exact, deterministic results."""

from changeflow.plans.common_sql import EXPORTED_AT, count_where

USER_PROFILES = f"""
    WITH named AS (
        SELECT *, count(*) OVER (PARTITION BY "user", date_trunc('minute', dt)) AS in_minute,
            count(wiki) OVER (PARTITION BY "user", wiki) AS on_wiki
        FROM raw_events WHERE "user" <> ''
    )
    SELECT "user", count(*) AS events, {count_where("bot")} AS bot_events,
        {count_where("NOT patrolled")} AS unpatrolled_events,
        coalesce(sum(length), 0)::BIGINT AS net_length, min(dt) AS first_dt, max(dt) AS last_dt,
        max(in_minute) AS peak_per_minute, count(DISTINCT wiki) AS wikis,
        first(wiki ORDER BY on_wiki DESC, wiki) AS main_wiki
    FROM named GROUP BY 1
"""

PROBABLE_REVERTS = """
    SELECT id, wiki, title, "user", length, lag(id) OVER page AS undone_id,
        lag("user") OVER page AS undone_user,
        (epoch_us(dt) - epoch_us(lag(dt) OVER page)) / 1e6 AS delay_seconds
    FROM raw_events WHERE type = 'edit' AND wiki IS NOT NULL AND title IS NOT NULL
    WINDOW page AS (PARTITION BY wiki, title ORDER BY dt, id)
    QUALIFY length <> 0 AND length = -(lag(length) OVER page)::BIGINT AND "user" <> undone_user
"""

EDIT_WARS = f"""
    WITH sides AS (
        SELECT wiki, title, "user", undone_user, count(*) AS reverts, min(delay_seconds) AS fastest
        FROM ({PROBABLE_REVERTS}) GROUP BY ALL
    )
    SELECT a.wiki, a.title, a."user" AS first_user, b."user" AS second_user,
        a.reverts AS reverts_by_first, b.reverts AS reverts_by_second,
        least(a.fastest, b.fastest) AS fastest_seconds
    FROM sides AS a JOIN sides AS b ON a.wiki = b.wiki AND a.title = b.title
        AND a."user" = b.undone_user AND b."user" = a.undone_user AND a."user" < b."user"
"""

WIKI_BURST_EPISODES = f"""
    WITH windows AS (
        SELECT wiki, date_trunc('minute', dt) + to_minutes(ahead) AS minute_ts,
            {count_where("ahead < 5")} AS short, count(*) AS long
        FROM (SELECT wiki, dt, unnest(range(60)) AS ahead FROM raw_events WHERE wiki IS NOT NULL)
        GROUP BY 1, 2
    ),
    bursts AS (
        SELECT *, minute_ts - to_minutes(row_number() OVER (PARTITION BY wiki ORDER BY minute_ts))
            AS episode
        FROM windows WHERE short >= 5 AND 12 * short >= 3 * long
    )
    SELECT wiki, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute,
        max(short) AS peak_events_5m, max(12 * short / long) AS peak_score
    FROM bursts GROUP BY wiki, episode
"""

STREAM_USER_SESSIONS = f"""
    WITH marked AS (
        SELECT *, dt > lag(dt) OVER (PARTITION BY "user" ORDER BY dt) + to_minutes(30) AS opens
        FROM raw_events WHERE "user" <> ''
    ),
    numbered AS (
        SELECT *, {count_where("opens")} OVER (PARTITION BY "user" ORDER BY dt) AS session
        FROM marked
    )
    SELECT "user", min(dt) AS session_start, max(dt) AS session_end, count(*) AS events,
        {count_where("type = 'edit'")} AS edits, coalesce(sum(length), 0)::BIGINT AS net_length
    FROM numbered GROUP BY "user", session
"""

STREAM_PAGE_STATE = """
    SELECT wiki, title, count(*) OVER page AS revisions,
        coalesce(sum(length) OVER page, 0)::BIGINT AS net_length,
        id AS last_id, dt AS last_dt, "user" AS last_user, patrolled AS last_patrolled
    FROM raw_events WHERE type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL
    WINDOW page AS (PARTITION BY wiki, title)
    QUALIFY row_number() OVER (page ORDER BY dt DESC, id DESC) = 1
"""

PATROL_BACKLOG = f"""
    SELECT wiki, count(*) AS pages, count(since) AS waiting,
        {count_where(f"since + to_hours(1) < {EXPORTED_AT}")} AS waiting_over_hour,
        {count_where(f"since + to_hours(24) < {EXPORTED_AT}")} AS waiting_over_day,
        min(since) AS oldest_waiting
    FROM (SELECT *, if(last_patrolled, NULL, last_dt) AS since FROM ({STREAM_PAGE_STATE}))
    WHERE last_patrolled IS NOT NULL GROUP BY 1
"""

STREAM_FILTER_HIT_FOLLOWUPS = """
    SELECT hit.id, hit.dt, hit.wiki, hit."user", count(edit.id) AS edits,
        min(edit.dt) AS first_edit_dt
    FROM (SELECT * FROM raw_events WHERE log_type = 'abusefilter') AS hit
    LEFT JOIN (SELECT * FROM raw_events WHERE type = 'edit' AND "user" <> '') AS edit
        ON edit."user" = hit."user" AND edit.wiki = hit.wiki AND edit.id <> hit.id
        AND edit.dt BETWEEN hit.dt AND hit.dt + to_minutes(10)
    GROUP BY ALL
"""
