"""DuckDB reference queries for the live plans."""

from changeflow.plans.common_sql import (
    CAPTURED_UNTIL,
    DEDUPLICATED_DELIVERIES,
    LEADERBOARD_DELIVERIES,
    count_where,
    explode_metrics,
)

_MINUTE = "date_trunc('minute', received_at)"
_AGE_MINUTES = f"date_diff('minute', received_at, {CAPTURED_UNTIL})"
_METRICS = explode_metrics("change_events")
_METRIC_COUNTS = f"metric_group, metric_name, count(*) AS value FROM {_METRICS}"
_USER_COUNTS = f'"user", count(*) AS events FROM {LEADERBOARD_DELIVERIES}'
_WINDOW_JOIN = f"""
    JOIN (VALUES (5), (60)) AS w(window_minutes) ON {_AGE_MINUTES} BETWEEN 0 AND window_minutes - 1
"""

METRIC_ROWS = f"SELECT arrival_no, metric_group, metric_name FROM {_METRICS}"

COUNTERS_BY_MINUTE = f"SELECT {_MINUTE} AS minute_ts, {_METRIC_COUNTS} GROUP BY ALL"

COUNTERS_BY_DAY = f"SELECT received_at::DATE AS day, {_METRIC_COUNTS} GROUP BY ALL"

COUNTERS_ALL_TIME = f"SELECT {_METRIC_COUNTS} GROUP BY ALL"

USER_COUNTS_BY_MINUTE = f"SELECT {_MINUTE} AS minute_ts, {_USER_COUNTS} GROUP BY ALL"

USER_COUNTS_BY_DAY = f"SELECT received_at::DATE AS day, {_USER_COUNTS} GROUP BY ALL"

TOP_USERS_ALL_TIME = (
    f"SELECT {_USER_COUNTS} GROUP BY 1 ORDER BY 2 DESC, 1 DESC LIMIT 10"
)

ROLLING_COUNTERS = (
    f"SELECT window_minutes, {_METRIC_COUNTS} {_WINDOW_JOIN} GROUP BY ALL"
)

ROLLING_TOP_USERS = f"""
    SELECT window_minutes, {_USER_COUNTS} {_WINDOW_JOIN} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY window_minutes ORDER BY count(*) DESC, "user") <= 10
    ORDER BY 1, 3 DESC, 2
"""

SPIKE_SCORE = f"""
    SELECT {count_where(f"{_AGE_MINUTES} < 5")} AS events_5m, count(*) AS events_1h,
        if(events_1h > 0, 12 * events_5m / events_1h, 0) AS spike_score
    FROM change_events WHERE type IS NOT NULL AND {_AGE_MINUTES} BETWEEN 0 AND 59
"""

STREAM_SLIDING_COUNTERS = f"""
    SELECT window_minutes, minute_ts + to_minutes(ahead) AS minute_ts, metric_group, metric_name,
        sum(value)::BIGINT AS value
    FROM (
        SELECT *, unnest(range(window_minutes)) AS ahead
        FROM (SELECT *, unnest([5, 60]) AS window_minutes FROM ({COUNTERS_BY_MINUTE}))
    )
    GROUP BY 1, 2, 3, 4
"""

STREAM_ROLLING_TOP_USERS = f"""
    SELECT minute_ts,
        (row_number() OVER (PARTITION BY minute_ts ORDER BY count(*) DESC, "user"))::INT
            AS position,
        "user", count(*) AS events
    FROM (
        SELECT {_MINUTE} + to_minutes(unnest(range(5))) AS minute_ts, "user"
        FROM {LEADERBOARD_DELIVERIES}
    )
    GROUP BY minute_ts, "user" QUALIFY position <= 10
"""

STREAM_WIKI_SPIKE_SCORES = f"""
    SELECT wiki, minute_ts,
        (sum(events) OVER (by_time RANGE to_minutes(4) PRECEDING))::BIGINT AS events_5m,
        (sum(events) OVER (by_time RANGE to_minutes(59) PRECEDING))::BIGINT AS events_1h,
        12 * events_5m / events_1h AS spike_score
    FROM (
        SELECT wiki, {_MINUTE} AS minute_ts, count(*) AS events FROM change_events
        WHERE type IS NOT NULL AND wiki IS NOT NULL GROUP BY ALL
    )
    WINDOW by_time AS (PARTITION BY wiki ORDER BY minute_ts)
"""

STREAM_BURST_ALERTS = f"""
    WITH known AS (SELECT * FROM change_events WHERE type IS NOT NULL AND wiki IS NOT NULL)
    SELECT wiki, {_MINUTE} + to_minutes(ahead) AS minute_ts,
        {count_where("ahead < 5")} AS events_5m, count(*) AS events_1h,
        12 * events_5m / events_1h AS spike_score
    FROM (SELECT wiki, received_at, unnest(range(60)) AS ahead FROM known)
    GROUP BY 1, 2 HAVING events_5m >= 5 AND spike_score >= 3
"""

STREAM_EVENT_TIME_ACTIVITY = f"""
    SELECT date_trunc('minute', dt) AS minute_ts, count(*) AS events,
        count(DISTINCT "user") AS user_count,
        {count_where("bot")} AS bots, {count_where("NOT bot")} AS humans
    FROM {DEDUPLICATED_DELIVERIES} GROUP BY 1
"""

COUNTER_REBUILD_FROM_EVENTS = f"""
    SELECT *, count(*) AS value FROM (
        SELECT unnest(['minute', 'day', 'all']) AS grain,
            unnest([date_trunc('minute', dt), date_trunc('day', dt), NULL]) AS period_start,
            metric_group, metric_name
        FROM {explode_metrics("raw_events")}
    )
    GROUP BY ALL
"""

DAILY_LEADERBOARD_HISTORY = r"""
    WITH boards AS (
        SELECT DISTINCT try_strptime(board_key[:10], '%m-%d-%Y')::DATE AS day, "user", score
        FROM board_scores WHERE regexp_full_match(board_key, '\d\d-\d\d-\d{4}:top_users')
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, "user" DESC) AS place
        FROM boards WHERE day IS NOT NULL
    )
    SELECT this.day, this.place::INT AS position, this."user", this.score,
        earlier.place AS previous_position
    FROM ranked AS this
    LEFT JOIN ranked AS earlier ON earlier.day = this.day - 1 AND earlier."user" = this."user"
    WHERE this.place <= 10
"""

USER_RETURN_COHORTS = r"""
    WITH listed AS (
        SELECT "user", score,
            date_trunc('week', try_strptime(board_key[:10], '%m-%d-%Y'))::DATE AS week
        FROM (SELECT DISTINCT * FROM board_scores)
        WHERE regexp_full_match(board_key, '\d\d-\d\d-\d{4}:top_users') AND week IS NOT NULL
    ),
    firsts AS (SELECT "user", min(week) AS cohort_week FROM listed GROUP BY 1),
    grid AS (
        SELECT cohort_week, count(*) AS cohort_users,
            unnest(range(((SELECT max(week) FROM listed) - cohort_week) // 7 + 1))::INT
                AS weeks_later
        FROM firsts GROUP BY 1
    ),
    active AS (
        SELECT cohort_week, (week - cohort_week) // 7 AS later,
            count(DISTINCT "user") AS users, sum(score) AS scores
        FROM listed JOIN firsts USING ("user") GROUP BY 1, 2
    )
    SELECT grid.cohort_week, weeks_later, cohort_users, coalesce(users, 0) AS active_users,
        coalesce(scores, 0)::BIGINT AS events, active_users / cohort_users AS return_rate
    FROM grid LEFT JOIN active ON grid.cohort_week = active.cohort_week AND weeks_later = later
"""
