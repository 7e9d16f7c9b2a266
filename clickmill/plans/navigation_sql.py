"""DuckDB SQL equivalents of the queries in ``navigation``."""

from clickmill.plans.inputs_sql import (
    DURATION_BUCKET,
    EVENT_ORDER,
    IS_VIEW,
    CLEANING_CTES,
    REVENUE,
    build_session_minutes_sql,
    build_seconds_between_sql,
)

_SESSION_WINDOW = f"(PARTITION BY session_id ORDER BY {EVENT_ORDER})"

# One row per session; requires the ``kept`` CTE.
SESSIONS_CTE = f"""sessions AS (
    SELECT session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
        {build_session_minutes_sql("session_start", "session_end")} AS session_duration_minutes, {DURATION_BUCKET} AS session_duration_bucket,
        count(*) AS event_rows, count(DISTINCT user_id) AS user_count, count(DISTINCT date) AS date_count,
        bool_or(event_type = 'purchase') AS bought, {REVENUE} AS spent
    FROM kept WHERE session_id IS NOT NULL GROUP BY session_id
)"""

SESSION_BOUNDS = f"WITH {CLEANING_CTES}, {SESSIONS_CTE} SELECT * EXCLUDE (bought, spent) FROM sessions"

SESSION_BUCKET_DAILY = f"""WITH {CLEANING_CTES}, {SESSIONS_CTE}
SELECT session_start::DATE AS start_date, session_duration_bucket, count(*) AS session_count,
    count(*) FILTER (event_rows = 1) AS bounce_sessions, count(*) FILTER (bought) AS buying_sessions,
    sum(spent) AS revenue,
    median(session_duration_minutes) AS median_minutes
FROM sessions GROUP BY ALL"""

INACTIVITY_SESSIONS = f"""WITH {CLEANING_CTES},
pauses AS (
    SELECT *, {build_seconds_between_sql(f"lag(event_ts) OVER (PARTITION BY user_id ORDER BY {EVENT_ORDER})", "event_ts")} AS pause
    FROM kept WHERE user_id IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS event_rows,
    count(DISTINCT session_id) AS session_ids
FROM visits GROUP BY ALL"""

PEAK_CONCURRENT_SESSIONS = f"""WITH {CLEANING_CTES}, {SESSIONS_CTE},
starts AS (
    SELECT session_start, (
        SELECT count(*) FROM sessions other
        WHERE sessions.session_start BETWEEN other.session_start AND other.session_end
    ) AS open_sessions
    FROM sessions
)
SELECT date_trunc('hour', session_start) AS hour_start, count(*) AS started_sessions,
    max(open_sessions) AS peak_sessions,
    first(session_start ORDER BY open_sessions DESC, session_start) AS peak_at
FROM starts GROUP BY 1"""

PAGE_ENGAGEMENT = f"""WITH {CLEANING_CTES},
dwells AS (SELECT *, {build_seconds_between_sql("event_ts", f"lead(event_ts) OVER {_SESSION_WINDOW}")} AS dwell FROM kept),
page_views AS (
    SELECT *, lag(page) OVER {_SESSION_WINDOW} IS NULL AS enters, lead(page) OVER {_SESSION_WINDOW} IS NULL AS leaves
    FROM dwells WHERE {IS_VIEW}
)
SELECT page, count(*) AS views, count(DISTINCT user_id) AS unique_users, count(*) FILTER (enters) AS entrances,
    count(*) FILTER (leaves) AS exits, avg(dwell) AS mean_dwell_seconds
FROM page_views GROUP BY page"""

PAGE_TRANSITIONS = f"""WITH {CLEANING_CTES},
moves AS (SELECT session_id, page AS from_page, lead(page) OVER {_SESSION_WINDOW} AS to_page FROM kept WHERE {IS_VIEW})
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves WHERE to_page IS NOT NULL GROUP BY from_page, to_page"""

STEPS_TO_PURCHASE_PAGE = f"""WITH RECURSIVE {CLEANING_CTES},
located AS (SELECT * FROM kept WHERE page IS NOT NULL AND session_id IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT page AS source, lead(page) OVER {_SESSION_WINDOW} AS target FROM located),
routes (page, steps) USING KEY (page) AS (
    SELECT DISTINCT page, 0 FROM located WHERE event_type = 'purchase'
    UNION ALL
    SELECT DISTINCT source, steps + 1 FROM links JOIN routes ON target = page
    WHERE source NOT IN (SELECT page FROM recurring.routes)
)
SELECT page, steps AS min_steps, (
    SELECT min(target) FROM links JOIN routes nearer ON nearer.page = target
    WHERE source = routes.page AND nearer.steps = routes.steps - 1
) AS next_page
FROM (SELECT DISTINCT page FROM located) LEFT JOIN routes USING (page)"""

FREQUENT_PAGE_PATHS = f"""WITH RECURSIVE {CLEANING_CTES},
trails AS MATERIALIZED (
    SELECT session_id, page, row_number() OVER {_SESSION_WINDOW} AS place
    FROM (SELECT * FROM kept WHERE {IS_VIEW} QUALIFY page IS DISTINCT FROM lag(page) OVER {_SESSION_WINDOW})
),
paths (session_id, place, pages, session_count) AS (
    SELECT session_id, place, [page], 0::BIGINT FROM trails
    UNION ALL
    SELECT *, count(DISTINCT session_id) OVER (PARTITION BY longer) AS support
    FROM (
        SELECT trails.session_id, trails.place, list_append(pages, page) AS longer
        FROM paths JOIN trails ON trails.session_id = paths.session_id AND trails.place = paths.place + 1
    )
    QUALIFY support >= 2 AND support * 1000 >= (SELECT count(DISTINCT session_id) FROM trails)
)
SELECT DISTINCT pages, len(pages)::INT AS path_length, session_count FROM paths WHERE len(pages) > 1"""
