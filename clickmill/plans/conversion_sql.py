"""DuckDB reference queries for ``conversion``."""

from clickmill.plans.inputs_sql import (
    EVENT_ORDER,
    IS_INTERACTION,
    CLEANING_CTES,
    STAGE_COUNTS,
    funnel_steps,
    build_seconds_between_sql,
)

_DAILY_FUNNEL_CTES = (
    f"{CLEANING_CTES}, {funnel_steps('steps', 'kept', 'user_id, date')}"
)
_TOUCHPOINTS = "(SELECT * FROM kept WHERE event_type IN ('page_view', 'click') AND referrer IS NOT NULL)"
_PURCHASES = "(SELECT * FROM kept WHERE event_type = 'purchase')"

USER_FUNNEL_STAGES = f"""WITH {_DAILY_FUNNEL_CTES}
SELECT date, user_id, list_count([p1, p2, p3, p4])::INT AS depth, p1 IS NOT NULL AS reached_signup,
    p2 IS NOT NULL AS reached_page_view, p3 IS NOT NULL AS reached_click, p4 IS NOT NULL AS reached_purchase
FROM steps"""

FUNNEL_BY_SEGMENT = f"""WITH {_DAILY_FUNNEL_CTES},
signups AS (
    SELECT * FROM kept WHERE event_type = 'signup'
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY {EVENT_ORDER}) = 1
)
SELECT date, country_code, device_type, referrer, {STAGE_COUNTS}
FROM steps JOIN signups USING (user_id, date) GROUP BY ALL"""

FUNNEL_STEP_LATENCY = f"""WITH {_DAILY_FUNNEL_CTES},
waits AS (
    SELECT date, unnest(['page_view', 'click', 'purchase']) AS step,
        unnest([{build_seconds_between_sql("t1", "t2")}, {build_seconds_between_sql("t2", "t3")}, {build_seconds_between_sql("t3", "t4")}]) AS wait
    FROM steps
)
SELECT date, step, count(*) AS users, list(wait ORDER BY wait)[(count(*) + 1) // 2] AS p50_seconds,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds, max(wait) AS max_seconds
FROM waits WHERE wait IS NOT NULL GROUP BY date, step"""

FUNNEL_CONVERSION_WINDOW = f"""WITH {CLEANING_CTES},
in_time AS (
    SELECT * FROM kept
    QUALIFY event_ts <= min(event_ts) FILTER (event_type = 'signup') OVER (PARTITION BY user_id) + INTERVAL 168 HOUR
),
{funnel_steps("steps", "in_time", "user_id")}
SELECT user_id, t1 AS signup_ts, t2 AS page_view_ts, t3 AS click_ts, t4 AS purchase_ts,
    list_count([p1, p2, p3, p4])::INT AS depth
FROM steps"""

CONFIGURED_FUNNELS = f"""WITH RECURSIVE {CLEANING_CTES},
steps AS (SELECT *, row_number() OVER (PARTITION BY funnel_name ORDER BY step_no) AS depth FROM funnel_steps),
placed AS MATERIALIZED (
    SELECT session_id, event_type, page, row_number() OVER (PARTITION BY session_id ORDER BY {EVENT_ORDER}) AS place
    FROM kept WHERE session_id IS NOT NULL
),
fits AS MATERIALIZED (
    SELECT funnel_name, session_id, depth, place FROM placed JOIN steps USING (event_type)
    WHERE page_prefix IS NULL OR starts_with(page, page_prefix)
),
reached (funnel_name, session_id, depth, place) AS (
    SELECT funnel_name, session_id, depth, min(place) FROM fits WHERE depth = 1 GROUP BY ALL
    UNION ALL
    SELECT funnel_name, session_id, fits.depth, min(fits.place) FROM reached JOIN fits USING (funnel_name, session_id)
    WHERE fits.depth = reached.depth + 1 AND fits.place > reached.place GROUP BY ALL
),
counts AS (
    SELECT funnel_name, step_no, count(session_id) AS session_count
    FROM steps LEFT JOIN reached USING (funnel_name, depth) GROUP BY ALL
)
SELECT *, session_count / if(lag(session_count) OVER funnel = 0, 1, lag(session_count) OVER funnel) AS step_rate
FROM counts WINDOW funnel AS (PARTITION BY funnel_name ORDER BY step_no)"""

LAST_TOUCH_ATTRIBUTION = f"""WITH {CLEANING_CTES}
SELECT p.event_id, p.user_id, p.event_ts, p.purchase_value, coalesce(t.referrer, 'direct') AS credited_referrer,
    t.event_ts AS touch_ts
FROM {_PURCHASES} p LEFT JOIN (SELECT * FROM {_TOUCHPOINTS} WHERE referrer <> 'direct') t
    ON t.user_id = p.user_id AND t.event_ts BETWEEN p.event_ts - INTERVAL 168 HOUR AND p.event_ts
    AND (t.event_ts < p.event_ts OR t.event_id < p.event_id OR p.event_id IS NULL)
QUALIFY row_number() OVER (PARTITION BY p.ingest_seq ORDER BY t.event_ts DESC, t.event_id DESC NULLS FIRST) = 1"""

LINEAR_ATTRIBUTION = f"""WITH {CLEANING_CTES},
shares AS (
    SELECT p.date, p.purchase_value, coalesce(t.referrer, 'direct') AS referrer,
        1 / count(*) OVER (PARTITION BY p.ingest_seq) AS part
    FROM {_PURCHASES} p LEFT JOIN {_TOUCHPOINTS} t
        ON t.user_id = p.user_id AND t.event_ts >= p.event_ts - INTERVAL 168 HOUR AND t.event_ts < p.event_ts
)
SELECT date, referrer, sum(part) AS credited_purchases, sum(part * purchase_value) AS credited_revenue
FROM shares GROUP BY ALL"""

ABANDONED_PRODUCT_CLICKS = f"""WITH {CLEANING_CTES}
SELECT user_id, product_id, count(*) AS open_clicks, min(event_ts) AS first_click_ts, max(event_ts) AS last_click_ts,
    EXISTS (SELECT 1 FROM {_PURCHASES} p WHERE p.user_id = c.user_id AND p.product_id = c.product_id) AS bought_before
FROM kept c
WHERE event_type = 'click' AND user_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM {_PURCHASES} p
    WHERE p.user_id = c.user_id AND p.product_id = c.product_id AND p.event_ts >= c.event_ts
)
GROUP BY user_id, product_id"""

TOP_PRODUCTS_DAILY = f"""WITH {CLEANING_CTES},
sales AS (
    SELECT date, product_id, sum(purchase_value::VARCHAR::DECIMAL(28, 2)) AS cents, count(*) AS purchase_count,
        count(DISTINCT user_id) AS buyers
    FROM {_PURCHASES} WHERE product_id IS NOT NULL GROUP BY ALL
),
clicks AS (SELECT date, product_id, count(*) AS clicked FROM kept WHERE event_type = 'click' GROUP BY ALL)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY cents DESC, product_id))::INT AS product_rank, product_id,
    cents::DOUBLE AS revenue, purchase_count, buyers, coalesce(clicked, 0) AS click_count
FROM sales LEFT JOIN clicks USING (date, product_id) QUALIFY product_rank <= 10"""

PRODUCT_AFFINITY = f"""WITH {CLEANING_CTES},
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (SELECT DISTINCT session_id, product_id FROM kept WHERE {IS_INTERACTION} AND session_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_sessions, a.sessions AS sessions_a,
    b.sessions AS sessions_b,
    count(*) * (SELECT count(DISTINCT session_id) FROM baskets) / (a.sessions * b.sessions) AS lift
FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions HAVING count(*) >= 2"""
