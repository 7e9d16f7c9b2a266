"""DuckDB reference queries for ``audience``."""

from clickmill.plans.inputs_sql import CALENDAR_CTE, EVENT_ORDER, CLEANING_CTES, REVENUE

_KNOWN_USER_CTES = (
    f"{CLEANING_CTES}, known AS (SELECT * FROM kept WHERE user_id IS NOT NULL)"
)

USER_EVENT_PATHS = f"""WITH {_KNOWN_USER_CTES}
SELECT date, user_id, string_agg(event_type, '>' ORDER BY {EVENT_ORDER}) AS event_path, count(*) AS path_length
FROM known GROUP BY date, user_id"""

EVENT_PATH_SEGMENTS = f"""WITH {_KNOWN_USER_CTES}
SELECT date, user_id, (place + 9999) // 10000 AS segment_no, string_agg(event_type, '>' ORDER BY place) AS event_path,
    count(*) AS path_length
FROM (SELECT *, row_number() OVER (PARTITION BY date, user_id ORDER BY {EVENT_ORDER}) AS place FROM known)
GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""WITH {_KNOWN_USER_CTES}, {CALENDAR_CTE}
SELECT calendar.date, count(DISTINCT user_id) FILTER (known.date = calendar.date) AS daily_users,
    count(DISTINCT user_id) FILTER (known.date > calendar.date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    daily_users / greatest(monthly_users, 1) AS stickiness
FROM calendar LEFT JOIN known ON known.date BETWEEN calendar.date - 29 AND calendar.date GROUP BY calendar.date"""

SIGNUP_COHORT_RETENTION = f"""WITH {_KNOWN_USER_CTES},
cohorts AS (
    SELECT user_id, min(date) AS cohort_date, count(*) OVER (PARTITION BY min(date)) AS cohort_users
    FROM known WHERE event_type = 'signup' GROUP BY user_id
)
SELECT cohort_date, (date - cohort_date)::INT AS day_offset, cohort_users, count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention_rate,
    sum({REVENUE}) OVER (PARTITION BY cohort_date ORDER BY date) AS cumulative_revenue
FROM known JOIN cohorts USING (user_id) WHERE date >= cohort_date GROUP BY cohort_date, date, cohort_users"""

WEEKLY_GROWTH_ACCOUNTING = f"""WITH {_KNOWN_USER_CTES}, {CALENDAR_CTE},
weeks AS (SELECT DISTINCT date_trunc('week', date)::DATE AS week_start FROM calendar),
activity AS (
    SELECT week_start, user_id, bool_or(date >= week_start) AS this_week, bool_or(date < week_start) AS ever_before,
        bool_or(date BETWEEN week_start - 7 AND week_start - 1) AS last_week
    FROM weeks LEFT JOIN known ON date < week_start + 7 GROUP BY ALL
)
SELECT week_start, count(*) FILTER (this_week) AS active_users,
    count(*) FILTER (this_week AND NOT ever_before) AS new_users,
    count(*) FILTER (this_week AND last_week) AS retained_users,
    count(*) FILTER (this_week AND ever_before AND NOT last_week) AS returning_users,
    count(*) FILTER (last_week AND NOT this_week) AS lost_users
FROM activity GROUP BY week_start"""

USER_PROFILES = f"""WITH {_KNOWN_USER_CTES},
marked AS (
    SELECT *, date - (dense_rank() OVER (PARTITION BY user_id ORDER BY date))::INT AS streak,
        count(*) OVER (PARTITION BY user_id, device_type) AS device_events
    FROM known
)
SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
    min(event_ts) FILTER (event_type = 'signup') AS signup_ts,
    count(DISTINCT date) AS active_days, max(streak_days) AS longest_streak_days, count(*) AS event_rows,
    count(DISTINCT session_id) AS session_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
    {REVENUE} AS purchase_total, first(device_type ORDER BY device_events DESC, device_type) AS main_device,
    last(country_code ORDER BY {EVENT_ORDER}) AS last_country
FROM (SELECT *, count(DISTINCT date) OVER (PARTITION BY user_id, streak) AS streak_days FROM marked) GROUP BY user_id"""

USER_ATTRIBUTE_HISTORY = f"""WITH {_KNOWN_USER_CTES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {EVENT_ORDER}) AS place,
        row_number() OVER (PARTITION BY user_id, country_code, device_type ORDER BY {EVENT_ORDER}) AS place_among_alike
    FROM known
),
runs AS (
    SELECT user_id, country_code, device_type, min(place) AS first_place, min(event_ts) AS valid_from,
        count(*) AS event_rows
    FROM placed GROUP BY user_id, country_code, device_type, place - place_among_alike
)
SELECT user_id, row_number() OVER history AS version_no, country_code, device_type, valid_from,
    lead(valid_from) OVER history AS valid_to, event_rows
FROM runs WINDOW history AS (PARTITION BY user_id ORDER BY first_place)"""

BUYER_RFM_SCORES = f"""WITH {_KNOWN_USER_CTES},
buyers AS (
    SELECT user_id, ((SELECT max(source_date) FROM raw_events) - max(date))::INT AS recency_days,
        count(*) AS purchase_count,
        sum(purchase_value::VARCHAR::DECIMAL(28, 2))::DOUBLE AS purchase_total
    FROM known WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_total) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers"""

TRAFFIC_CUBE = f"""WITH {CLEANING_CTES}
SELECT date, country_code, device_type, count(event_id) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions, {REVENUE} AS revenue
FROM kept GROUP BY CUBE (date, country_code, device_type) HAVING count(*) > 0"""

IDENTITY_STITCHING = f"""WITH RECURSIVE {_KNOWN_USER_CTES},
seen AS MATERIALIZED (SELECT DISTINCT user_id, session_id FROM known),
groups (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM seen
    UNION ALL
    SELECT user_id, min(offered)
    FROM (SELECT session_id, min(group_id) AS offered FROM groups JOIN seen USING (user_id) GROUP BY session_id)
    JOIN seen USING (session_id) JOIN recurring.groups USING (user_id)
    WHERE offered < group_id GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
