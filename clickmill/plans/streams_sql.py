"""DuckDB SQL reference queries that compute the final results of ``streams`` in batch."""

from clickmill.plans import batch_sql
from clickmill.plans.inputs_sql import (
    CLEANING_CTES,
    LINES_CTE,
    RECORDS_CTE,
    build_cleaning_ctes,
)
from clickmill.plans.navigation_sql import SESSIONS_CTE

STREAM_INGEST_QUARANTINE = f"""WITH {LINES_CTE}, {RECORDS_CTE}, {build_cleaning_ctes("records", "file_path, record_no")}
SELECT if(event_ts IS NULL, 'bad_records', 'landed_events') AS table_name,
    coalesce(event_ts::DATE::VARCHAR, 'unknown') AS partition_date, file_path, count(*) AS row_count
FROM timed GROUP BY ALL"""

STREAM_CLEAN_EVENTS = (
    f"WITH {CLEANING_CTES} SELECT {batch_sql.FLAT_COLUMNS_SQL} FROM kept"
)

STREAM_QUALITY_COUNTERS = f"""WITH {CLEANING_CTES}
SELECT source_date, verdict, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source_date) AS share
FROM judged GROUP BY source_date, verdict"""

STREAM_HOURLY_VOLUME = f"""WITH {CLEANING_CTES}
SELECT event_type, date, hour, count(event_id) FILTER (in_time) AS event_count,
    count(DISTINCT user_id) FILTER (in_time) AS unique_users,
    count(DISTINCT session_id) FILTER (in_time) AS unique_sessions,
    count(*) FILTER (NOT in_time) AS late_rows
FROM (SELECT *, source_date <= date + 2 AS in_time FROM kept) GROUP BY ALL"""

STREAM_DAILY_USER_UPSERT = batch_sql.DAILY_USER_SUMMARY

STREAM_SESSION_DURATIONS = f"""WITH {CLEANING_CTES}, {SESSIONS_CTE}
SELECT session_id, session_start, session_end, event_rows, session_duration_minutes, session_duration_bucket
FROM sessions"""

STREAM_FUNNEL = batch_sql.FUNNEL_ANALYSIS

STREAM_CLICK_PURCHASE_JOIN = f"""WITH {CLEANING_CTES}
SELECT p.event_id AS purchase_event_id, c.event_id AS click_event_id, user_id, product_id, p.event_ts AS purchase_ts,
    c.event_ts AS click_ts, p.purchase_value
FROM kept p JOIN kept c USING (user_id, product_id)
WHERE p.event_type = 'purchase' AND c.event_type = 'click'
    AND c.event_ts BETWEEN p.event_ts - INTERVAL 30 MINUTE AND p.event_ts"""

STREAM_TRENDING_PRODUCTS = f"""WITH {CLEANING_CTES},
clicks AS (
    SELECT product_id, date_trunc('hour', event_ts) - to_hours(unnest(range(6))) AS window_start
    FROM kept WHERE event_type = 'click' AND product_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS product_rank, product_id,
    count(*) AS click_count
FROM clicks GROUP BY window_start, product_id QUALIFY product_rank <= 5"""
