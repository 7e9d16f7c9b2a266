"""DuckDB reference queries for ``batch``."""

from clickmill.plans.inputs_sql import (
    DURATION_BUCKET,
    EVENT_ORDER,
    CLEANING_CTES,
    LINES_CTE,
    RECORDS_CTE,
    REVENUE,
    RULE_COUNTS,
    STAGE_COUNTS,
    build_cleaning_ctes,
    funnel_steps,
    build_session_minutes_sql,
)
from clickmill.schema import FLAT_COLUMNS

FLAT_COLUMNS_SQL = ", ".join(FLAT_COLUMNS)


def build_cleaned_events_sql(events: str) -> str:
    """Build the SQL for the cleaned events table from a relation of valid events."""
    return f"""
SELECT {FLAT_COLUMNS_SQL},
    CASE WHEN session_id IS NOT NULL THEN {build_session_minutes_sql("min(event_ts) OVER session", "max(event_ts) OVER session")} END
        AS session_duration_minutes,
    {DURATION_BUCKET} AS session_duration_bucket,
    CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id, date ORDER BY {EVENT_ORDER}) END
        AS event_sequence_number
FROM {events} WINDOW session AS (PARTITION BY session_id)"""


def build_daily_funnel_sql(events: str) -> str:
    """Build the SQL for the daily funnel from a relation of valid events."""

    def build_rate_sql(to_step: str, from_step: str) -> str:
        return f"round_even(coalesce(count({to_step}) / nullif(count({from_step}), 0), 0) * 1e6, 0) / 1e6"

    return f"""
WITH {funnel_steps("steps", events, "user_id, date")}
SELECT date, {STAGE_COUNTS}, {build_rate_sql("p2", "p1")} AS signup_to_page_view_rate,
    {build_rate_sql("p3", "p2")} AS page_view_to_click_rate,
    {build_rate_sql("p4", "p3")} AS click_to_purchase_rate, {build_rate_sql("p4", "p1")} AS signup_to_purchase_rate
FROM steps GROUP BY date"""


DAILY_USER_AGGREGATES = f"""count(event_id) AS event_count, count(DISTINCT session_id) AS session_count,
    {REVENUE} AS purchase_total, min(event_ts) AS first_seen, max(event_ts) AS last_seen"""

# CTEs for the six output tables, plus ``stored_rows``, the union of their rows. Requires ``timed`` and ``kept``.
OUTPUT_TABLE_CTES = f"""
cleaned_events AS ({build_cleaned_events_sql("kept")}),
bad_records AS (
    SELECT *, 'malformed_timestamp' AS bad_record_reason, 'unknown' AS date FROM timed WHERE event_ts IS NULL
),
daily_user_summary AS (SELECT user_id, date, {DAILY_USER_AGGREGATES} FROM kept WHERE user_id IS NOT NULL GROUP BY ALL),
hourly_event_volume AS (
    SELECT event_type, date, hour, count(event_id) AS event_count, count(DISTINCT user_id) AS unique_users,
        count(DISTINCT session_id) AS unique_sessions
    FROM kept GROUP BY ALL
),
country_device_breakdown AS (
    SELECT country_code, device_type, date, count(event_id) AS event_count,
        count(*) FILTER (event_type = 'purchase') AS purchase_count, count(DISTINCT user_id) AS unique_users
    FROM kept GROUP BY ALL
),
funnel_analysis AS ({build_daily_funnel_sql("kept")}),
stored_rows (table_name, partition_date, event_count) AS (
    SELECT 'cleaned_events', date::VARCHAR, NULL FROM cleaned_events
    UNION ALL SELECT 'bad_records', date, NULL FROM bad_records
    UNION ALL SELECT 'daily_user_summary', date::VARCHAR, event_count FROM daily_user_summary
    UNION ALL SELECT 'hourly_event_volume', date::VARCHAR, event_count FROM hourly_event_volume
    UNION ALL SELECT 'country_device_breakdown', date::VARCHAR, event_count FROM country_device_breakdown
    UNION ALL SELECT 'funnel_analysis', date::VARCHAR, NULL FROM funnel_analysis
)"""

_TABLE_NAMES = [
    "cleaned_events",
    "bad_records",
    "daily_user_summary",
    "hourly_event_volume",
    "country_device_breakdown",
    "funnel_analysis",
]
_WITH_TABLES_FROM_LOG = f"WITH {CLEANING_CTES}, {OUTPUT_TABLE_CTES}"
_WITH_TABLES_FROM_FILES = f"WITH {LINES_CTE}, {RECORDS_CTE}, {build_cleaning_ctes('records', 'file_path, record_no')}, {OUTPUT_TABLE_CTES}"

CLEANED_EVENTS = f"{_WITH_TABLES_FROM_LOG} SELECT * FROM cleaned_events"
BAD_RECORDS = f"{_WITH_TABLES_FROM_LOG} SELECT * FROM bad_records"
DAILY_USER_SUMMARY = f"{_WITH_TABLES_FROM_LOG} SELECT * FROM daily_user_summary"
HOURLY_EVENT_VOLUME = f"{_WITH_TABLES_FROM_LOG} SELECT * FROM hourly_event_volume"
COUNTRY_DEVICE_BREAKDOWN = (
    f"{_WITH_TABLES_FROM_LOG} SELECT * FROM country_device_breakdown"
)
FUNNEL_ANALYSIS = f"{_WITH_TABLES_FROM_LOG} SELECT * FROM funnel_analysis"

PARTITION_COUNTS = """
SELECT table_name, partition_date, count(*) AS row_count, sum(event_count)::BIGINT AS event_total
FROM stored_rows GROUP BY ALL"""

FULL_REFRESH_RUN = f"{_WITH_TABLES_FROM_FILES} {PARTITION_COUNTS}"

# The run manifest, excluding its two wall-clock fields.
MANIFEST_COUNTS = f"""{_WITH_TABLES_FROM_FILES}
SELECT 'success' AS status, (SELECT count(DISTINCT file_path) FROM lines WHERE is_input) AS input_file_count,
    count(*) AS rows_ingested, {RULE_COUNTS},
    count(*) FILTER (verdict = 'kept' AND country_code IS NULL) AS null_country_code_flagged,
    {", ".join(f"(SELECT count(*) FROM {name}) AS {name}_rows" for name in _TABLE_NAMES)}
FROM judged"""

RESTART_STOPPED_RUN = f"""{_WITH_TABLES_FROM_LOG}
SELECT table_name, count(partition_date) AS row_count, count(DISTINCT partition_date) AS partition_count,
    count(partition_date) AS manifest_rows, 'success' AS status
FROM (SELECT unnest({_TABLE_NAMES}) AS table_name) LEFT JOIN stored_rows USING (table_name) GROUP BY table_name"""

_RETAINED_EVENTS = "(SELECT * FROM raw_events WHERE source_date >= (SELECT min(source_date) + 14 FROM raw_events))"
REFRESH_DROPS_STALE_DATES = f"WITH {build_cleaning_ctes(_RETAINED_EVENTS)}, {OUTPUT_TABLE_CTES} SELECT * FROM country_device_breakdown"

RECONCILE_OUTPUT_TABLES = f"""WITH {CLEANING_CTES}
SELECT date, count(*) AS cleaned_rows, count(event_id) AS identified_rows,
    count(event_id) FILTER (user_id IS NOT NULL) AS user_rows, identified_rows AS hourly_total,
    identified_rows AS breakdown_total, user_rows AS summary_total, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'signup') AS signup_users, true AS is_consistent
FROM kept GROUP BY date"""
