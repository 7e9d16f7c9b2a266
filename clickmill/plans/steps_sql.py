"""DuckDB SQL reference queries for the plans in ``steps``."""

from clickmill.plans.inputs_sql import (
    DURATION_BUCKET,
    EVENT_ORDER,
    EVENT_FIELDS_SQL,
    CLEANING_CTES,
    build_session_minutes_sql,
)

_JSON_PAYLOADS = "(SELECT ingest_seq, CASE WHEN json_valid(payload) THEN payload END AS members FROM raw_events)"

_SESSION_CTES = f"""{CLEANING_CTES},
sessions AS (
    SELECT session_id, {build_session_minutes_sql("min(event_ts)", "max(event_ts)")} AS session_duration_minutes,
        {DURATION_BUCKET} AS session_duration_bucket
    FROM kept WHERE session_id IS NOT NULL GROUP BY session_id
)"""

PARSED_TIMESTAMPS = (
    f"WITH {CLEANING_CTES} SELECT ingest_seq, event_timestamp, event_ts FROM timed"
)

DATES_AND_HOURS = f"""WITH {CLEANING_CTES}
SELECT ingest_seq, source_date, event_ts::DATE AS date, hour(event_ts)::SMALLINT AS hour
FROM timed WHERE event_ts IS NOT NULL"""

FIRST_ARRIVALS = f"""WITH {CLEANING_CTES}
SELECT ingest_seq, source_date, {EVENT_FIELDS_SQL}
FROM judged WHERE verdict NOT IN ('malformed_timestamp', 'duplicate_event_id')"""

HUMAN_ROWS = "SELECT * FROM raw_events WHERE is_bot IS NOT TRUE"

ALLOWED_TYPE_ROWS = "SELECT * FROM raw_events WHERE event_type IN ('page_view', 'click', 'signup', 'purchase')"

ALLOWED_DEVICE_ROWS = (
    "SELECT * FROM raw_events WHERE device_type IN ('mobile', 'web', 'tablet')"
)

FILLED_DEFAULTS = """
SELECT ingest_seq, coalesce(country_code, 'UNKNOWN') AS country_code,
    coalesce(event_category, 'unknown') AS event_category
FROM raw_events"""

PAYLOAD_FIELDS = f"""
SELECT ingest_seq, members ->> '$.page' AS page, members ->> '$.referrer' AS referrer,
    members ->> '$.product_id' AS product_id
FROM {_JSON_PAYLOADS}"""

PAYLOAD_VALUES = f"""
SELECT ingest_seq, coalesce(nullif(try_cast(members ->> '$.value' AS DOUBLE), 'NaN'::DOUBLE), 0) AS purchase_value
FROM {_JSON_PAYLOADS}"""

PURCHASE_AMOUNTS = f"""WITH {CLEANING_CTES}
SELECT ingest_seq, event_type, purchase_value, if(event_type = 'purchase', purchase_value, 0) AS purchase_amount
FROM kept"""

SESSION_LENGTHS = (
    f"WITH {_SESSION_CTES} SELECT session_id, session_duration_minutes FROM sessions"
)

SESSION_CLASSES = f"""WITH {_SESSION_CTES}
SELECT session_duration_bucket, count(*) AS session_count, min(session_duration_minutes) AS min_minutes,
    max(session_duration_minutes) AS max_minutes
FROM sessions GROUP BY ALL"""

SESSION_ATTRIBUTES = f"""WITH {_SESSION_CTES}
SELECT session_id, ingest_seq, session_duration_minutes, session_duration_bucket
FROM kept LEFT JOIN sessions USING (session_id)"""

SEQUENCE_NUMBERS = f"""WITH {CLEANING_CTES}
SELECT ingest_seq, user_id, date, event_ts, event_id,
    if(user_id IS NULL, NULL,
        row_number() OVER (PARTITION BY user_id, date ORDER BY {EVENT_ORDER})) AS event_sequence_number
FROM kept"""

SORTED_EVENTS = f"""WITH {CLEANING_CTES}
SELECT user_id, date, event_ts, event_id, event_type FROM kept ORDER BY user_id NULLS LAST, date, {EVENT_ORDER}"""

PURCHASE_RATES = f"""WITH {CLEANING_CTES}
SELECT country_code, date, count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    round_even(coalesce(purchase_count / nullif(click_count, 0), 0) * 1e6, 0) / 1e6 AS purchases_per_click
FROM kept GROUP BY country_code, date"""

STORED_EVENT_COUNTS = (
    f"WITH {CLEANING_CTES} SELECT date, count(*) AS row_count FROM kept GROUP BY date"
)

QUARANTINE_COUNTS = f"""WITH {CLEANING_CTES}
SELECT source_date, verdict AS bad_record_reason, count(*) AS row_count
FROM judged WHERE verdict = 'malformed_timestamp' GROUP BY ALL"""
