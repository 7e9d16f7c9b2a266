"""DuckDB SQL equivalents of the queries in ``incremental``, each expressed as a full recomputation."""

from clickmill.plans.batch_sql import (
    PARTITION_COUNTS,
    OUTPUT_TABLE_CTES,
    DAILY_USER_AGGREGATES,
    build_cleaned_events_sql,
    build_daily_funnel_sql,
)
from clickmill.plans.inputs_sql import (
    COMBINED_DELIVERIES,
    CONTENT_RULE_CASES,
    CLEANING_CTES,
    REPAIRED_TIMESTAMP,
    build_cleaning_ctes,
)

_COMBINED_CLEANING_CTES = build_cleaning_ctes(
    COMBINED_DELIVERIES, "batch_no, ingest_seq"
)
_FIRST_BATCH_EVENTS = "(SELECT * FROM kept WHERE batch_no = 1)"

UNION_BY_NAME = f"SELECT * FROM {COMBINED_DELIVERIES}"

MERGE_DELIVERY_INTO_CLEANED = f"""WITH {_COMBINED_CLEANING_CTES},
earlier AS ({build_cleaned_events_sql(_FIRST_BATCH_EVENTS)}),
changed AS (({build_cleaned_events_sql("kept")}) EXCEPT SELECT * FROM earlier)
SELECT changed.*, CASE WHEN earlier.event_ts IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM changed LEFT JOIN earlier ON changed.event_id IS NOT DISTINCT FROM earlier.event_id"""

UPSERT_DAILY_USER_SUMMARY = f"""WITH {_COMBINED_CLEANING_CTES}
SELECT user_id, date, {DAILY_USER_AGGREGATES},
    CASE WHEN min(batch_no) = 2 THEN 'insert' WHEN max(batch_no) = 2 THEN 'update' ELSE 'unchanged' END AS change_type
FROM kept WHERE user_id IS NOT NULL GROUP BY user_id, date"""

RESTATE_FUNNEL_AFTER_DELIVERY = f"""WITH {_COMBINED_CLEANING_CTES}
SELECT restated.*, earlier.signup_users AS previous_signup_users,
    earlier.purchase_after_click_users AS previous_purchase_users
FROM ({build_daily_funnel_sql("kept")}) restated LEFT JOIN ({build_daily_funnel_sql(_FIRST_BATCH_EVENTS)}) earlier USING (date)
WHERE date IN (SELECT date FROM kept WHERE batch_no = 2 AND user_id IS NOT NULL)"""

APPLY_DELIVERY_RUN = (
    f"WITH {_COMBINED_CLEANING_CTES}, {OUTPUT_TABLE_CTES} {PARTITION_COUNTS}"
)

REPLAY_QUARANTINE = f"""WITH {CLEANING_CTES},
repaired AS (
    SELECT *, event_ts IS NULL AS was_malformed, coalesce(event_ts, {REPAIRED_TIMESTAMP}) AS instant
    FROM timed
)
SELECT ingest_seq, event_id, instant AS event_ts, CASE WHEN instant IS NULL THEN 'malformed_timestamp'
    WHEN row_number() OVER (PARTITION BY event_id, instant IS NULL ORDER BY was_malformed, ingest_seq) > 1
        THEN 'duplicate_event_id'
    {CONTENT_RULE_CASES} ELSE 'recovered' END AS outcome
FROM repaired QUALIFY was_malformed"""
