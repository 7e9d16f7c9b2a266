"""DuckDB SQL equivalents of the queries in ``landing``."""

from clickmill.plans.batch_sql import PARTITION_COUNTS, OUTPUT_TABLE_CTES
from clickmill.plans.inputs_sql import (
    COMBINED_DELIVERIES,
    LINES_CTE,
    RECORDS_CTE,
    build_cleaning_ctes,
)
from clickmill.schema import EVENT_FIELDS

# DuckDB's payload serialization may differ from Spark's in key order and number formatting.
SCANNED_RECORDS = f"WITH {LINES_CTE}, {RECORDS_CTE} SELECT *, payload ->> '$.page' AS page FROM records"

REQUIRE_COLUMNS = f"""WITH {LINES_CTE},
members AS (
    SELECT *, json_type(record, '$.' || field_name) AS kind
    FROM (SELECT file_path, record, unnest({list(EVENT_FIELDS)}) AS field_name FROM lines WHERE is_input)
)
SELECT file_path, field_name, count(record) AS record_count, count(kind) AS present_count,
    count(*) FILTER (kind <> 'NULL') AS filled_count,
    sum(count(kind)) OVER (PARTITION BY field_name) = 0 AS missing_in_input
FROM members GROUP BY file_path, field_name"""

_LANDED_EVENTS = f"(SELECT * FROM {COMBINED_DELIVERIES} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY source_date))"

SINK_PARTITIONED_JSONL = f"""
SELECT source_date, count(*) AS line_count, count(DISTINCT event_id) AS distinct_event_ids,
    count(*) FILTER (country_code IS NULL) AS null_country_lines,
    count(*) FILTER (CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT') AS object_payload_lines
FROM {_LANDED_EVENTS} GROUP BY source_date"""

LAND_AND_REFRESH_RUN = f"""WITH {build_cleaning_ctes(_LANDED_EVENTS, "source_date, ingest_seq")}, {OUTPUT_TABLE_CTES},
money (table_name, partition_date, value_total) AS (
    SELECT 'cleaned_events', date::VARCHAR, sum(purchase_value) FROM cleaned_events GROUP BY date
    UNION ALL SELECT 'daily_user_summary', date::VARCHAR, sum(purchase_total) FROM daily_user_summary GROUP BY date
)
SELECT *, (sum(row_count) OVER (PARTITION BY table_name))::BIGINT AS manifest_rows
FROM ({PARTITION_COUNTS}) LEFT JOIN money USING (table_name, partition_date)"""

# Records with malformed timestamps, each with the raw line that contains its extra fields.
MALFORMED_LINES = f"""WITH {LINES_CTE}, {RECORDS_CTE}, {build_cleaning_ctes("records", "file_path, record_no")}
SELECT file_path, record_no, event_id, record
FROM timed JOIN (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS record_no, record
    FROM lines WHERE record IS NOT NULL
) USING (file_path, record_no)
WHERE event_ts IS NULL"""

SALVAGE_JSON_LINES = rf"""WITH {LINES_CTE},
identified AS (SELECT *, record ->> '$.event_id' AS event_id FROM lines),
marked AS (SELECT *, bool_or(is_input) OVER (PARTITION BY event_id) AS is_known FROM identified)
SELECT file_path, is_input, count(*) AS line_count,
    count(*) FILTER (regexp_full_match(line_text, '[ \t]*')) AS blank_lines,
    count(record) AS record_lines, line_count - blank_lines - record_lines AS corrupt_lines,
    count(DISTINCT event_id) FILTER (NOT is_known) AS unseen_event_ids
FROM marked GROUP BY file_path, is_input"""
