"""DuckDB SQL equivalents of the queries in ``health``."""

from clickmill.plans.inputs_sql import (
    CALENDAR_CTE,
    CLEANING_CTES,
    REPAIRED_TIMESTAMP,
    REVENUE,
    RULE_COUNTS,
)
from clickmill.schema import DROP_RULES, EVENT_FIELDS

QUALITY_REPORT = f"""WITH {CLEANING_CTES}
SELECT count(*) AS input_rows, {RULE_COUNTS},
    count(*) FILTER (verdict = 'kept' AND country_code IS NULL) AS null_country_code_flagged,
    count(*) FILTER (verdict = 'kept') AS kept_rows
FROM judged"""

QUALITY_VERDICTS = (
    f"WITH {CLEANING_CTES} SELECT ingest_seq, event_id, event_ts, verdict FROM judged"
)

RULE_OVERLAP = f"""WITH {CLEANING_CTES},
valued AS (
    SELECT *, CASE WHEN json_valid(payload) THEN nullif(try_cast(payload ->> '$.value' AS DOUBLE), 'NaN'::DOUBLE) END
        AS purchase_value
    FROM judged
)
SELECT concat_ws(',', if(verdict IN ('malformed_timestamp', 'duplicate_event_id'), verdict, NULL),
        if(is_bot, 'bot_traffic', NULL),
        if(event_type IN ('page_view', 'click', 'signup', 'purchase'), NULL, 'invalid_event_type'),
        if(device_type NOT IN ('mobile', 'web', 'tablet'), 'invalid_device_type', NULL),
        if(device_type IS NULL, 'null_device_type_dropped', NULL)) AS failed_rules,
    count(*) AS row_count, count(*) FILTER (event_type = 'purchase') AS purchase_count, {REVENUE} AS revenue
FROM valued GROUP BY ALL"""

MALFORMED_TIMESTAMP_SHAPES = f"""WITH {CLEANING_CTES}
SELECT regexp_replace(translate(event_timestamp, '012345678', '999999999'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS row_count, count({REPAIRED_TIMESTAMP}) AS repairable_rows, min(source_date) AS first_source_date,
    max(source_date) AS last_source_date, min(event_timestamp) AS example
FROM timed WHERE event_ts IS NULL GROUP BY ALL"""


def _build_column_stats_sql(table: str, prefix: str) -> str:
    return f"""(
    SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS {prefix}_type, share AS {prefix}_null_share
    FROM (DESCRIBE {table}) LEFT JOIN (
        UNPIVOT (SELECT avg((COLUMNS(*) IS NULL)::INT) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE share
    ) USING (column_name)
)"""


DELIVERY_COLUMN_CHECK = f"""
SELECT *, CASE WHEN delivery_type IS NULL THEN 'missing' WHEN log_type IS NULL THEN 'new'
    WHEN log_type <> delivery_type THEN 'type_changed'
    WHEN delivery_null_share - log_null_share > 0.05 THEN 'more_nulls' ELSE 'unchanged' END AS finding
FROM {_build_column_stats_sql("raw_events", "log")} FULL JOIN {_build_column_stats_sql("delta_events", "delivery")} USING (column_name)"""

PARTITION_ROW_COUNTS = f"""WITH {CLEANING_CTES}, {CALENDAR_CTE}
SELECT date AS source_date, count(verdict) AS row_count, count(*) FILTER (verdict = 'kept') AS kept_rows, {RULE_COUNTS}
FROM calendar LEFT JOIN judged ON judged.source_date = date GROUP BY date"""

_CONTENT_FIELDS = sorted(set(EVENT_FIELDS) - {"event_id"})
_CONFLICTING_FIELDS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _CONTENT_FIELDS
)

DUPLICATE_CONFLICTS = f"""WITH {CLEANING_CTES}
SELECT event_id, count(*) AS copies, min(ingest_seq) AS first_ingest_seq, count(DISTINCT source_date) AS folder_count,
    count(DISTINCT row({", ".join(_CONTENT_FIELDS)})) AS versions, concat_ws(',', {_CONFLICTING_FIELDS_SQL}) AS differing_fields
FROM timed WHERE event_ts IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM (SELECT {name}::VARCHAR AS value, count({name}) OVER (PARTITION BY {name}) AS frequency FROM raw_events)"""
    for name in EVENT_FIELDS
)

PAYLOAD_KEY_CENSUS = """
WITH members AS (
    SELECT ingest_seq, source_date, member.key AS payload_key, arg_max(member.type, member.id) AS kind
    FROM (SELECT * FROM raw_events WHERE CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'),
        json_each(payload) member
    GROUP BY ALL
)
SELECT payload_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END
        AS json_type,
    count(*) AS row_count, min(source_date) AS first_source_date, max(source_date) AS last_source_date,
    payload_key IN ('page', 'referrer', 'product_id', 'value') AS is_flattened
FROM members GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""WITH {CLEANING_CTES}
SELECT date, lag_days, count(*) AS event_rows, max(arrived) AS cumulative_share
FROM (
    SELECT date, (source_date - date)::INT AS lag_days,
        cume_dist() OVER (PARTITION BY date ORDER BY source_date) AS arrived
    FROM kept
) GROUP BY ALL"""

MANIFEST_HISTORY_AUDIT = f"""
WITH runs AS (
    SELECT DISTINCT manifest_path, make_timestamp(epoch_us(run_timestamp)) AS run_timestamp,
        {" + ".join(f"rows_dropped_per_qc_rule.{rule}" for rule in DROP_RULES)} AS dropped_rows,
        rows_ingested - dropped_rows - rows_written_per_output_table.cleaned_events AS unexplained_rows,
        rows_dropped_per_qc_rule.malformed_timestamp - rows_written_per_output_table.bad_records AS quarantine_gap,
        if(rows_ingested = 0, dropped_rows * 0, dropped_rows / rows_ingested) AS drop_rate
    FROM run_manifests WHERE status = 'success'
)
SELECT *, lag(drop_rate) OVER (PARTITION BY manifest_path ORDER BY run_timestamp) AS previous_drop_rate FROM runs"""

DIMENSION_DRIFT = f"""WITH {CLEANING_CTES},
observed AS (
    SELECT date, unnest(['event_type', 'country_code', 'device_type', 'referrer', 'page']) AS dimension,
        unnest([event_type, country_code, device_type, referrer, page]) AS value
    FROM kept
),
sides AS (
    SELECT dimension, date + age::INT AS date, value, count(*) FILTER (age = 0) AS today,
        count(*) FILTER (age > 0) AS earlier
    FROM (SELECT *, unnest(range(8)) AS age FROM observed) GROUP BY 1, 2, 3
),
totals AS (
    SELECT *, (sum(today) OVER day)::BIGINT AS event_rows, (sum(earlier) OVER day)::BIGINT AS baseline_rows
    FROM sides WINDOW day AS (PARTITION BY dimension, date)
)
SELECT dimension, date, event_rows, baseline_rows,
    sum(abs(today / event_rows - earlier / baseline_rows)) / 2 AS distance,
    count(*) FILTER (earlier = 0) AS new_values
FROM totals WHERE event_rows > 0 AND baseline_rows > 0 GROUP BY ALL"""

HOURLY_VOLUME_ANOMALIES = f"""WITH {CLEANING_CTES}, {CALENDAR_CTE},
grid AS (
    SELECT *, unnest(range(24))::SMALLINT AS hour
    FROM (SELECT unnest(['page_view', 'click', 'signup', 'purchase']) AS event_type, date FROM calendar)
),
counts AS (
    SELECT event_type, date, hour, count(event_ts) AS event_rows
    FROM grid LEFT JOIN kept USING (event_type, date, hour) GROUP BY ALL
)
SELECT now.*, avg(past.event_rows) AS baseline_mean, stddev_samp(past.event_rows) AS baseline_stddev,
    2 * (7 * now.event_rows - sum(past.event_rows)) * (7 * now.event_rows - sum(past.event_rows))
        > 21 * (7 * sum(past.event_rows * past.event_rows) - sum(past.event_rows) * sum(past.event_rows)) AS is_anomaly
FROM counts now JOIN counts past
    ON now.event_type = past.event_type AND now.hour = past.hour AND now.date - past.date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4 HAVING count(*) = 7"""

UNFLAGGED_BOT_BURSTS = f"""WITH {CLEANING_CTES}
SELECT user_id, count(*) AS event_rows, max(burst) AS peak_events,
    first(event_ts ORDER BY burst DESC, event_ts) AS peak_start,
    max(burst) >= 20 AS is_suspect
FROM (
    SELECT user_id, event_ts, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS burst
    FROM kept WHERE user_id IS NOT NULL
) GROUP BY user_id"""
