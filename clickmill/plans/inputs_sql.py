"""Shared DuckDB SQL fragments, including CTEs for the data quality rules and cleaned events."""

from clickmill.schema import DROP_RULES, EVENT_FIELDS

EVENT_ORDER = "event_ts, event_id NULLS LAST"
EVENT_FIELDS_SQL = ", ".join(EVENT_FIELDS)
REVENUE = "coalesce(sum(purchase_value) FILTER (event_type = 'purchase'), 0)"
IS_VIEW = "event_type = 'page_view' AND page IS NOT NULL AND session_id IS NOT NULL"
IS_INTERACTION = "event_type IN ('click', 'purchase') AND product_id IS NOT NULL"
RULE_COUNTS = ", ".join(
    f"count(*) FILTER (verdict = '{rule}') AS {rule}" for rule in DROP_RULES
)

CONTENT_RULE_CASES = """
    WHEN is_bot THEN 'bot_traffic'
    WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'signup', 'purchase') THEN 'invalid_event_type'
    WHEN device_type IS NULL THEN 'null_device_type_dropped'
    WHEN device_type NOT IN ('mobile', 'web', 'tablet') THEN 'invalid_device_type'
"""

# Date spine from the first daily partition to the last.
CALENDAR_CTE = """calendar AS (
    SELECT unnest(generate_series(min(source_date), max(source_date), INTERVAL 1 DAY))::DATE AS date FROM raw_events
)"""

# Union of the raw log (batch 1) and the next delivery (batch 2).
COMBINED_DELIVERIES = """(
    SELECT 1 AS batch_no, * FROM raw_events UNION ALL BY NAME SELECT 2 AS batch_no, * FROM delta_events
)"""

# All archived lines; ``record`` is null unless the line is a valid JSON object.
LINES_CTE = r"""lines AS (
    SELECT *, regexp_full_match(file_path, 'date=[^/]*/events\.jsonl') AS is_input,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS record
    FROM raw_event_lines
)"""

_TEXT_FIELDS_SQL = ", ".join(
    f"record ->> '$.{name}' AS {name}"
    for name in EVENT_FIELDS
    if name not in ("is_bot", "payload")
)

# Events parsed from the archived daily files; requires LINES_CTE.
RECORDS_CTE = f"""records AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS record_no, {_TEXT_FIELDS_SQL},
        nullif((record -> '$.is_bot')::VARCHAR, 'null') NOT IN ('false', '0', '0.0', '""', '[]', '{{}}') AS is_bot,
        nullif((record -> '$.payload')::VARCHAR, 'null') AS payload
    FROM lines WHERE is_input AND record IS NOT NULL
)"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)

REPAIRED_TIMESTAMP = r"""CASE
    WHEN regexp_full_match(event_timestamp, '\d{10}') THEN make_timestamp(event_timestamp::BIGINT * 1000000)
    WHEN regexp_full_match(event_timestamp, '\d{13}') THEN make_timestamp(event_timestamp::BIGINT * 1000)
    WHEN regexp_full_match(event_timestamp, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(event_timestamp, '%Y/%m/%d %H:%M:%S')
END"""


def build_seconds_between_sql(start: str, end: str) -> str:
    """Build a SQL expression for the seconds elapsed between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def build_session_minutes_sql(start: str, end: str) -> str:
    """Build a SQL expression for session duration in minutes, rounded half to even to two decimal places."""
    return f"round_even({build_seconds_between_sql(start, end)} / 60 * 100, 0) / 100"


DURATION_BUCKET = """CASE WHEN session_duration_minutes <= 5 THEN 'short' WHEN session_duration_minutes <= 30 THEN 'medium'
    WHEN session_duration_minutes > 30 THEN 'long' END"""


def build_cleaning_ctes(
    source: str = "raw_events", arrival_order: str = "ingest_seq"
) -> str:
    """Build the CTEs that clean ``source``.

    ``timed`` parses timestamps, ``judged`` adds each row's validation result, and ``kept`` flattens the valid events.
    """
    return rf"""
timed AS (
    SELECT *, CASE WHEN regexp_full_match(event_timestamp, '{_TIMESTAMP_PATTERN}') THEN
        CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d\d:\d\d)$')
            THEN make_timestamp(epoch_us(try_cast(event_timestamp AS TIMESTAMPTZ)))
            ELSE try_cast(event_timestamp AS TIMESTAMP) END END AS event_ts
    FROM {source}
),
judged AS (
    SELECT *, CASE WHEN event_ts IS NULL THEN 'malformed_timestamp'
        WHEN row_number() OVER (PARTITION BY event_id, event_ts IS NULL ORDER BY {arrival_order}) > 1
            THEN 'duplicate_event_id'
        {CONTENT_RULE_CASES} ELSE 'kept' END AS verdict
    FROM timed
),
kept AS (
    SELECT * EXCLUDE (country_code, event_category),
        coalesce(country_code, 'UNKNOWN') AS country_code, coalesce(event_category, 'unknown') AS event_category,
        event_ts::DATE AS date, hour(event_ts)::SMALLINT AS hour,
        members ->> '$.page' AS page, members ->> '$.referrer' AS referrer, members ->> '$.product_id' AS product_id,
        coalesce(nullif(try_cast(members ->> '$.value' AS DOUBLE), 'NaN'::DOUBLE), 0) AS purchase_value
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS members FROM judged WHERE verdict = 'kept')
)"""


CLEANING_CTES = build_cleaning_ctes()


def funnel_steps(cte_name: str, source: str, group_keys: str) -> str:
    """Build a CTE with each funnel step's position (``p1`` to ``p4``) and timestamp (``t1`` to ``t4``) per group."""
    return f"""{cte_name} AS (
    SELECT {group_keys}, p1, p2, p3, p4, times[p1] AS t1, times[p2] AS t2, times[p3] AS t3, times[p4] AS t4
    FROM (
        SELECT *, list_position(types, 'signup') AS p1, p1 + list_position(types[p1 + 1:], 'page_view') AS p2,
            p2 + list_position(types[p2 + 1:], 'click') AS p3, p3 + list_position(types[p3 + 1:], 'purchase') AS p4
        FROM (
            SELECT {group_keys}, list(event_type ORDER BY {EVENT_ORDER}) AS types,
                list(event_ts ORDER BY {EVENT_ORDER}) AS times
            FROM {source} WHERE user_id IS NOT NULL GROUP BY {group_keys}
        )
    )
)"""


STAGE_COUNTS = """count(p1) AS signup_users, count(p2) AS page_view_after_signup_users,
    count(p3) AS click_after_page_view_users, count(p4) AS purchase_after_click_users"""
