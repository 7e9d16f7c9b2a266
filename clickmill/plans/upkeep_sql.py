"""DuckDB SQL reference queries for the plans in ``upkeep``."""

from clickmill.jobs.maintenance import ROW_KEYS
from clickmill.plans.batch_sql import PARTITION_COUNTS, OUTPUT_TABLE_CTES
from clickmill.plans.inputs_sql import (
    COMBINED_DELIVERIES,
    EVENT_ORDER,
    CLEANING_CTES,
    build_cleaning_ctes,
)
from clickmill.sources.tables import Table

# Spark may split a large append into several files, so ``files_before`` is exact only for small appends.
COMPACT_EVENT_TABLE = f"""WITH {CLEANING_CTES}
SELECT date, count(DISTINCT source_date) AS files_before, 1::BIGINT AS files_after, count(*) AS row_count,
    sum(purchase_value) AS value_total, first(event_id ORDER BY user_id NULLS LAST, {EVENT_ORDER}) AS first_event_id,
    last(event_id ORDER BY user_id NULLS LAST, {EVENT_ORDER}) AS last_event_id
FROM kept GROUP BY date"""

_NEXT_INPUT = f"""(
    SELECT * FROM {COMBINED_DELIVERIES} WHERE batch_no = 2 OR source_date > (SELECT min(source_date) FROM raw_events)
)"""


def _build_table_diff_sql(table: Table) -> str:
    join_keys = ["date", *ROW_KEYS[table]]
    diff_exprs = {
        name: f"a.{name} IS DISTINCT FROM b.{name}"
        for name in sorted(set(table.columns) - set(join_keys))
    }
    if "purchase_total" in diff_exprs:
        diff_exprs[
            "purchase_total"
        ] += " AND abs(a.purchase_total - b.purchase_total) > 0.001"
    changed = (
        f"CASE WHEN bool_or(a.date = b.date AND {expr}) THEN '{name}' END"
        for name, expr in diff_exprs.items()
    )
    return f"""
SELECT '{table.name}' AS table_name, coalesce(a.date, b.date) AS date,
    count(*) FILTER (a.date IS NULL) AS added_rows, count(*) FILTER (b.date IS NULL) AS removed_rows,
    count(*) FILTER (a.date = b.date AND ({" OR ".join(diff_exprs.values())})) AS changed_rows,
    count(*) - added_rows - removed_rows - changed_rows AS equal_rows,
    concat_ws(',', {", ".join(changed)}) AS changed_columns
FROM (WITH {CLEANING_CTES}, {OUTPUT_TABLE_CTES} SELECT * FROM {table.name}) a
FULL JOIN (WITH {build_cleaning_ctes(_NEXT_INPUT, "batch_no, ingest_seq")}, {OUTPUT_TABLE_CTES} SELECT * FROM {table.name}) b
    ON {" AND ".join(f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in join_keys)}
GROUP BY 2"""


DIFF_PUBLISHED_RUNS = " UNION ALL ".join(map(_build_table_diff_sql, ROW_KEYS))

_IS_RETAINED_USER = """user_id IS NULL OR user_id NOT IN (
    SELECT user_id FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING max(source_date) <= (SELECT max(source_date) - 30 FROM raw_events)
)"""
_POST_ERASURE_CTES = ", ".join(
    f"{name} AS (WITH {CLEANING_CTES} SELECT * FROM {name} WHERE {_IS_RETAINED_USER})"
    for name in ("timed", "kept")
)

ERASE_USERS_RUN = f"""
SELECT table_name, partition_date, a.row_count AS rows_before, coalesce(b.row_count, 0) AS row_count,
    CASE WHEN a.event_total IS NOT NULL THEN coalesce(b.event_total, 0) END AS event_total,
    CASE WHEN table_name = 'cleaned_events' THEN coalesce(restated, 0) END AS restated_events
FROM (WITH {CLEANING_CTES}, {OUTPUT_TABLE_CTES} {PARTITION_COUNTS}) a
LEFT JOIN (WITH {_POST_ERASURE_CTES}, {OUTPUT_TABLE_CTES} {PARTITION_COUNTS}) b USING (table_name, partition_date)
LEFT JOIN (
    SELECT x.date::VARCHAR AS partition_date, count(*) AS restated
    FROM (WITH {CLEANING_CTES}, {OUTPUT_TABLE_CTES} SELECT * FROM cleaned_events) x
    JOIN (WITH {_POST_ERASURE_CTES}, {OUTPUT_TABLE_CTES} SELECT * FROM cleaned_events) y ON x.event_id IS NOT DISTINCT FROM y.event_id
    WHERE x.session_duration_minutes != y.session_duration_minutes GROUP BY ALL
) USING (partition_date)"""
