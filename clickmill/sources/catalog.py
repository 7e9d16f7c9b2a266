"""Definitions of the six tables that the batch job publishes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.numbers import stable_sum
from clickmill.schema import EVENT_DDL, PROVENANCE_DDL
from clickmill.sources.tables import BatchLog, Layout, Table

FLAT_EVENT_DDL = """event_id string, user_id string, event_type string, event_category string,
    event_ts timestamp, date date, hour smallint, session_id string, country_code string, device_type string,
    page string, referrer string, product_id string, purchase_value double"""

CLEANED_EVENTS = Table(
    "cleaned_events",
    f"{FLAT_EVENT_DDL}, session_duration_minutes double, session_duration_bucket string, event_sequence_number bigint",
    Layout(order=("user_id", "event_ts", "event_id")),
)

# All rows belong to a single date partition.
BAD_RECORDS = Table(
    "bad_records",
    f"{EVENT_DDL}, event_ts timestamp, bad_record_reason string, date string",
    Layout(arranged=True),
)

DAILY_USER_SUMMARY = Table(
    "daily_user_summary",
    """user_id string, date date, event_count bigint, session_count bigint, purchase_total double,
    first_seen timestamp, last_seen timestamp""",
    Layout(order=("user_id",)),
)

HOURLY_EVENT_VOLUME = Table(
    "hourly_event_volume",
    "event_type string, date date, hour smallint, event_count bigint, unique_users bigint, unique_sessions bigint",
    Layout(order=("event_type", "hour"), compact=True),
)

COUNTRY_DEVICE_BREAKDOWN = Table(
    "country_device_breakdown",
    """country_code string, device_type string, date date, event_count bigint, purchase_count bigint,
    unique_users bigint""",
    Layout(order=("country_code", "device_type"), compact=True),
)

FUNNEL_ANALYSIS = Table(
    "funnel_analysis",
    """date date, signup_users bigint, page_view_after_signup_users bigint, click_after_page_view_users bigint,
    purchase_after_click_users bigint, signup_to_page_view_rate double, page_view_to_click_rate double,
    click_to_purchase_rate double, signup_to_purchase_rate double""",
    Layout(compact=True),
)

OUTPUT_TABLES = (
    CLEANED_EVENTS,
    BAD_RECORDS,
    DAILY_USER_SUMMARY,
    HOURLY_EVENT_VOLUME,
    COUNTRY_DEVICE_BREAKDOWN,
    FUNNEL_ANALYSIS,
)


def get_quarantine_log(root: str) -> BatchLog:
    """Return the batch log that stores quarantined records from incremental loads."""
    schema = StructType.fromDDL(f"{PROVENANCE_DDL}, {BAD_RECORDS.ddl}")
    return BatchLog(BAD_RECORDS.path(root), schema, BAD_RECORDS.layout)


def get_partition_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return row counts per published table and date partition, with event and purchase totals where available."""

    def read_metrics(table: Table) -> DataFrame:
        events = (
            "event_count" if "event_count" in table.schema.names else "bigint(NULL)"
        )
        amount = next(
            (
                name
                for name in ("purchase_value", "purchase_total")
                if name in table.schema.names
            ),
            "NULL",
        )
        return table.read(spark, root).selectExpr(
            f"'{table.name}'", "string(date)", events, f"double({amount})"
        )

    return (
        reduce(DataFrame.union, map(read_metrics, OUTPUT_TABLES))
        .toDF("table_name", "partition_date", "event_count", "money")
        .groupBy("table_name", "partition_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("event_count").alias("event_total"),
            F.when(F.count("money") > 0, stable_sum("money")).alias("value_total"),
        )
    )


def get_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return the result of ``get_partition_totals`` without the ``value_total`` column."""
    return get_partition_totals(spark, root).drop("value_total")
