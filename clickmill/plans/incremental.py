"""Incremental updates to stored tables from a new delivery or repaired rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null
from clickmill.jobs import recovery
from clickmill.jobs.deliveries import Warehouse
from clickmill.operators import cleaning, quality
from clickmill.plans import batch, inputs
from clickmill.sources import catalog
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import Table


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw log and the next delivery by column name, allowing missing or reordered columns."""
    return cleaning.union_deliveries(
        [
            inputs.read_raw_log(spark, data_dir),
            inputs.read_next_delivery(spark, data_dir),
        ]
    )


def _publish_and_ingest_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> tuple[Warehouse, DataFrame]:
    """Publish a table from the raw log, ingest the next delivery, and return the warehouse and new events."""
    warehouse = Warehouse(spark, inputs.resolve_output_dir(spark, output_dir), [table])
    warehouse.load(inputs.read_raw_log(spark, data_dir))
    return warehouse, warehouse.admit(inputs.read_next_delivery(spark, data_dir), 1)


def merge_delivery_into_cleaned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the next delivery into the cleaned events table and return the inserted or updated events."""
    warehouse, new_events = _publish_and_ingest_delivery(
        spark, data_dir, output_dir, catalog.CLEANED_EVENTS
    )
    return warehouse.merge_cleaned(new_events)


def upsert_daily_user_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next delivery into the daily user summary and return all rows with their change type."""
    table = catalog.DAILY_USER_SUMMARY
    warehouse, new_events = _publish_and_ingest_delivery(
        spark, data_dir, output_dir, table
    )
    changes = warehouse.upsert_user_summary(new_events).select(
        "user_id", "date", "change_type"
    )
    summary = table.read(spark, warehouse.root)
    return summary.join(changes, ["user_id", "date"], "left").fillna(
        {"change_type": "unchanged"}
    )


def restate_funnel_after_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored funnel for dates affected by the next delivery and return new and previous counts."""
    table = catalog.FUNNEL_ANALYSIS
    warehouse, new_events = _publish_and_ingest_delivery(
        spark, data_dir, output_dir, table
    )
    previous_counts = materialize(
        table.read(spark, warehouse.root).select(
            "date",
            F.col("signup_users").alias("previous_signup_users"),
            F.col("purchase_after_click_users").alias("previous_purchase_users"),
        )
    )
    return warehouse.restate(table, new_events.where(all_not_null("user_id"))).join(
        previous_counts, "date", "left"
    )


def apply_delivery_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all six tables, apply the next delivery, and return row counts per partition."""
    warehouse = Warehouse(spark, inputs.resolve_output_dir(spark, output_dir))
    warehouse.load(inputs.read_raw_log(spark, data_dir))
    warehouse.apply(inputs.read_next_delivery(spark, data_dir), 1)
    return catalog.get_partition_counts(spark, warehouse.root)


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quarantine table, repair timestamps in known alternative formats, and revalidate those rows."""
    output_dir = inputs.resolve_output_dir(spark, output_dir)
    existing_events = quality.with_event_time(
        inputs.read_raw_log(spark, data_dir)
    ).where(all_not_null("event_ts"))
    return recovery.replay_quarantine(
        batch.bad_records(spark, data_dir, output_dir), existing_events, output_dir
    )
