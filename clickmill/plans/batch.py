"""Queries that run the full batch job or publish its tables individually."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.jobs import manifest, refresh
from clickmill.operators import cleaning, funnels, monitoring, quality
from clickmill.operators.calendar import Period
from clickmill.plans import inputs
from clickmill.schema import FLAT_COLUMNS
from clickmill.sources import catalog
from clickmill.sources.tables import Table


def _publish_table(
    table: Table, events: DataFrame, output_dir: str | None
) -> DataFrame:
    return refresh.publish_table(
        table, events, inputs.resolve_output_dir(events.sparkSession, output_dir)
    )


def cleaned_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid events with their payload fields, session duration and daily sequence number."""
    return _publish_table(
        catalog.CLEANED_EVENTS,
        inputs.materialize_events(spark, data_dir, *FLAT_COLUMNS),
        output_dir,
    )


def bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quarantine table: unmodified rows with malformed timestamps, plus the rejection reason."""
    quarantine_records = quality.get_quarantine_records(
        quality.with_event_time(inputs.read_raw_log(spark, data_dir))
    )
    return catalog.BAD_RECORDS.replace(
        quarantine_records, inputs.resolve_output_dir(spark, output_dir)
    )


def daily_user_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish event and session counts, spending, and first and last activity per user and date."""
    return _publish_table(
        catalog.DAILY_USER_SUMMARY,
        inputs.events(spark, data_dir, "purchase_value"),
        output_dir,
    )


def hourly_event_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish counts of events, distinct users and distinct sessions per event type and hour."""
    return _publish_table(
        catalog.HOURLY_EVENT_VOLUME, inputs.events(spark, data_dir), output_dir
    )


def country_device_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish counts of events, purchases and distinct users per country, device and date."""
    return _publish_table(
        catalog.COUNTRY_DEVICE_BREAKDOWN, inputs.events(spark, data_dir), output_dir
    )


def funnel_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily funnel (signup, page view, click, purchase) with conversion rates."""
    return _publish_table(
        catalog.FUNNEL_ANALYSIS,
        inputs.materialize_events(spark, data_dir, *funnels.FUNNEL_INPUT),
        output_dir,
    )


def full_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch job over the archived JSON Lines files, and return counts for each output partition."""
    output_dir = inputs.resolve_output_dir(spark, output_dir)
    refresh.run(spark, inputs.prepare_log_files(spark, data_dir), output_dir)
    return catalog.get_partition_counts(spark, output_dir)


def run_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch job over the archived JSON Lines files, and return its stored manifest as one row."""
    output_dir = inputs.resolve_output_dir(spark, output_dir)
    refresh.run(spark, inputs.prepare_log_files(spark, data_dir), output_dir)
    return manifest.read_flat_manifests(spark, manifest.default_path(output_dir))


def restart_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by stopping the job after it writes the two detail tables, then restarting it.

    Return each table's stored row and partition counts alongside the row count in the final manifest.
    """
    raw = inputs.read_raw_log(spark, data_dir)
    job = refresh.RefreshJob(inputs.resolve_output_dir(spark, output_dir))
    detail_tables = (catalog.CLEANED_EVENTS.name, catalog.BAD_RECORDS.name)
    try:
        replace(
            job, should_stop=lambda table_name: table_name not in detail_tables
        ).from_log(raw)
    except refresh.RunStoppedError:
        job.from_log(raw)

    manifest_counts = manifest.read_table_counts(
        spark, manifest.default_path(job.output_dir)
    )
    stored_counts = (
        catalog.get_partition_counts(spark, job.output_dir)
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"), F.count("*").alias("partition_count")
        )
    )
    return (
        manifest_counts.join(stored_counts, "table_name", "left")
        .fillna(0, ["row_count", "partition_count"])
        .select("table_name", "row_count", "partition_count", "manifest_rows", "status")
    )


def refresh_drops_stale_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expired_days: int = 14,
) -> DataFrame:
    """Publish the country and device table, then refresh it without the oldest input dates to drop stale partitions."""
    raw = inputs.read_raw_log(spark, data_dir)
    output_dir = inputs.resolve_output_dir(spark, output_dir)
    _publish_table(
        catalog.COUNTRY_DEVICE_BREAKDOWN, cleaning.get_valid_events(raw), output_dir
    )
    retained_events = raw.where(
        F.col("source_date") >= Period.of(raw).first + timedelta(days=expired_days)
    )
    return _publish_table(
        catalog.COUNTRY_DEVICE_BREAKDOWN,
        cleaning.get_valid_events(retained_events),
        output_dir,
    )


def reconcile_output_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five event tables, then reconcile the stored tables against each other by date."""
    tables = [
        catalog.CLEANED_EVENTS,
        catalog.DAILY_USER_SUMMARY,
        catalog.HOURLY_EVENT_VOLUME,
        catalog.COUNTRY_DEVICE_BREAKDOWN,
        catalog.FUNNEL_ANALYSIS,
    ]
    events = inputs.materialize_events(spark, data_dir, *FLAT_COLUMNS)
    return monitoring.reconcile(
        *refresh.publish(events, tables, inputs.resolve_output_dir(spark, output_dir))
    )
