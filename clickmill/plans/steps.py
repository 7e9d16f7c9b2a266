"""Queries that run each batch job step in isolation for inspection. Rows are identified by ``ingest_seq``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import (
    event_order,
    all_not_null,
    is_event_type,
    purchase_amount,
)
from clickmill.functions.numbers import safe_rate
from clickmill.operators import cleaning, quality, sessions
from clickmill.plans import batch, inputs
from clickmill.sources import catalog
from clickmill.sources.tables import Table

KEPT_EVENTS = Table(
    "kept_events", catalog.FLAT_EVENT_DDL, catalog.CLEANED_EVENTS.layout
)


def parsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw timestamp string and its parsed value, which is null if the string is malformed."""
    return quality.with_event_time(inputs.read_raw_log(spark, data_dir)).select(
        "ingest_seq", "event_timestamp", "event_ts"
    )


def dates_and_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source partition date and the UTC event date and hour for each row with a valid timestamp."""
    parsed_events = quality.with_event_time(inputs.read_raw_log(spark, data_dir)).where(
        all_not_null("event_ts")
    )
    return cleaning.with_date_and_hour(parsed_events).select(
        "ingest_seq", "source_date", "date", "hour"
    )


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID and return the retained rows."""
    return quality.deduplicate_events(
        quality.with_event_time(inputs.read_raw_log(spark, data_dir))
    ).drop("event_ts")


def human_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the bot traffic rule."""
    return inputs.read_raw_log(spark, data_dir).where(
        quality.passes_rules(schema.BOT_TRAFFIC)
    )


def allowed_type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the event type rule."""
    return inputs.read_raw_log(spark, data_dir).where(
        quality.passes_rules(schema.INVALID_EVENT_TYPE)
    )


def allowed_device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the device type rules."""
    return inputs.read_raw_log(spark, data_dir).where(
        quality.passes_rules(schema.NULL_DEVICE_TYPE, schema.INVALID_DEVICE_TYPE)
    )


def filled_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's country and category with nulls replaced by defaults."""
    filled_events = cleaning.fill_defaults(inputs.read_raw_log(spark, data_dir))
    return filled_events.select("ingest_seq", "country_code", "event_category")


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page, referrer and product ID from each row's payload."""
    flattened_events = cleaning.flatten_payload(inputs.read_raw_log(spark, data_dir))
    return flattened_events.select("ingest_seq", "page", "referrer", "product_id")


def payload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric value from each row's payload, defaulting to 0.0 if missing or invalid."""
    flattened_events = cleaning.flatten_payload(
        inputs.read_raw_log(spark, data_dir), ["purchase_value"]
    )
    return flattened_events.select("ingest_seq", "purchase_value")


def purchase_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's payload value and revenue contribution."""
    amount = purchase_amount().alias("purchase_amount")
    return inputs.events(spark, data_dir, "purchase_value").select(
        "ingest_seq", "event_type", "purchase_value", amount
    )


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration in minutes."""
    return cleaning.session_durations(inputs.events(spark, data_dir))


def session_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and the minimum and maximum duration per duration bucket."""
    minutes = F.col("session_duration_minutes")
    return (
        sessions.summarize_sessions(inputs.events(spark, data_dir))
        .groupBy("session_duration_bucket")
        .agg(
            F.count("*").alias("session_count"),
            F.min(minutes).alias("min_minutes"),
            F.max(minutes).alias("max_minutes"),
        )
    )


def session_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid event with its session's duration and duration bucket."""
    events = inputs.materialize_events(
        spark, data_dir, "session_id", "ingest_seq", "event_ts"
    )
    return cleaning.with_session_attributes(events.drop("event_ts"), events)


def sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to valid events per user and date."""
    events = inputs.materialize_events(
        spark, data_dir, "ingest_seq", "user_id", "date", "event_ts", "event_id"
    )
    return cleaning.with_sequence_number(events)


def sorted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all valid events globally by user ID (nulls last), then chronologically."""
    events = inputs.events(spark, data_dir).select(
        "user_id", "date", "event_ts", "event_id", "event_type"
    )
    return events.orderBy(F.asc_nulls_last("user_id"), *event_order())


def purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases per click by country and date, rounded as in published tables, or 0.0 with no clicks."""
    return (
        inputs.events(spark, data_dir)
        .groupBy("country_code", "date")
        .agg(
            F.count_if(is_event_type("click")).alias("click_count"),
            F.count_if(is_event_type("purchase")).alias("purchase_count"),
        )
        .withColumn("purchases_per_click", safe_rate("purchase_count", "click_count"))
    )


def stored_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid events partitioned by date, overwriting existing data, and return row counts per partition."""
    events = inputs.events(spark, data_dir, *schema.PAYLOAD_COLUMNS).select(
        *schema.FLAT_COLUMNS
    )
    stored_events = KEPT_EVENTS.replace(
        events, inputs.resolve_output_dir(spark, output_dir)
    )
    return stored_events.groupBy("date").agg(F.count("*").alias("row_count"))


def quarantine_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quarantine table and count its rows by source partition and rejection reason."""
    stored_records = batch.bad_records(spark, data_dir, output_dir)
    return stored_records.groupBy("source_date", "bad_record_reason").agg(
        F.count("*").alias("row_count")
    )
