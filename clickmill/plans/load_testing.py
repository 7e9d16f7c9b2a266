"""Full-size logs with synthetic data or injected defects, for testing jobs before they run on production data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.draws import KeyedRandom
from clickmill.operators import synthetic
from clickmill.plans import inputs


def synthetic_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic log with the real log's daily volumes but none of its content, so it is safe to share."""
    return synthetic.generate_events(inputs.read_raw_log(spark, data_dir))


def synthetic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic replacement payload matching each row's event type."""
    payload = synthetic.synthetic_payload().alias("payload")
    return inputs.read_raw_log(spark, data_dir).select(
        "ingest_seq", "event_type", payload
    )


def weighted_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample a device type for each row using the synthetic device weights."""
    sampled_device = (
        KeyedRandom().weighted("device", synthetic.DEVICE_WEIGHTS).alias("drawn_value")
    )
    return inputs.read_raw_log(spark, data_dir).select(
        "ingest_seq", "event_id", sampled_device
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the country, device or category to null in a deterministic 3% sample of rows."""
    corrupted_events = synthetic.inject_nulls(inputs.read_raw_log(spark, data_dir))
    return corrupted_events.select(
        "ingest_seq", "event_id", *synthetic.NULLABLE_FIELDS, "nulled_field"
    )


def inject_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the timestamp with a malformed string in a deterministic 1% sample of rows."""
    corrupted_events = synthetic.inject_bad_timestamps(
        inputs.read_raw_log(spark, data_dir)
    )
    return corrupted_events.select(
        "ingest_seq", "event_id", "original_timestamp", "event_timestamp", "injected"
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log with a deterministic 2% sample of rows duplicated, and count each row's occurrences."""
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/log_with_copies"
    events_with_duplicates = synthetic.inject_duplicates(
        inputs.read_raw_log(spark, data_dir)
    )
    events_with_duplicates.write.mode("overwrite").parquet(path)
    stored_events = spark.read.schema(events_with_duplicates.schema).parquet(path)
    return stored_events.groupBy(
        F.col("original_seq").alias("ingest_seq"), "event_id"
    ).agg(F.count("*").alias("occurrences"))
