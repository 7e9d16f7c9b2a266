"""Queries that read, validate, write and recover JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import parse_timestamp
from clickmill.jobs import manifest, recovery, refresh
from clickmill.operators import cleaning, profiling, quality
from clickmill.plans import inputs
from clickmill.sources import catalog, jsonl


def scan_jsonl_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the daily files with their position in each file, ignoring leftover files."""
    records = jsonl.read_numbered_events(
        spark, inputs.prepare_log_files(spark, data_dir)
    )
    return cleaning.flatten_payload(records, ["page"])


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event field coverage per daily file and flag fields missing from the entire input.

    To fail a job on missing fields, use ``operators.quality.validate_required_fields``.
    """
    lines = inputs.read_table(spark, data_dir, "raw_event_lines")
    return profiling.field_coverage(
        lines.where(jsonl.is_input_file(F.col("file_path")))
    )


def sink_partitioned_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log, the next delivery and a resend of that delivery, then return line statistics per partition."""
    root = inputs.resolve_output_dir(spark, output_dir)
    delivery = cleaning.with_missing_fields(inputs.read_next_delivery(spark, data_dir))
    for events in (inputs.read_raw_log(spark, data_dir), delivery, delivery):
        jsonl.write_events(events, root, in_parts=True)

    has_country_key = F.array_contains(F.json_object_keys("line_text"), "country_code")
    partition_date = F.regexp_extract("file_path", "^date=([^/]*)/", 1).cast("date")
    return (
        jsonl.with_parsed_record(
            jsonl.read_visible_lines(spark, root),
            ["event_id", "country_code", "payload"],
        )
        .groupBy(partition_date.alias("source_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("record.event_id").alias("distinct_event_ids"),
            F.count_if(F.isnull("record.country_code") & has_country_key).alias(
                "null_country_lines"
            ),
            F.count_if(jsonl.record_field("payload").startswith("{")).alias(
                "object_payload_lines"
            ),
        )
    )


def land_and_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log and the next delivery as daily files, run the batch job, and return totals per partition."""
    root = inputs.resolve_output_dir(spark, output_dir)
    landing_dir = f"{root}/landed"
    published_dir = f"{root}/published"
    for delivery in (
        inputs.read_raw_log(spark, data_dir),
        inputs.read_next_delivery(spark, data_dir),
    ):
        jsonl.write_events(cleaning.with_missing_fields(delivery), landing_dir)
    refresh.run(spark, landing_dir, published_dir)
    manifest_counts = manifest.read_table_counts(
        spark, manifest.default_path(published_dir)
    ).drop("status")
    return catalog.get_partition_totals(spark, published_dir).join(
        manifest_counts, "table_name"
    )


def quarantine_extra_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records with malformed timestamps, preserving all fields to trace them to a client release."""
    is_malformed = parse_timestamp("event_timestamp").isNull()
    records = jsonl.read_numbered_events(
        spark, inputs.prepare_log_files(spark, data_dir), line_if=is_malformed
    )
    bad_records = jsonl.with_extra_fields(
        quality.get_quarantine_records(quality.with_event_time(records)),
        ["app_version"],
    )
    stored_records = catalog.BAD_RECORDS.replace(
        bad_records, inputs.resolve_output_dir(spark, output_dir)
    )
    return stored_records.select(
        *stored_records.drop("event_ts", "date", "bad_record_reason").columns,
        "bad_record_reason",
    )


def salvage_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify lines in all landing files, including corrupt ones, and recover events missing from the daily files."""
    return recovery.recover_files(
        spark,
        inputs.prepare_log_files(spark, data_dir),
        inputs.resolve_output_dir(spark, output_dir),
    )
