"""Data profiling for the raw event log: fields, payloads, duplicates and source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, is_event_type, revenue
from clickmill.functions.json_text import json_type, with_json_value
from clickmill.functions.numbers import sum_or_zero
from clickmill.functions.times import repair_timestamp
from clickmill.operators import cleaning, quality
from clickmill.operators.skew import HotKeys
from clickmill.schema import DUPLICATE_EVENT_ID, EVENT_FIELDS, PAYLOAD_COLUMNS
from clickmill.sources import jsonl
from clickmill.sources.scratch import materialize


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute null and empty-string counts, exact cardinality, maximum length and mode for each event field."""
    value, row_count = F.col("value"), F.col("rows")
    value_counts = (
        raw.select(*(F.col(name).cast("string") for name in EVENT_FIELDS))
        .unpivot([], list(EVENT_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Zero-count rows ensure that every field appears in the profile even if the log is empty.
    placeholders = raw.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(EVENT_FIELDS))).alias("field_name"), F.lit(0).alias("rows")
    )
    most_frequent = F.min(
        F.when(all_not_null("value"), F.struct((-row_count).alias("fewer"), value))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            sum_or_zero(F.when(value == "", row_count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["fewer"], F.lit(0)).alias("top_count"),
        )
    )


def profile_payload_keys(raw: DataFrame) -> DataFrame:
    """Report the row count and date range per top-level payload key and JSON type, and whether it is flattened."""
    payload_map = F.col("parsed").try_cast("map<string, variant>")
    return (
        with_json_value(raw, "parsed", "payload")
        .select("source_date", F.explode(payload_map).alias("payload_key", "member"))
        .groupBy("payload_key", json_type(F.col("member")).alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("source_date").alias("first_source_date"),
            F.max("source_date").alias("last_source_date"),
        )
        .withColumn(
            "is_flattened", F.col("payload_key").isin(*PAYLOAD_COLUMNS.values())
        )
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks whether a column has multiple distinct values, counting null as a value."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Report the number of copies and the conflicting fields for each duplicate event id.

    Duplicate ids are found first using only the id column. Exact duplicates are then collapsed, so that
    only distinct versions are compared.
    """
    compare_cols = sorted(set(EVENT_FIELDS) - {"event_id"})
    valid_events = (
        quality.with_event_time(raw).where(all_not_null("event_ts")).drop("event_ts")
    )
    duplicate_ids = (
        raw.groupBy("event_id").count().where("count > 1").select("event_id")
    )
    return (
        HotKeys.of(raw, ["event_id"])
        .join(valid_events, duplicate_ids, "left_semi", nulls_match=True)
        .groupBy("event_id", "source_date", *compare_cols)
        .agg(F.count("*").alias("copies"), F.min("ingest_seq").alias("ingest_seq"))
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.count_distinct("source_date").alias("folder_count"),
            F.count_distinct(F.struct(*compare_cols)).alias("versions"),
            F.concat_ws(
                ",",
                *(F.when(_has_multiple_values(name), name) for name in compare_cols),
            ).alias("differing_fields"),
        )
        .where("copies > 1")
    )


def rule_overlap(raw: DataFrame) -> DataFrame:
    """Aggregate rows, purchases and revenue per combination of ``failed_rules``, which is empty for valid rows.

    The quality report counts a row under its first failure only, which hides what the other rules would catch.
    """
    flattened = cleaning.flatten_payload(raw, ["purchase_value"])
    return (
        quality.with_verdicts(
            flattened, "is_bot", "event_type", "device_type", "purchase_value"
        )
        .groupBy(
            quality.failed_rules(is_repeat=f"verdict = '{DUPLICATE_EVENT_ID}'").alias(
                "failed_rules"
            )
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_event_type("purchase")).alias("purchase_count"),
            revenue().alias("revenue"),
        )
    )


def profile_timestamp_formats(quarantine: DataFrame) -> DataFrame:
    """Report total rows, repairable rows and date range per timestamp pattern (``shape``: 9 = digit, a = word)."""
    pattern = F.regexp_replace(
        F.regexp_replace("event_timestamp", "[A-Za-z]+", "a"), "[0-9]", "9"
    )
    return quarantine.groupBy(pattern.alias("shape")).agg(
        F.count("*").alias("row_count"),
        F.count(repair_timestamp("event_timestamp")).alias("repairable_rows"),
        F.min("source_date").alias("first_source_date"),
        F.max("source_date").alias("last_source_date"),
        F.min("event_timestamp").alias("example"),
    )


def _compute_column_stats(df: DataFrame, prefix: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias(f"{prefix}_type"),
            F.avg(F.isnull(name).cast("int")).alias(f"{prefix}_null_share"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("facts")).select(F.inline("facts"))


def compare_columns(
    log: DataFrame, delivery: DataFrame, max_null_rate_increase: float = 0.05
) -> DataFrame:
    """Compare column types and null rates between a log and its delivery, reporting a ``finding`` per column."""
    finding = (
        F.when(F.isnull("delivery_type"), "missing")
        .when(F.isnull("log_type"), "new")
        .when(F.col("log_type") != F.col("delivery_type"), "type_changed")
        .when(
            F.col("delivery_null_share") - F.col("log_null_share")
            > max_null_rate_increase,
            "more_nulls",
        )
        .otherwise("unchanged")
    )
    joined = _compute_column_stats(log, "log").join(
        _compute_column_stats(delivery, "delivery"), "column_name", "full"
    )
    return joined.withColumn("finding", finding)


def field_coverage(lines: DataFrame) -> DataFrame:
    """Count present keys and non-null values per file and event field, and flag fields missing from every file."""
    records = jsonl.with_parsed_record(lines).withColumn(
        "keys", F.when(all_not_null("record"), F.json_object_keys("line_text"))
    )
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("record").alias("record_count"),
            F.count_if(F.array_contains("keys", name)).alias("present_count"),
            F.count(f"record.{name}").alias("filled_count"),
        )
        for name in EVENT_FIELDS
    ]
    file_stats = records.groupBy("file_path").agg(F.array(*field_stats).alias("fields"))
    coverage = materialize(file_stats.select("file_path", F.inline("fields")))
    present_fields = [
        row.field_name
        for row in coverage.where("present_count > 0")
        .select("field_name")
        .distinct()
        .collect()
    ]
    return coverage.withColumn(
        "missing_in_input", ~F.col("field_name").isin(present_fields)
    )
