"""Data quality queries: rule failures, log profiling and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import monitoring, profiling, quality, sessions
from clickmill.plans import inputs


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the number of records each quality rule drops or flags across the whole log."""
    return quality.build_quality_report(inputs.read_raw_log(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its parsed timestamp and first failed rule, to explain why rows were dropped."""
    return quality.with_verdicts(inputs.read_raw_log(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows, purchases and revenue per combination of failed rules, to show the impact of relaxing a rule."""
    return profiling.rule_overlap(inputs.read_raw_log(spark, data_dir))


def malformed_timestamp_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quarantined timestamp formats and count rows a replay recovers, to prioritize new formats to support."""
    return profiling.profile_timestamp_formats(
        quality.get_quarantine_records(
            quality.with_event_time(inputs.read_raw_log(spark, data_dir))
        )
    )


def delivery_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next delivery's columns with the log's to detect upstream export changes before merging."""
    return profiling.compare_columns(
        inputs.read_raw_log(spark, data_dir), inputs.read_next_delivery(spark, data_dir)
    )


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and rule failures per daily input partition to detect missing partitions and bad releases."""
    return monitoring.partition_row_counts(inputs.read_raw_log(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids and the data lost when deduplication keeps only the first record."""
    return profiling.duplicate_conflicts(inputs.read_raw_log(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, empty strings, cardinality, length and most frequent value."""
    return profiling.column_profile(inputs.read_raw_log(spark, data_dir))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types, and report which are retained by cleaning."""
    return profiling.profile_payload_keys(inputs.read_raw_log(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag in days and each event date's cumulative completeness by lag."""
    return monitoring.late_arrival_profile(inputs.events(spark, data_dir))


def manifest_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit historical run manifests for missing rows and jumps in the drop rate."""
    return monitoring.audit_manifests(
        inputs.read_table(spark, data_dir, "run_manifests")
    )


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in event type, country, device, referrer and page distributions against the prior week."""
    return monitoring.dimension_drift(
        inputs.events(spark, data_dir, "page", "referrer")
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages and spikes by comparing each hour's volume with the same hour on the previous seven days."""
    return monitoring.hourly_volume_anomalies(
        inputs.events(spark, data_dir), inputs.get_log_period(spark, data_dir)
    )


def unflagged_bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's peak 60-second window to detect automated traffic that the bot flag missed."""
    return sessions.detect_activity_bursts(inputs.events(spark, data_dir))
