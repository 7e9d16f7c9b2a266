"""Audience queries: user profiles, active user counts and retention."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import metrics, users
from clickmill.operators.funnels import FUNNEL_INPUT
from clickmill.plans import inputs


def user_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ordered path of event types per user and date."""
    return users.build_user_event_paths(
        inputs.materialize_events(spark, data_dir, *FUNNEL_INPUT)
    )


def event_path_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily event paths in numbered segments of up to 10,000 events, for paths too large for a single value."""
    return users.build_event_path_segments(
        inputs.materialize_events(spark, data_dir, *FUNNEL_INPUT)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each date in the log period."""
    return users.compute_rolling_active_users(
        inputs.events(spark, data_dir), inputs.get_log_period(spark, data_dir)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue for each daily signup cohort by days since signup."""
    return users.compute_signup_cohort_retention(
        inputs.events(spark, data_dir, "purchase_value")
    )


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per week."""
    return users.compute_weekly_growth_accounting(
        inputs.events(spark, data_dir), inputs.get_log_period(spark, data_dir)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lifetime profile per user."""
    columns = (
        *FUNNEL_INPUT,
        "session_id",
        "country_code",
        "device_type",
        "purchase_value",
    )
    return users.build_user_profiles(
        inputs.materialize_events(spark, data_dir, *columns)
    )


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's country and device for point-in-time lookups."""
    columns = ("user_id", "event_ts", "event_id", "country_code", "device_type")
    return users.build_user_attribute_history(
        inputs.materialize_events(spark, data_dir, *columns)
    )


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, as of the log's last date."""
    return users.compute_buyer_rfm_scores(
        inputs.events(spark, data_dir, "purchase_value"),
        inputs.get_log_period(spark, data_dir).last,
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic for every grouping set of date, country and device, since distinct counts are non-additive."""
    return metrics.traffic_cube(inputs.events(spark, data_dir, "purchase_value"))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids connected through shared sessions to detect shared devices and accounts."""
    return users.resolve_identities(inputs.events(spark, data_dir))
