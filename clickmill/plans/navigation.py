"""Session, visit and page navigation queries."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import is_view
from clickmill.operators import pages, sessions
from clickmill.operators.pages import NAVIGATION_INPUT
from clickmill.plans import inputs


def _load_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.materialize_events(spark, data_dir, *NAVIGATION_INPUT, only=is_view())


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start, end, duration, duration bucket, and distinct user and date counts."""
    return sessions.compute_session_bounds(inputs.events(spark, data_dir))


def session_bucket_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, bounces, sales and median duration by date and duration bucket."""
    return sessions.aggregate_daily_session_buckets(
        inputs.events(spark, data_dir, "purchase_value")
    )


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events on inactivity gaps over 30 minutes, for use when session IDs are unreliable."""
    return sessions.sessionize_by_inactivity(inputs.events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return sessions.compute_peak_concurrent_sessions(inputs.events(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, unique users, entrances, exits and dwell time per page."""
    return pages.page_engagement(
        inputs.materialize_events(spark, data_dir, *NAVIGATION_INPUT, "user_id")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page transition counts and probabilities within sessions."""
    return pages.page_transitions(_load_page_views(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by their long-run visit probability, based on page transitions."""
    return pages.page_importance(_load_page_views(spark, data_dir))


def steps_to_purchase_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each page to a purchase page, or null if none is reachable."""
    return pages.steps_to_purchase_page(
        inputs.materialize_events(spark, data_dir, *NAVIGATION_INPUT)
    )


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page sequences of any length that occur in at least 0.1% of sessions."""
    return pages.frequent_page_paths(_load_page_views(spark, data_dir))
