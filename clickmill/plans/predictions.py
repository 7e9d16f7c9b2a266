"""Models built on the event log. Predictive models hold out the last week for evaluation and train on the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import is_view
from clickmill.models import (
    bots,
    forecast,
    next_page,
    outliers,
    propensity,
    recommendations,
    segments,
)
from clickmill.operators import cleaning, quality
from clickmill.operators.pages import NAVIGATION_INPUT
from clickmill.plans import inputs
from clickmill.sources.scratch import materialize


def _get_training_cutoff(spark: SparkSession, data_dir: str) -> date:
    return inputs.get_log_period(spark, data_dir).last_week().first


def bot_session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a session classifier using the bot flag as the label, and score sessions in the holdout week."""
    deduplicated = quality.deduplicate_events(
        cleaning.validate_rows(inputs.read_raw_log(spark, data_dir))
    )
    return bots.score_sessions(
        materialize(deduplicated.select(*NAVIGATION_INPUT, "is_bot")),
        _get_training_cutoff(spark, data_dir),
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's predicted purchase probability and actual outcome for the holdout week."""
    period = inputs.get_log_period(spark, data_dir)
    return propensity.purchase_propensity(
        inputs.events(spark, data_dir), period.last_week().first, period.first
    )


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into five segments by activity."""
    return segments.behaviour_clusters(inputs.events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per user, training on all clicks and purchases before the holdout week."""
    return recommendations.recommend_products(
        inputs.events(spark, data_dir, "product_id"),
        _get_training_cutoff(spark, data_dir),
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume per event type for the holdout week."""
    return forecast.forecast_hourly_volume(
        inputs.events(spark, data_dir), inputs.get_log_period(spark, data_dir)
    )


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted page to prefetch and the actual next page for views in the holdout week."""
    events = inputs.materialize_events(
        spark, data_dir, *NAVIGATION_INPUT, "date", only=is_view()
    )
    return next_page.predict_next_pages(events, _get_training_cutoff(spark, data_dir))


def unusual_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned sessions by anomaly score to help investigate abuse and tracking errors."""
    columns = (
        *NAVIGATION_INPUT,
        "user_id",
        "country_code",
        "device_type",
        "purchase_value",
    )
    return outliers.rank_unusual_sessions(
        inputs.materialize_events(spark, data_dir, *columns)
    )
