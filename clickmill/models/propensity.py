"""Predict each user's propensity to purchase in the next week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, is_event_type
from clickmill.models.logistic import fit_probability
from clickmill.sources.scratch import materialize

HORIZON_DAYS = 7

_FEATURES = (
    "log_events",
    "log_clicks",
    "log_purchases",
    "log_days",
    "log_recent_days",
    "log_idle_days",
    "log_age_days",
)


def _build_feature_snapshots(
    daily_activity: DataFrame, as_of_dates: list[date]
) -> DataFrame:
    """Build point-in-time features and a next-week purchase label for each as-of date and previously active user."""
    days_ago = F.datediff("as_of", "date")

    def when_prior(value: Column | int) -> Column:
        return F.when(days_ago > 0, value)

    return (
        daily_activity.repartition("user_id")
        .withColumn("as_of", F.explode(F.lit(as_of_dates).cast("array<date>")))
        .where(days_ago > -HORIZON_DAYS)
        .groupBy("user_id", "as_of")
        .agg(
            F.sum(when_prior(F.col("events"))).alias("prior_events"),
            F.sum(when_prior(F.col("purchases"))).alias("prior_purchases"),
            F.bool_or((days_ago <= 0) & (F.col("purchases") > 0)).alias("purchased"),
            *(
                F.log1p(F.sum(when_prior(F.col(name)))).alias(f"log_{name}")
                for name in ("events", "clicks", "purchases")
            ),
            F.log1p(F.count(when_prior(1))).alias("log_days"),
            F.log1p(F.count_if(days_ago.between(1, HORIZON_DAYS))).alias(
                "log_recent_days"
            ),
            F.log(F.min(when_prior(days_ago))).alias("log_idle_days"),
            F.log(F.max(when_prior(days_ago))).alias("log_age_days"),
        )
        .where(all_not_null("prior_events"))
    )


def purchase_propensity(events: DataFrame, cutoff: date, start_date: date) -> DataFrame:
    """Return each previously active user's purchase probability and actual outcome for the week starting at ``cutoff``.

    The model is trained on every full week between ``start_date`` (the first day of the log) and the cutoff.
    """
    daily_activity = materialize(
        events.where(all_not_null("user_id"))
        .groupBy("user_id", "date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type("click")).alias("clicks"),
            F.count_if(is_event_type("purchase")).alias("purchases"),
        )
    )
    as_of_dates = [
        cutoff - timedelta(days=days)
        for days in range(HORIZON_DAYS, (cutoff - start_date).days, HORIZON_DAYS)
    ]
    score = fit_probability(
        materialize(_build_feature_snapshots(daily_activity, as_of_dates)),
        _FEATURES,
        "purchased",
        penalty=0.01,
    )
    cutoff_snapshot = _build_feature_snapshots(daily_activity, [cutoff])
    return cutoff_snapshot.select(
        "user_id", "prior_events", "prior_purchases", "purchased", score.alias("score")
    )
