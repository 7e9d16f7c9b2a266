"""Forecast one week of hourly event volume from all preceding days."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.calendar import Period
from clickmill.sources.scratch import materialize

_MAX_WEEKLY_LOG_GROWTH = 0.1


def _lookup_factor(key_col: Column, factors: dict, default: Column) -> Column:
    """Build a lookup expression for a fitted factor, which has at most one value per weekday, hour or event type."""
    return F.coalesce(
        *(F.when(key_col == key, factor) for key, factor in factors.items()), default
    )


def _forecast_daily_total(history: DataFrame, week: Period) -> Column:
    """Forecast each daily total in ``week`` as the median of the growth-adjusted totals for the same weekday."""
    weekday = F.weekday("date")
    weeks_ago = F.ceil(F.datediff(F.lit(week.first), "date") / 7)
    daily_levels = history.select("date", F.log("day_rows").alias("level")).distinct()
    week_over_week = daily_levels.join(
        daily_levels.selectExpr("date + 7 AS date", "level AS level_before"), "date"
    )
    growth = (
        week_over_week.agg(F.expr("median(level - level_before)")).first()[0] or 0.0
    )
    level = (
        F.col("level")
        + max(-_MAX_WEEKLY_LOG_GROWTH, min(_MAX_WEEKLY_LOG_GROWTH, growth)) * weeks_ago
    )
    projected = daily_levels.select(weekday.alias("weekday"), level.alias("level"))
    weekday_totals = dict(
        projected.rollup("weekday").agg(F.exp(F.median("level"))).collect()
    )
    fallback_total = weekday_totals.pop(None, None) or 0.0
    return _lookup_factor(weekday, weekday_totals, F.lit(fallback_total))


def _typical_share(history: DataFrame, dimension: str) -> Column:
    """Estimate the typical share of daily events for the row's ``dimension`` value, clipping spikes."""
    shares = history.groupBy("date", dimension).agg(
        F.expr("sum(event_rows) / max(day_rows) AS share")
    )
    cap = F.percentile("share", 0.9).over(Window.partitionBy(dimension))
    sums = (
        shares.withColumn("clipped", F.least("share", cap))
        .groupBy(dimension)
        .sum("clipped", "share")
        .collect()
    )
    use_clipped = any(clipped for _, clipped, _ in sums)
    weights = {
        key: clipped if use_clipped else unclipped for key, clipped, unclipped in sums
    }
    return _lookup_factor(
        F.col(dimension),
        {key: weight / sum(weights.values()) for key, weight in weights.items()},
        F.lit(0.0),
    )


def forecast_hourly_volume(events: DataFrame, period: Period) -> DataFrame:
    """Return actual, previous-week and forecast counts per event type and hour for the last week of ``period``.

    The forecast uses all earlier dates in the period that have events. It projects the weekday's total at the median
    weekly growth rate and multiplies it by the typical hour and event type shares, so it is robust to a single
    outage or campaign.
    """
    week = period.last_week()
    counts = materialize(
        Period(
            min(period.first, week.first - timedelta(weeks=1)), week.last
        ).hourly_counts(events)
    )
    training = counts.where(
        (F.col("date") >= period.first) & (F.col("date") < week.first)
    )
    history = training.withColumn(
        "day_rows", F.sum("event_rows").over(Window.partitionBy("date"))
    ).where("day_rows > 0")
    forecast = (
        _forecast_daily_total(history, week)
        * _typical_share(history, "hour")
        * _typical_share(history, "event_type")
    )
    last_week_rows = F.lag("event_rows", 7).over(
        Window.partitionBy("event_type", "hour").orderBy("date")
    )
    return counts.select(
        "event_type",
        "date",
        "hour",
        F.col("event_rows").alias("actual_rows"),
        last_week_rows.alias("last_week_rows"),
        forecast.alias("forecast_rows"),
    ).where(F.col("date") >= week.first)
