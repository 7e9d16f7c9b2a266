"""Monitoring checks that detect data loss, bad releases, outages and drift."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import all_not_null
from clickmill.operators import quality
from clickmill.operators.calendar import Period
from clickmill.operators.skew import salted_lookup_join
from clickmill.operators.timeline import Timeline, previous_value
from clickmill.sources.scratch import materialize

BASELINE_DAYS = 7
DRIFT_DIMENSIONS = ("event_type", "country_code", "device_type", "referrer", "page")


def partition_row_counts(raw: DataFrame) -> DataFrame:
    """Count rows and rule failures per daily input partition. Missing partitions are zero-filled."""
    counts = (
        quality.with_verdicts(raw, "source_date")
        .groupBy("source_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(quality.has_verdict(schema.KEPT)).alias("kept_rows"),
            *(
                F.count_if(quality.has_verdict(rule)).alias(rule)
                for rule in schema.DROP_RULES
            ),
        )
    )
    date_spine = Period.of(raw).dates(raw.sparkSession).toDF("source_date")
    return date_spine.join(counts, "source_date", "left").fillna(0)


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Compute event counts and cumulative completeness per event date and arrival lag in days."""
    date_window = Window.partitionBy("date")
    cumulative_rows = F.sum("event_rows").over(date_window.orderBy("lag_days"))
    return (
        events.groupBy("date", F.datediff("source_date", "date").alias("lag_days"))
        .agg(F.count("*").alias("event_rows"))
        .withColumn(
            "cumulative_share", cumulative_rows / F.sum("event_rows").over(date_window)
        )
    )


def reconcile(
    cleaned: DataFrame,
    summary: DataFrame,
    hourly: DataFrame,
    breakdown: DataFrame,
    funnel: DataFrame,
) -> DataFrame:
    """Compute daily totals for the five published tables and flag whether they are consistent."""
    table_counts = [
        cleaned.select(
            "date",
            F.lit(1).alias("cleaned_rows"),
            all_not_null("event_id").cast("int").alias("identified_rows"),
            all_not_null("event_id", "user_id").cast("int").alias("user_rows"),
        ),
        hourly.select("date", F.col("event_count").alias("hourly_total")),
        breakdown.select("date", F.col("event_count").alias("breakdown_total")),
        summary.select(
            "date",
            F.col("event_count").alias("summary_total"),
            F.lit(1).alias("active_users"),
        ),
        funnel.select("date", "signup_users"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_counts
    )
    totals = (
        unioned.groupBy("date")
        .agg(*(F.sum(name).alias(name) for name in unioned.columns[1:]))
        .fillna(0)
    )
    return totals.withColumn(
        "is_consistent",
        F.expr("""hourly_total = identified_rows AND breakdown_total = identified_rows
            AND summary_total = user_rows AND signup_users <= active_users"""),
    )


def audit_manifests(manifests: DataFrame) -> DataFrame:
    """Report row count discrepancies, the drop rate and the previous run's drop rate for each successful run."""
    run_keys = ["manifest_path", "run_timestamp"]
    dropped_by_rule = F.col("rows_dropped_per_qc_rule")
    written_by_table = F.col("rows_written_per_output_table")
    ingested = F.col("rows_ingested")
    dropped = reduce(add, (dropped_by_rule[rule] for rule in schema.DROP_RULES))
    runs = (
        manifests.where(F.col("status") == "success")
        .select(
            *run_keys,
            dropped.alias("dropped_rows"),
            (ingested - dropped - written_by_table["cleaned_events"]).alias(
                "unexplained_rows"
            ),
            (
                dropped_by_rule[schema.MALFORMED_TIMESTAMP]
                - written_by_table["bad_records"]
            ).alias("quarantine_gap"),
            F.when(
                dropped.isNotNull(),
                F.when(ingested == 0, 0.0).otherwise(dropped / ingested),
            ).alias("drop_rate"),
        )
        .distinct()
    )
    history = Timeline.of(materialize(runs), ["manifest_path"], ["run_timestamp"])
    return history.add(previous_drop_rate=previous_value(F.col("drop_rate"))).rows


def dimension_drift(
    events: DataFrame, dimensions: Sequence[str] = DRIFT_DIMENSIONS
) -> DataFrame:
    """Compute the total variation distance between each dimension's daily distribution and the preceding week's.

    Share increases and decreases sum to the same amount, so only the values present on that date are needed.
    """
    counts = materialize(
        events.unpivot("date", list(dimensions), "dimension", "value")
        .groupBy("dimension", "value", "date")
        .agg(F.count("*").alias("rows"))
    )
    baseline_window = Window.orderBy(F.unix_date("date")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    with_baseline = counts.withColumn(
        "earlier_rows",
        F.sum("rows").over(baseline_window.partitionBy("dimension", "value")),
    )
    totals = (
        counts.groupBy("dimension", "date")
        .agg(F.sum("rows").alias("event_rows"))
        .withColumn(
            "baseline_rows",
            F.sum("event_rows").over(baseline_window.partitionBy("dimension")),
        )
        .where(all_not_null("baseline_rows"))
    )
    share_delta = F.col("rows") / F.col("event_rows") - F.coalesce(
        "earlier_rows", F.lit(0)
    ) / F.col("baseline_rows")
    return (
        salted_lookup_join(
            materialize(with_baseline), totals, ["dimension", "date"], "inner"
        )
        .groupBy(*totals.columns)
        .agg(
            F.least(F.sum(F.greatest(share_delta, F.lit(0.0))), F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(F.isnull("earlier_rows")).alias("new_values"),
        )
    )


def hourly_volume_anomalies(
    events: DataFrame, period: Period, z_threshold: int = 3
) -> DataFrame:
    """Flag hourly volumes that deviate from the same hour over the preceding week, including hours with no events."""
    n = BASELINE_DAYS
    baseline_window = (
        Window.partitionBy("event_type", "hour").orderBy("date").rowsBetween(-n, -1)
    )
    count = F.col("event_rows").cast("decimal(15,0)")
    total = F.sum(count).over(baseline_window)
    sum_of_squares = F.sum(count * count).over(baseline_window)
    # Square both sides of |count - mean| > z_threshold * stddev and scale them to integers.
    scaled_deviation = n * count - total
    scaled_variance = n * sum_of_squares - total * total
    return (
        period.hourly_counts(events)
        .withColumns(
            {
                "baseline_mean": total.cast("double") / n,
                "baseline_stddev": F.sqrt(
                    scaled_variance.cast("double") / (n * (n - 1))
                ),
                "is_anomaly": scaled_deviation * scaled_deviation * (n - 1)
                > scaled_variance * (n * z_threshold**2),
            }
        )
        .where(F.col("date") >= period.first + timedelta(days=n))
    )
