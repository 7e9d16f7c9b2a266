"""Approximate aggregates using fixed-size sketches, which merge before the shuffle and do not grow with group size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null
from clickmill.functions.times import utc_date
from clickmill.operators.sessions import summarize_sessions
from clickmill.operators.users import REACH_WINDOWS
from clickmill.sources.scratch import materialize

# 2 ** 14 registers or hashes give a standard error of about 0.8%.
SKETCH_PRECISION_BITS = 14

_QUANTILE_ACCURACY = 2000
_SKETCHES_PER_MERGE_BUCKET = 32
_MERGE_BUCKETS = 256
# Keeps the frequent-items sketch error below a third of the heavy-hitter threshold.
_COUNTERS_PER_HEAVY_HITTER = 10


def _hash_id(id_col: str) -> Column:
    """Hash a non-null id. Sketches would otherwise skip empty strings, which are valid ids here."""
    return F.when(all_not_null(id_col), F.xxhash64(id_col))


def _distinct_sketch(id_col: str) -> Column:
    return F.hll_sketch_agg(_hash_id(id_col), SKETCH_PRECISION_BITS)


def approx_hourly_uniques(events: DataFrame) -> DataFrame:
    """Compute exact event counts and HyperLogLog estimates of distinct users and sessions per event type and hour."""
    return events.groupBy("event_type", "date", "hour").agg(
        F.count("event_id").alias("event_count"),
        F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_users"),
        F.hll_sketch_estimate(_distinct_sketch("session_id")).alias("approx_sessions"),
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a mergeable HyperLogLog user sketch (at most 16 KB) per country and date."""
    return events.groupBy("country_code", "date").agg(
        F.count("*").alias("event_rows"),
        _distinct_sketch("user_id").alias("user_sketch"),
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly users per country and date from ``build_daily_user_sketches`` output."""
    window = Window.partitionBy("country_code").orderBy(F.unix_date("date"))
    merged_sketch = F.hll_union_agg("user_sketch")
    estimates = {
        f"approx_{name}_users": F.hll_sketch_estimate(
            merged_sketch.over(window.rangeBetween(1 - days, 0))
        )
        for name, days in REACH_WINDOWS.items()
    }
    return sketches.withColumns(estimates).drop("user_sketch")


def approx_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the session count, approximate duration percentiles and maximum duration per start date."""
    minutes = F.col("session_duration_minutes")
    estimates = F.percentile_approx(
        minutes, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        summarize_sessions(events)
        .groupBy(utc_date("session_start").alias("start_date"))
        .agg(
            F.count("*").alias("session_count"),
            *(
                estimates[index].alias(f"p{percent}_minutes")
                for index, percent in enumerate(percentiles)
            ),
            F.max(minutes).alias("max_minutes"),
        )
    )


def find_heavy_hitters(
    raw_df: DataFrame,
    fields: Sequence[str] = ("user_id", "session_id", "event_id"),
    k: int = 1000,
) -> DataFrame:
    """Find the values of each field that occur in at least ``1 / k`` of the rows.

    A fixed-size frequent-items sketch per field yields a superset of the result. Sketches are merged in two
    stages so that no single task receives them all. Only the top ``2 * k`` candidates per field are broadcast
    to a second pass, which counts them and drops false positives.
    """
    total_rows = raw_df.count()
    num_counters = _COUNTERS_PER_HEAVY_HITTER * k
    field_values = raw_df.unpivot([], list(fields), "field_name", "field_value").where(
        all_not_null("field_value")
    )
    candidates = (
        field_values.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("field_name", "lane")
        .agg(F.expr(f"approx_top_k_accumulate(field_value, {num_counters}) AS summary"))
        .groupBy("field_name")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {2 * k}) AS top"
            )
        )
        .select("field_name", F.explode("top.item").alias("field_value"))
    )
    return (
        field_values.join(F.broadcast(candidates), candidates.columns, "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("approx_rows"))
        .where(F.col("approx_rows") * k >= total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the user union and intersection for each pair of referrers.

    Users are first aggregated into one theta sketch per referrer. Only the sketches are self-joined,
    in small buckets to spread the pairs across tasks.
    """
    sketches = materialize(
        events.where(all_not_null("referrer", "user_id"))
        .groupBy("referrer")
        .agg(
            F.theta_sketch_agg(_hash_id("user_id"), SKETCH_PRECISION_BITS).alias(
                "sketch"
            )
        )
    )
    num_buckets = max(1, ceil(sketches.count() / _SKETCHES_PER_MERGE_BUCKET))
    left = sketches.toDF("referrer_a", "a").withColumn(
        "lane", F.pmod(F.hash("referrer_a"), num_buckets)
    )
    right = sketches.toDF("referrer_b", "b").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_PRECISION_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        left.join(right, "lane")
        .where(F.col("referrer_a") < F.col("referrer_b"))
        .select(
            "referrer_a",
            "referrer_b",
            union_size.alias("approx_union_users"),
            F.least(intersection_size, union_size).alias("approx_shared_users"),
        )
    )
