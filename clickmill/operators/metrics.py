"""Traffic aggregates.

``event_count`` counts events with a non-null id, and distinct counts are exact. Spark deduplicates on the
grouping keys plus the counted column, so even a heavily skewed group is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, is_event_type, revenue
from clickmill.functions.numbers import stable_sum
from clickmill.session import get_task_count
from clickmill.sources.scratch import materialize


def daily_user_summary(events: DataFrame) -> DataFrame:
    """Aggregate event count, session count, purchase total, and first and last activity per user and date."""
    return (
        events.where(all_not_null("user_id"))
        .groupBy("user_id", "date")
        .agg(
            F.count("event_id").alias("event_count"),
            F.count_distinct("session_id").alias("session_count"),
            revenue().alias("purchase_total"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Count events, distinct users and distinct sessions per event type, date and hour."""
    return events.groupBy("event_type", "date", "hour").agg(
        F.count("event_id").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )


def country_device_breakdown(events: DataFrame) -> DataFrame:
    """Count events, purchases and distinct users per country, device and date."""
    return events.groupBy("country_code", "device_type", "date").agg(
        F.count("event_id").alias("event_count"),
        F.count_if(is_event_type("purchase")).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def traffic_cube(events: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue for every grouping set of date, country and device; null means all values.

    ``cube`` with two distinct counts would shuffle each row 24 times. Instead, events are pre-aggregated into
    cube cells per user or session, which are few even for hot keys, and repartitioned by id. Grouping sets are
    expanded and deduplicated within each partition, and only their partial aggregates are shuffled.
    """
    dimensions = ["date", "country_code", "device_type"]
    additive_measures = [
        F.sum("event_count").alias("event_count"),
        F.sum("purchase_count").alias("purchase_count"),
        stable_sum("revenue").alias("revenue"),
    ]
    # Emit each event twice, keyed by user (even if null) and by session. Only the user row adds to the measures.
    cells = materialize(
        events.withColumn("is_user", F.explode(F.lit([True, False])))
        .groupBy(
            "is_user", F.expr("if(is_user, user_id, session_id) AS id"), *dimensions
        )
        .agg(
            F.expr("count_if(is_user AND event_id IS NOT NULL) AS event_count"),
            F.expr("count_if(is_user AND event_type = 'purchase') AS purchase_count"),
            stable_sum(
                "purchase_value", where="is_user AND event_type = 'purchase'"
            ).alias("revenue"),
        )
    )
    # Repartition explicitly, as Spark would size tasks by their input rather than by the expanded grouping sets.
    cells = cells.repartition(
        get_task_count(events.sparkSession, cells.count() * 2 ** len(dimensions)), "id"
    )
    for name in dimensions:
        cells = cells.withColumn(name, F.expr(f"explode(array({name}, NULL))"))
    return (
        cells.groupBy("is_user", "id", *dimensions)
        .agg(*additive_measures)
        .groupBy(*dimensions)
        .agg(
            *additive_measures,
            F.expr("count_if(is_user AND id IS NOT NULL) AS unique_users"),
            F.expr("count_if(NOT is_user AND id IS NOT NULL) AS unique_sessions"),
        )
        .select(
            *dimensions,
            "event_count",
            "purchase_count",
            "unique_users",
            "unique_sessions",
            "revenue",
        )
    )
