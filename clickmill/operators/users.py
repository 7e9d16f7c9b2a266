"""User activity, retention, profiles and identity resolution.

Windows partitioned by user are applied only after events are aggregated to one row per date or week, so
their size is bounded by the date range regardless of the user's event volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import (
    event_order,
    event_order_key,
    all_not_null,
    is_event_type,
    revenue,
)
from clickmill.functions.numbers import ratio, stable_sum, sum_of_cents, sum_or_zero
from clickmill.functions.times import week_start
from clickmill.operators import graphs
from clickmill.operators.calendar import Period
from clickmill.operators.cleaning import with_sequence_number
from clickmill.operators.ranks import compute_value_ranks
from clickmill.operators.skew import salted_lookup_join, with_group_aggregates
from clickmill.operators.timeline import (
    Timeline,
    next_value,
    previous_value,
    running_sum,
)
from clickmill.schema import DEVICE_TYPES
from clickmill.sources.scratch import materialize

REACH_WINDOWS = {"daily": 1, "weekly": 7, "monthly": 30}


def _concat_in_order(order_col: str, value_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col], ">"
    )


def build_event_path_segments(
    events: DataFrame, segment_events: int = 10_000
) -> DataFrame:
    """Build each user's daily ``type>type>...`` path in numbered segments of at most ``segment_events`` events."""
    segment_no = F.ceil(F.col("event_sequence_number") / segment_events)
    return (
        with_sequence_number(events.where(all_not_null("user_id")))
        .groupBy("date", "user_id", segment_no.alias("segment_no"))
        .agg(
            _concat_in_order("event_sequence_number", "event_type").alias("event_path"),
            F.count("*").alias("path_length"),
        )
    )


def build_user_event_paths(
    events: DataFrame, segment_events: int = 10_000
) -> DataFrame:
    """Build one ordered path of event types per user and date.

    Events are sorted and concatenated in bounded segments, so the final aggregation collects only the segment
    strings. If a daily path is too large for a single value, use ``build_event_path_segments`` instead.
    """
    return (
        build_event_path_segments(events, segment_events)
        .groupBy("date", "user_id")
        .agg(
            _concat_in_order("segment_no", "event_path").alias("event_path"),
            F.sum("path_length").alias("path_length"),
        )
    )


def compute_rolling_active_users(events: DataFrame, period: Period) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness (DAU/MAU) for each date in the period.

    Each user is counted once via their latest active date, which covers the days until their next one, capped
    at the longest window. Rows are pre-aggregated by date and days covered, so only the counts are exploded
    across the following dates.
    """
    days_until_next = F.datediff(
        F.lead("date").over(Window.partitionBy("user_id").orderBy("date")), "date"
    )
    interval_counts = (
        events.where(all_not_null("user_id"))
        .select("user_id", "date")
        .distinct()
        .withColumn(
            "stands", F.least(days_until_next, F.lit(max(REACH_WINDOWS.values())))
        )
        .groupBy("date", "stands")
        .agg(F.count("*").alias("users"))
    )
    active_user_aggs = [
        sum_or_zero(F.when(F.col("age") < days, F.col("users"))).alias(f"{name}_users")
        for name, days in REACH_WINDOWS.items()
    ]
    active_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(*active_user_aggs)
    )
    daily_counts = (
        period.dates(events.sparkSession).join(active_counts, "date", "left").fillna(0)
    )
    return daily_counts.withColumn("stickiness", ratio("daily_users", "monthly_users"))


def compute_signup_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention rate and cumulative revenue by cohort (first signup date) and days since signup."""
    user_days = (
        events.where(all_not_null("user_id"))
        .groupBy("user_id", "date")
        .agg(
            F.bool_or(is_event_type("signup")).alias("signed_up"),
            revenue().alias("revenue"),
        )
    )
    cohort_date = F.min(F.when(F.col("signed_up"), F.col("date"))).over(
        Window.partitionBy("user_id")
    )
    cohort_window = Window.partitionBy("cohort_date").orderBy("day_offset")
    cohort_users = F.first("active_users").over(cohort_window)
    return (
        user_days.withColumn("cohort_date", cohort_date)
        .where(F.col("date") >= F.col("cohort_date"))
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_users"), stable_sum("revenue").alias("revenue"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_users).alias("retention_rate"),
            F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
        )
    )


def compute_weekly_growth_accounting(events: DataFrame, period: Period) -> DataFrame:
    """Count active (new, retained and returning) and churned users for each week in the period."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    days_since_previous = F.datediff(
        "week_start", F.lag("week_start").over(user_window)
    )
    days_until_next = F.datediff(F.lead("week_start").over(user_window), "week_start")
    user_weeks = (
        events.where(all_not_null("user_id"))
        .select("user_id", week_start("date").alias("week_start"))
        .distinct()
        .select(
            "week_start",
            F.when(days_since_previous.isNull(), "new")
            .when(days_since_previous == 7, "retained")
            .otherwise("returning")
            .alias("status"),
            F.when(~days_until_next.eqNullSafe(7), "lost").alias("next_status"),
        )
    )
    statuses = ("new", "retained", "returning", "lost")
    weekly_counts = (
        user_weeks.select(
            "week_start",
            F.posexplode(F.array("status", "next_status")).alias("weeks_on", "status"),
        )
        .groupBy(F.date_add("week_start", F.col("weeks_on") * 7).alias("week_start"))
        .agg(
            F.count_if(F.col("weeks_on") == 0).alias("active_users"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_users")
                for status in statuses
            ),
        )
    )
    week_spine = (
        period.dates(events.sparkSession)
        .select(week_start("date").alias("week_start"))
        .distinct()
    )
    return week_spine.join(weekly_counts, "week_start", "left").fillna(0)


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Build one lifetime profile per user: activity span, longest streak, sessions, spending, device and country."""
    user_events = events.where(all_not_null("user_id"))
    user_days = user_events.groupBy("user_id", "date").agg(
        F.min("event_ts").alias("first_seen"),
        F.max(event_order_key().withField("country_code", F.col("country_code"))).alias(
            "last_event"
        ),
        F.min(F.when(is_event_type("signup"), F.col("event_ts"))).alias("signup_ts"),
        F.count("*").alias("event_rows"),
        F.count_if(is_event_type("purchase")).alias("purchase_count"),
        revenue().alias("purchase_total"),
        *(
            F.count_if(F.col("device_type") == device).alias(device)
            for device in DEVICE_TYPES
        ),
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    is_streak_start = ~F.datediff("date", F.lag("date").over(user_window)).eqNullSafe(1)
    streak_start = F.max(F.when(is_streak_start, F.col("date"))).over(user_window)
    device_sort_keys = [
        F.struct((-F.sum(device)).alias("fewer"), F.lit(device).alias("name"))
        for device in DEVICE_TYPES
    ]
    lifetime_stats = (
        user_days.withColumn(
            "streak", (F.datediff("date", streak_start) + 1).cast("long")
        )
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_event").alias("last_event"),
            F.min("signup_ts").alias("signup_ts"),
            F.count("*").alias("active_days"),
            F.max("streak").alias("longest_streak_days"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("purchase_count").alias("purchase_count"),
            stable_sum("purchase_total").alias("purchase_total"),
            F.least(*device_sort_keys)["name"].alias("main_device"),
        )
    )
    session_counts = user_events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("session_count")
    )
    return lifetime_stats.join(session_counts, "user_id").select(
        "user_id",
        "first_seen",
        F.col("last_event.event_ts").alias("last_seen"),
        "signup_ts",
        "active_days",
        "longest_streak_days",
        "event_rows",
        "session_count",
        "purchase_count",
        "purchase_total",
        "main_device",
        F.col("last_event.country_code").alias("last_country"),
    )


def build_user_attribute_history(
    events: DataFrame, attributes: Sequence[str] = ("country_code", "device_type")
) -> DataFrame:
    """Build an SCD Type 2 history of each user's ``attributes``, with each version valid until the next change."""
    current_attributes = F.struct(*attributes)
    is_superseded = F.count("next_ts") == F.count("*")
    return (
        Timeline.of(events.where(all_not_null("user_id")), ["user_id"], event_order())
        .add(
            before=previous_value(current_attributes),
            next_ts=next_value(F.col("event_ts")),
        )
        .add(version_no=running_sum(~current_attributes.eqNullSafe(F.col("before"))))
        .rows.groupBy("user_id", "version_no", *attributes)
        .agg(
            F.min("event_ts").alias("valid_from"),
            F.when(is_superseded, F.max("next_ts")).alias("valid_to"),
            F.count("*").alias("event_rows"),
        )
    )


def compute_buyer_rfm_scores(
    events: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value by the exact fraction of buyers ranked below them."""
    buyers = materialize(
        events.where(is_event_type("purchase") & all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            F.count("*").alias("purchase_count"),
            sum_of_cents("purchase_value").alias("purchase_total"),
        )
    )
    # Recency and frequency use the monetary struct type so all three can be ranked in one pass. Higher is better.
    rfm_metrics = {
        "recency_score": F.expr("struct(double(-recency_days) AS total, 0BD AS cents)"),
        "frequency_score": F.expr(
            "struct(double(purchase_count) AS total, 0BD AS cents)"
        ),
        "monetary_score": F.col("purchase_total"),
    }
    buyer_metrics = buyers.withColumns(rfm_metrics).unpivot(
        buyers.columns, list(rfm_metrics), "score", "merit"
    )
    score_lookup = compute_value_ranks(buyer_metrics, ["score"], "merit").select(
        "score",
        "merit",
        F.expr(f"int({num_buckets} * rows_below DIV group_rows) + 1").alias("grade"),
    )
    return (
        salted_lookup_join(buyer_metrics, score_lookup, ["score", "merit"], "inner")
        .groupBy(*buyers.columns)
        .agg(
            *(
                F.max(F.when(F.col("score") == score, F.col("grade"))).alias(score)
                for score in rfm_metrics
            )
        )
        .withColumn("purchase_total", F.col("purchase_total.total"))
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group user ids connected through shared sessions, using the minimum user id as the group id.

    Each user in a session is linked only to its minimum user id, which connects them without generating all pairs.
    """
    session_users = materialize(
        events.where(all_not_null("user_id")).select("session_id", "user_id").distinct()
    )
    edges = with_group_aggregates(
        session_users.where(all_not_null("session_id")),
        ["session_id"],
        target=F.min("user_id"),
    )
    components = materialize(
        graphs.connected_components(
            edges.select(F.col("user_id").alias("source"), "target")
        )
    )
    groups = with_group_aggregates(
        components, ["component"], group_id=F.min("node"), group_size=F.count("*")
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
