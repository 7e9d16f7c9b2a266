"""Sessions (events grouped by ``session_id``) and visits (a user's events split by inactivity gaps)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import (
    all_not_null,
    is_event_type,
    revenue,
    session_minutes,
)
from clickmill.functions.numbers import stable_sum
from clickmill.functions.times import hour_start, to_micros, utc_date
from clickmill.operators.cleaning import with_session_bucket
from clickmill.operators.ranks import value_at_rank, compute_value_ranks
from clickmill.operators.skew import salted_lookup_join
from clickmill.operators.timeline import Timeline, running_sum
from clickmill.sources.scratch import materialize


def with_duration(sessions: DataFrame) -> DataFrame:
    """Add the duration in minutes and the duration bucket, derived from ``session_start`` and ``session_end``."""
    minutes = session_minutes("session_start", "session_end")
    return with_session_bucket(sessions.withColumn("session_duration_minutes", minutes))


def summarize_sessions(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per session id with its start, end, duration, duration bucket and ``extra_aggs``."""
    sessions = with_duration(
        events.where(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )
    return sessions.select(*sessions.drop(*extra_aggs).columns, *extra_aggs)


def compute_session_bounds(events: DataFrame) -> DataFrame:
    """Build the session table with counts of events, distinct users and distinct dates per session."""
    return summarize_sessions(
        events,
        event_rows=F.count("*"),
        user_count=F.count_distinct("user_id"),
        date_count=F.count_distinct("date"),
    )


def aggregate_daily_session_buckets(events: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, buying sessions, revenue and median duration by start date and duration bucket."""
    group_cols = ["start_date", "session_duration_bucket"]
    duration_col = "session_duration_minutes"
    sessions = summarize_sessions(
        events,
        bounced=F.count("*") == 1,
        bought=F.bool_or(is_event_type("purchase")),
        revenue=revenue(),
    ).withColumn("start_date", utc_date("session_start"))
    duration_ranks = compute_value_ranks(
        sessions,
        group_cols,
        duration_col,
        F.count_if("bounced").alias("bounced"),
        F.count_if("bought").alias("bought"),
        stable_sum("revenue").alias("revenue"),
    )
    median_rank = (F.col("group_rows") + 1) / 2
    return duration_ranks.groupBy(*group_cols).agg(
        F.sum("value_rows").alias("session_count"),
        F.sum("bounced").alias("bounce_sessions"),
        F.sum("bought").alias("buying_sessions"),
        stable_sum("revenue").alias("revenue"),
        (
            (
                value_at_rank(duration_col, F.floor(median_rank))
                + value_at_rank(duration_col, F.ceil(median_rank))
            )
            / 2
        ).alias("median_minutes"),
    )


def sessionize_by_inactivity(
    events: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's events into visits, starting a new one after more than ``timeout`` of inactivity.

    A user's events within one ``timeout``-sized time slot always belong to the same visit, so events are
    pre-aggregated by slot. Window partition size is then bounded by the time range, not by event volume.
    """
    slot_keys = ["user_id", "slot"]
    bounds_aggs = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
    ]
    session_slots = materialize(
        events.where(all_not_null("user_id"))
        .groupBy(
            "user_id",
            "session_id",
            F.floor(F.unix_micros("event_ts") / to_micros(timeout)).alias("slot"),
        )
        .agg(
            F.min("event_ts").alias("visit_start"),
            F.max("event_ts").alias("visit_end"),
            F.count("*").alias("rows"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = F.unix_micros("visit_start") - F.unix_micros(
        F.lag("visit_end").over(user_window)
    )
    visit_numbers = (
        session_slots.groupBy(*slot_keys)
        .agg(*bounds_aggs)
        .withColumn(
            "starts_visit", F.coalesce(gap_micros > to_micros(timeout), F.lit(True))
        )
        .select(
            *slot_keys, F.count_if("starts_visit").over(user_window).alias("visit_no")
        )
    )
    return (
        salted_lookup_join(session_slots, visit_numbers, slot_keys, "inner")
        .groupBy("user_id", "visit_no")
        .agg(
            *bounds_aggs,
            F.sum("rows").alias("event_rows"),
            F.count_distinct("session_id").alias("session_ids"),
        )
    )


def _earliest_peak_time(value_col: str, time_col: str) -> Column:
    """Return an aggregate that selects the earliest ``time_col`` at which ``value_col`` reaches its maximum."""
    return F.min(F.struct(-F.col(value_col), time_col))[time_col]


def compute_peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Compute peak session concurrency and when it occurred, for each hour in which a session starts.

    A single running sum over session starts (+1) and ends (-1) gives the concurrency at every start,
    so each session produces only two rows regardless of its duration.
    """
    start_delta = F.struct(
        F.unix_micros("session_start").alias("time"), F.lit(1).alias("change")
    )
    end_delta = F.struct(
        (F.unix_micros("session_end") + 1).alias("time"), F.lit(-1).alias("change")
    )
    deltas = materialize(
        summarize_sessions(events)
        .select(F.inline(F.array(start_delta, end_delta)))
        .groupBy("time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    return (
        Timeline.of(deltas, [], ["time"])
        .add(open_sessions=running_sum(F.col("change")))
        .rows.where(F.col("started") > 0)
        .withColumn("instant", F.timestamp_micros("time"))
        .groupBy(hour_start("instant").alias("hour_start"))
        .agg(
            F.sum("started").alias("started_sessions"),
            F.max("open_sessions").alias("peak_sessions"),
            _earliest_peak_time("open_sessions", "instant").alias("peak_at"),
        )
    )


def detect_activity_bursts(
    events: DataFrame,
    window_size: timedelta = timedelta(seconds=60),
    threshold: int = 20,
) -> DataFrame:
    """Find each user's busiest sliding window and flag the user as suspect if it has at least ``threshold`` events.

    An event belongs to every window that starts less than ``window_size`` before it. Emitting +1 and -1 deltas at
    the ends of that range turns the sliding count into a running sum, which stays linear even for dense bursts.
    """
    event_micros = F.unix_micros("event_ts")
    enter_delta = F.struct(
        (event_micros - to_micros(window_size) + 1).alias("time"),
        F.lit(1).alias("change"),
    )
    exit_delta = F.struct(event_micros.alias("time"), F.lit(-1).alias("change"))
    deltas = materialize(
        events.where(all_not_null("user_id"))
        .select("user_id", F.inline(F.array(enter_delta, exit_delta)))
        .groupBy("user_id", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") < 0).alias("events"),
        )
    )
    return (
        Timeline.of(deltas, ["user_id"], ["time"])
        .add(events_ahead=running_sum(F.col("change")))
        .rows.where(F.col("events") > 0)
        .withColumn("burst", F.col("events") + F.col("events_ahead"))
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_rows"),
            F.max("burst").alias("peak_events"),
            F.timestamp_micros(_earliest_peak_time("burst", "time")).alias(
                "peak_start"
            ),
        )
        .withColumn("is_suspect", F.col("peak_events") >= threshold)
    )
