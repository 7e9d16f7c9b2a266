"""Aggregate tables updated incrementally after each micro-batch, with support for arbitrarily late events.

Each batch is reduced to partial aggregates, which are written to a state log. Only the affected keys, such as a
user-day or a session, are recomputed from their partial aggregates; other rows in the same date partitions are
carried over unchanged. Output rows are replaced rather than incremented, so retries are idempotent. Unaffected date
partitions are neither read nor written.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.events import all_not_null, is_event_type, revenue
from clickmill.functions.numbers import stable_sum
from clickmill.functions.times import utc_date
from clickmill.jobs.parallel import run_together
from clickmill.operators import funnels, sessions
from clickmill.operators.ranks import top_k_per_group
from clickmill.schema import PROVENANCE_DDL
from clickmill.sources import catalog
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import BATCH, BatchLog, Layout, Table
from clickmill.streaming.screening import Batch, StreamJob

GRACE_DAYS = 2
TREND_WINDOW = "6 hours"
TREND_STEP = "1 hour"
TRENDING_PRODUCTS = 5

# ``date`` is the source partition date.
COUNTER_TABLE = Table(
    "quality_counters",
    "date date, verdict string, row_count bigint, share double",
    Layout(compact=True),
)

HOURLY_TABLE = Table(
    "live_hourly_volume",
    f"{catalog.HOURLY_EVENT_VOLUME.ddl}, late_rows bigint",
    catalog.HOURLY_EVENT_VOLUME.layout,
)

# ``date`` is the source partition in which the session was first seen. Unlike the session start, it never changes.
SESSION_TABLE = Table(
    "live_sessions",
    """session_id string, session_start timestamp, session_end timestamp, event_rows bigint,
    session_duration_minutes double, session_duration_bucket string, date date""",
)

# ``date`` is the date of the window start.
TREND_TABLE = Table(
    "trending_products",
    "window_start timestamp, window_end timestamp, product_rank int, product_id string, click_count bigint, date date",
    Layout(order=("window_start", "product_rank"), compact=True),
)


def _upsert_aggregates(
    batch: Batch,
    table: Table,
    keys: Sequence[str],
    partials: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the rows for each ``date`` and ``keys`` value in ``partials`` by applying ``merge_fn`` to its history."""
    affected = batch.touch(table.name, partials, ["date", *keys])
    if affected.dates:
        existing_df = table.read(batch.spark, batch.output_dir, affected.dates)
        unchanged_df = existing_df.join(affected.keys, affected.keys.columns, "anti")
        table.replace_dates(
            merge_fn(affected.history)
            .select(*existing_df.columns)
            .unionByName(unchanged_df),
            batch.output_dir,
        )


def _update_counters(batch: Batch) -> None:
    def merge_partials(partials: DataFrame) -> DataFrame:
        counts = partials.groupBy("date", "verdict").agg(
            F.sum("count").alias("row_count")
        )
        return counts.withColumn(
            "share",
            F.col("row_count") / F.sum("row_count").over(Window.partitionBy("date")),
        )

    partials = (
        batch.verdicts().groupBy(F.col("source_date").alias("date"), "verdict").count()
    )
    _upsert_aggregates(batch, COUNTER_TABLE, [], partials, merge_partials)


def late_event_log(output_dir: str) -> BatchLog:
    """Return the table of events that ``HOURLY_VOLUME`` excluded for arriving after the grace period."""
    ddl = "event_id string, user_id string, session_id string, event_type string, event_ts timestamp, date date"
    return BatchLog(
        f"{output_dir}/late_events", StructType.fromDDL(f"{PROVENANCE_DDL}, {ddl}")
    )


def _update_hourly_volume(batch: Batch) -> None:
    """Update the hourly event counts and log late events.

    Lateness is measured against ``source_date``. With a watermark, one future-dated event could close every date.
    """
    grain = ["event_type", "date", "hour"]

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*grain).agg(
            F.sum("event_count").alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("session_id").alias("unique_sessions"),
            F.sum("late_rows").alias("late_rows"),
        )

    events = batch.events()
    is_late = F.datediff("source_date", "date") > GRACE_DAYS
    partials = (
        events.withColumns(
            {
                name: F.when(~is_late, F.col(name))
                for name in ("event_id", "user_id", "session_id")
            }
        )
        .groupBy(*grain, "user_id", "session_id")
        .agg(
            F.count("event_id").alias("event_count"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    write_late_events = partial(
        late_event_log(batch.output_dir).put, events.where(is_late), batch.number
    )
    upsert_counts = partial(
        _upsert_aggregates,
        batch,
        HOURLY_TABLE,
        ["event_type", "hour"],
        partials,
        merge_partials,
    )
    run_together(batch.spark, [upsert_counts, write_late_events])


def _update_user_summary(batch: Batch) -> None:
    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("user_id", "date").agg(
            F.sum("event_count").alias("event_count"),
            F.count_distinct("session_id").alias("session_count"),
            stable_sum("purchase_total").alias("purchase_total"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    partials = (
        batch.events()
        .where(all_not_null("user_id"))
        .groupBy("user_id", "date", "session_id")
        .agg(
            F.count("event_id").alias("event_count"),
            revenue().alias("purchase_total"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    _upsert_aggregates(
        batch, catalog.DAILY_USER_SUMMARY, ["user_id"], partials, merge_partials
    )


def _update_funnel(batch: Batch) -> None:
    """Update the daily funnel counts and conversion rates.

    A late signup can qualify any previously received event, so the state log retains each day's full event sequence.
    Affected user-days are evaluated with and without this batch, and the delta is the date's partial aggregate.
    """
    stages = funnels.SIGNUP_FUNNEL.values()

    def merge_partials(partials: DataFrame) -> DataFrame:
        totals = partials.groupBy("date").agg(
            *(F.sum(name).alias(name) for name in stages)
        )
        return funnels.with_conversion_rates(totals)

    steps = batch.events().where(all_not_null("user_id")).select(*funnels.FUNNEL_INPUT)
    signs = F.expr(f"explode(if({BATCH} < {batch.number}, array(1, -1), array(1)))")
    snapshots = materialize(
        batch.touch("funnel_steps", steps, funnels.USER_DAY).history.withColumn(
            "sign", signs
        )
    )
    counts = funnels.daily_stage_counts(snapshots, by=["sign"])
    deltas = counts.groupBy("date").agg(
        *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in stages)
    )
    _upsert_aggregates(batch, catalog.FUNNEL_ANALYSIS, [], deltas, merge_partials)


def _update_sessions(batch: Batch) -> None:
    def merge_partials(partials: DataFrame) -> DataFrame:
        return sessions.with_duration(
            partials.groupBy("session_id", "date").agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("event_rows").alias("event_rows"),
            )
        )

    partials = (
        sessions.summarize_sessions(batch.events(), event_rows=F.count("*"))
        .join(batch.sightings("session_id"), "session_id")
        .select(
            "session_id",
            "session_start",
            "session_end",
            "event_rows",
            F.col("first_source_date").alias("date"),
        )
    )
    _upsert_aggregates(batch, SESSION_TABLE, ["session_id"], partials, merge_partials)


def _update_trends(batch: Batch) -> None:
    def merge_partials(partials: DataFrame) -> DataFrame:
        by_product = partials.groupBy(
            "date", "window_start", "window_end", "product_id"
        )
        click_counts = by_product.agg(F.sum("count").alias("click_count"))
        order_by = [F.desc("click_count"), "product_id"]
        return top_k_per_group(
            click_counts, ["window_start"], order_by, TRENDING_PRODUCTS, "product_rank"
        )

    partials = (
        batch.events()
        .where(is_event_type("click") & all_not_null("product_id"))
        .groupBy(F.window("event_ts", TREND_WINDOW, TREND_STEP), "product_id")
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product_id",
            "count",
            utc_date("window.start").alias("date"),
        )
    )
    _upsert_aggregates(batch, TREND_TABLE, ["window_start"], partials, merge_partials)


_ID_AND_TYPE_COLUMNS = ("event_id", "user_id", "session_id", "event_type")

QUALITY_COUNTERS = StreamJob("quality_counters", ("source_date",), _update_counters)
HOURLY_VOLUME = StreamJob(
    "hourly_volume", ("source_date", *_ID_AND_TYPE_COLUMNS), _update_hourly_volume
)
USER_SUMMARY = StreamJob(
    "user_summary", (*_ID_AND_TYPE_COLUMNS, "purchase_value"), _update_user_summary
)
FUNNEL = StreamJob("funnel", ("event_id", "user_id", "event_type"), _update_funnel)
SESSIONS = StreamJob(
    "sessions",
    ("session_id",),
    _update_sessions,
    tracked_ids=("event_id", "session_id"),
)
TRENDS = StreamJob("trends", ("event_type", "product_id"), _update_trends)

JOBS = (QUALITY_COUNTERS, HOURLY_VOLUME, USER_SUMMARY, FUNNEL, SESSIONS, TRENDS)
