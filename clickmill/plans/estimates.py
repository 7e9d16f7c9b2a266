"""Approximate queries based on sketches and samples, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null
from clickmill.operators import cleaning, sketches
from clickmill.operators.sampling import is_sampled_user
from clickmill.plans import inputs
from clickmill.schema import FLAT_COLUMNS
from clickmill.sources import catalog
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import Layout, Table

USER_SKETCHES = Table(
    "user_sketches",
    "country_code string, date date, event_rows bigint, user_sketch binary",
    Layout(compact=True),
)
SAMPLED_EVENTS = Table(
    "sampled_events", catalog.FLAT_EVENT_DDL, catalog.CLEANED_EVENTS.layout
)


def approx_hourly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per event type and hour."""
    return sketches.approx_hourly_uniques(inputs.events(spark, data_dir))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches per country and use them to estimate weekly and monthly reach."""
    daily_sketches = sketches.build_daily_user_sketches(inputs.events(spark, data_dir))
    return sketches.estimate_rolling_reach(
        USER_SKETCHES.replace(
            daily_sketches, inputs.resolve_output_dir(spark, output_dir)
        )
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily session duration percentiles for tuning the duration bucket thresholds."""
    return sketches.approx_session_quantiles(inputs.events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent user, session and event ids in the raw log, such as shared accounts and stuck ids."""
    return sketches.find_heavy_hitters(inputs.read_raw_log(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of referrers."""
    return sketches.estimate_audience_overlap(
        inputs.events(spark, data_dir, "referrer")
    )


def sample_whole_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all events for a 10% user sample, keeping paths intact, and return each user's sample flag and counts."""
    # Unsampled users are only counted, so skip parsing their payloads and storing their events.
    raw = inputs.read_raw_log(spark, data_dir).withColumn(
        "payload", F.when(is_sampled_user(), F.col("payload"))
    )
    event_if_sampled = F.when(is_sampled_user(), F.struct(*FLAT_COLUMNS)).alias("event")
    events = materialize(
        cleaning.get_valid_events(raw)
        .where(all_not_null("user_id"))
        .select("user_id", event_if_sampled)
    )
    sampled_events = events.where(all_not_null("event")).select("event.*")
    stored_sample = SAMPLED_EVENTS.replace(
        sampled_events, inputs.resolve_output_dir(spark, output_dir)
    )
    user_event_counts = events.groupBy("user_id").agg(F.count("*").alias("event_rows"))
    return (
        user_event_counts.withColumn("is_sampled", is_sampled_user())
        .join(
            stored_sample.groupBy("user_id").agg(F.count("*").alias("sampled_rows")),
            "user_id",
            "left",
        )
        .fillna({"sampled_rows": 0})
    )
