"""Plans that backfill a streaming job from the full event log in micro-batches and return its final table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.plans import inputs
from clickmill.sources import catalog
from clickmill.sources.tables import BATCH
from clickmill.streaming import ingest, live_tables, matching
from clickmill.streaming.backfill import backfill
from clickmill.streaming.screening import StreamJob


def _run_backfill(
    job: StreamJob, spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    output_dir = inputs.resolve_output_dir(spark, output_dir)
    backfill(job, inputs.read_raw_log(spark, data_dir), output_dir)
    return output_dir


def stream_ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the daily files as a stream and count records by target table, partition and source file."""
    output_dir = inputs.resolve_output_dir(spark, output_dir)
    ingest.start_ingestion(
        spark, inputs.prepare_log_files(spark, data_dir), output_dir
    ).awaitTermination()
    table_dfs = [
        log.read(spark).selectExpr(
            f"'{name}' AS table_name", "string(date) AS partition_date", "file_path"
        )
        for name, log in ingest.ingestion_logs(output_dir).items()
    ]
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy(*table_dfs[0].columns)
        .agg(F.count("*").alias("row_count"))
    )


def stream_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the log as a stream: append valid events to a table and quarantine malformed rows."""
    output_dir = _run_backfill(ingest.CLEAN_EVENTS, spark, data_dir, output_dir)
    return ingest.flat_event_log(output_dir).read(spark).drop(BATCH)


def stream_quality_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain valid and rejected row counts per source date and rule, to detect bad releases early."""
    output_dir = _run_backfill(
        live_tables.QUALITY_COUNTERS, spark, data_dir, output_dir
    )
    return live_tables.COUNTER_TABLE.read(spark, output_dir).withColumnRenamed(
        "date", "source_date"
    )


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly event volumes with two days of allowed lateness. Later events are counted separately."""
    return live_tables.HOURLY_TABLE.read(
        spark, _run_backfill(live_tables.HOURLY_VOLUME, spark, data_dir, output_dir)
    )


def stream_daily_user_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily user summary on each micro-batch."""
    return catalog.DAILY_USER_SUMMARY.read(
        spark, _run_backfill(live_tables.USER_SUMMARY, spark, data_dir, output_dir)
    )


def stream_session_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each session's start, end and duration bucket, updating them when a late event extends it."""
    output_dir = _run_backfill(live_tables.SESSIONS, spark, data_dir, output_dir)
    return live_tables.SESSION_TABLE.read(spark, output_dir).drop("date")


def stream_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily signup funnel, handling out-of-order events."""
    return catalog.FUNNEL_ANALYSIS.read(
        spark, _run_backfill(live_tables.FUNNEL, spark, data_dir, output_dir)
    )


def stream_click_purchase_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streamed purchases to the same user's clicks on that product in the preceding 30 minutes."""
    output_dir = _run_backfill(
        matching.CLICK_PURCHASE_PAIRS, spark, data_dir, output_dir
    )
    return matching.pair_log(output_dir).read(spark).drop("date", BATCH)


def stream_trending_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top five products by clicks for each six-hour sliding window."""
    output_dir = _run_backfill(live_tables.TRENDS, spark, data_dir, output_dir)
    return live_tables.TREND_TABLE.read(spark, output_dir).drop("date")
