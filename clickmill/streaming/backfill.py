"""Backfill a streaming job's tables and state from a historical event log before it goes live."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.quality import validate_required_fields
from clickmill.sources import files
from clickmill.sources.tables import PARQUET_OPTIONS
from clickmill.streaming.screening import StreamJob, read_log_stream

MAX_DELIVERY_ROWS = 200_000_000


def delivery_number(raw_df: DataFrame, num_deliveries: int) -> Column:
    """Return each row's delivery index by splitting ``ingest_seq`` into up to ``num_deliveries`` quantile buckets."""
    quantiles = [index / num_deliveries for index in range(num_deliveries)]
    bounds = (
        raw_df.agg(
            F.percentile_approx("ingest_seq", quantiles, 100 * num_deliveries)
        ).first()[0]
        or []
    )
    # Unlike a higher-order function over an array of bounds, CASE WHEN stays in the scan's whole-stage codegen.
    cases = " ".join(
        f"WHEN ingest_seq > {bound} THEN {index}"
        for index, bound in reversed([*enumerate(bounds)])
    )
    return F.expr(f"CASE {cases} ELSE 0 END") if cases else F.lit(0)


def backfill(
    job: StreamJob, raw_df: DataFrame, output_dir: str, min_deliveries: int = 3
) -> None:
    """Replay a log in chunks into a new ``output_dir/inbox`` directory, resuming the job to process each delivery.

    Each delivery runs as one micro-batch because its files are unordered. Larger logs are split into more deliveries
    to bound the batch size.
    """
    validate_required_fields(raw_df.columns)
    num_deliveries = max(min_deliveries, ceil(raw_df.count() / MAX_DELIVERY_ROWS))
    spark = raw_df.sparkSession
    inbox_dir = f"{output_dir}/inbox"
    staging_dir = f"{output_dir}/waiting"
    files.make_folder(spark, inbox_dir)
    deliveries_df = raw_df.withColumn(
        "delivery", delivery_number(raw_df, num_deliveries)
    )
    deliveries_df.write.options(**PARQUET_OPTIONS).parquet(
        staging_dir, partitionBy="delivery"
    )

    writer = job.writer(
        read_log_stream(spark, inbox_dir, max_batch_bytes=None), output_dir
    )
    for partition in (f"delivery={index}" for index in range(num_deliveries)):
        if files.exists(spark, f"{staging_dir}/{partition}"):
            files.move(spark, f"{staging_dir}/{partition}", f"{inbox_dir}/{partition}")
            writer.start().awaitTermination()
