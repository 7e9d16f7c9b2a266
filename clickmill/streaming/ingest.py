"""Append-only streaming jobs for ingesting JSON Lines files and cleaning a raw event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill import schema
from clickmill.functions.events import all_not_null
from clickmill.functions.times import utc_date
from clickmill.jobs.parallel import run_together
from clickmill.operators import cleaning, quality
from clickmill.sources import catalog, jsonl
from clickmill.sources.tables import BatchLog
from clickmill.streaming.screening import Batch, StreamJob, batch_writer


def ingestion_logs(output_dir: str) -> dict[str, BatchLog]:
    """Return the two tables that ``start_ingestion`` appends to, keyed by name."""
    ddl_by_table = {
        "landed_events": f"{schema.EVENT_DDL}, event_ts timestamp, date date",
        catalog.BAD_RECORDS.name: catalog.BAD_RECORDS.ddl,
    }
    return {
        name: BatchLog(
            f"{output_dir}/{name}", StructType.fromDDL(f"file_path string, {ddl}")
        )
        for name, ddl in ddl_by_table.items()
    }


def start_ingestion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 16,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each incoming record exactly once, to its event date partition or to quarantine."""
    event_log, quarantine_log = ingestion_logs(output_dir).values()

    def route_records(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where(all_not_null("event_ts")).withColumn(
            "date", utc_date("event_ts")
        )
        writes = [
            partial(event_log.put, valid_df, batch_id),
            partial(
                quarantine_log.put, quality.get_quarantine_records(batch_df), batch_id
            ),
        ]
        run_together(batch_df.sparkSession, writes)

    parsed_df = jsonl.parse_events(
        jsonl.stream_lines(spark, input_dir, files_per_batch)
    ).drop("line_text")
    return batch_writer(
        quality.with_event_time(parsed_df),
        route_records,
        f"{output_dir}/checkpoints/landing",
        trigger_interval,
    ).start()


def flat_event_log(output_dir: str) -> BatchLog:
    """Return the table of cleaned events that ``CLEAN_EVENTS`` appends to."""
    return BatchLog(
        f"{output_dir}/flat_events", StructType.fromDDL(catalog.FLAT_EVENT_DDL)
    )


def _append_clean_events(batch: Batch) -> None:
    writes = [
        partial(
            flat_event_log(batch.output_dir).put,
            cleaning.fill_defaults(batch.events()),
            batch.number,
        ),
        partial(
            catalog.get_quarantine_log(batch.output_dir).put,
            quality.get_quarantine_records(batch.rows),
            batch.number,
        ),
    ]
    run_together(batch.spark, writes)


CLEAN_EVENTS = StreamJob(
    "clean_events",
    ("source_date", *schema.EVENT_FIELDS, *schema.PAYLOAD_COLUMNS),
    _append_clean_events,
)
