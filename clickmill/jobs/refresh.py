"""Full-refresh batch job that builds six tables and a manifest from the raw event log.

Deduplication and sessionization span all dates, so each run reads the full log and overwrites every table. The log
is read and parsed once, then materialized for all outputs to share. Manifest counts are computed from persisted
rows rather than from task metrics, which double-count when a task is retried.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickmill.jobs import manifest
from clickmill.jobs.journal import Journal
from clickmill.jobs.parallel import run_together
from clickmill.operators import cleaning, funnels, metrics, quality
from clickmill.schema import EVENT_FIELDS
from clickmill.session import configure
from clickmill.sources import catalog, files, jsonl
from clickmill.sources.scratch import materialize, scratch_scope
from clickmill.sources.tables import BATCH, Table

# Maps each table, except the quarantine table, to the transform that builds it from valid events.
TABLE_BUILDERS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    catalog.CLEANED_EVENTS: cleaning.enrich_events,
    catalog.DAILY_USER_SUMMARY: metrics.daily_user_summary,
    catalog.HOURLY_EVENT_VOLUME: metrics.hourly_event_volume,
    catalog.COUNTRY_DEVICE_BREAKDOWN: metrics.country_device_breakdown,
    catalog.FUNNEL_ANALYSIS: funnels.funnel_analysis,
}

_RUN_MARKER = "_run_id"


class RunStoppedError(RuntimeError):
    """Raised when a stop is requested before all tables have been written."""


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def publish_table(table: Table, events: DataFrame, output_dir: str) -> DataFrame:
    """Build a table from valid events, overwrite its existing data, and read the result back."""
    # Assigning sequence numbers already range-partitions events by date and user, matching their file layout.
    layout = replace(table.layout, arranged=table == catalog.CLEANED_EVENTS)
    return replace(table, layout=layout).replace(
        TABLE_BUILDERS[table](events), output_dir
    )


def _publish_aggregate(
    table: Table, cleaned_df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish an aggregate of the cleaned events, whose clustering by user and date allows map-side aggregation."""
    if table == catalog.FUNNEL_ANALYSIS:
        # The funnel only uses IDs to order events per user and date. Sequence numbers sort the same and are smaller.
        cleaned_df = cleaned_df.withColumn("event_id", F.col("event_sequence_number"))
    return publish_table(table, cleaned_df, output_dir)


def publish(
    events: DataFrame, tables: Sequence[Table], output_dir: str
) -> list[DataFrame]:
    """Publish multiple tables. If the cleaned events table is included, build the others from it."""
    spark = events.sparkSession
    if catalog.CLEANED_EVENTS not in tables:
        return run_together(
            spark,
            [partial(publish_table, table, events, output_dir) for table in tables],
        )
    cleaned_df = publish_table(catalog.CLEANED_EVENTS, events, output_dir)
    aggregates = [table for table in tables if table != catalog.CLEANED_EVENTS]
    published_dfs = run_together(
        spark,
        [
            partial(_publish_aggregate, table, cleaned_df, output_dir)
            for table in aggregates
        ],
    )
    published_dfs.insert(tables.index(catalog.CLEANED_EVENTS), cleaned_df)
    return published_dfs


def _validate_and_deduplicate(
    raw_df: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Materialize the first occurrence of each event and the malformed rows, with their validation results."""
    return quality.deduplicate_stored_with_counts(
        materialize(quality.clear_raw_text(cleaning.validate_rows(raw_df))),
        arrival_cols,
    )


@dataclass(frozen=True)
class RefreshJob:
    """A single full-refresh run that writes to ``output_dir``.

    To resume an interrupted run, rerun it with the same ``run_id``. This assumes unchanged input and skips
    completed tables; a new ID overwrites them all. ``should_stop`` is called with each table's name before
    it is written, and ``tables_at_once`` limits the number of concurrent writes.

    If ``keep_journal`` is set or the directory already has a journal, the run becomes delivery 0 of a new journal.
    """

    output_dir: str
    manifest_path: str | None = None
    run_id: str = field(default_factory=new_run_id)
    tables_at_once: int | None = None
    should_stop: Callable[[str], bool] | None = None
    keep_journal: bool = False

    def from_files(
        self,
        spark: SparkSession,
        input_dir: str,
        pattern: str = jsonl.INPUT_PATTERN,
        extra_fields: Sequence[str] = (),
    ) -> dict:
        """Run the job on JSON Lines files and return the manifest.

        Fails before writing if no files match, a line cannot be parsed, or a required field is missing from every
        record. The quarantine table stores all additional fields as JSON, and ``extra_fields`` also as columns.
        """
        start_time = time.time()
        lines_df = jsonl.read_lines(spark, input_dir, pattern)
        with scratch_scope(spark):
            validated_df = _validate_and_deduplicate(
                jsonl.parse_events(lines_df), jsonl.FILE_ORDER
            )
            rule_counts = quality.aggregate_rule_counts(
                validated_df,
                F.least(*map(F.count, EVENT_FIELDS)).alias("fewest_values"),
            ).first()
            # A field with no values may be missing or just always null. Scan the JSON keys only in that case.
            if not rule_counts.fewest_values:
                quality.validate_required_fields(jsonl.get_present_fields(lines_df))
            malformed_df = quality.get_quarantine_records(
                validated_df.select(*EVENT_FIELDS, "line_text", "event_ts")
            )
            quarantine_df = jsonl.with_extra_fields(malformed_df, extra_fields)
            return self._publish(
                validated_df,
                quarantine_df,
                rule_counts,
                len(lines_df.inputFiles()),
                start_time,
            )

    def from_log(
        self,
        raw_df: DataFrame,
        arrival_cols: Sequence[str] = quality.ARRIVAL_ORDER_COLUMNS,
    ) -> dict:
        """Run the job on a DataFrame of raw events, ordered by ``arrival_cols``, and return the manifest."""
        start_time = time.time()
        with scratch_scope(configure(raw_df.sparkSession)):
            validated_df = _validate_and_deduplicate(raw_df, arrival_cols)
            quarantine_df = quality.get_quarantine_records(
                validated_df.select(*raw_df.columns, "event_ts")
            )
            rule_counts = quality.aggregate_rule_counts(validated_df).first()
            return self._publish(
                validated_df,
                quarantine_df,
                rule_counts,
                len(raw_df.inputFiles()),
                start_time,
            )

    def _publish(
        self,
        validated_df: DataFrame,
        quarantine_df: DataFrame,
        rule_counts: Row,
        file_count: int,
        start_time: float,
    ) -> dict:
        spark = validated_df.sparkSession
        path = self.manifest_path or manifest.default_path(self.output_dir)

        def write_manifest(status: str, counts: dict | None = None) -> dict:
            run_manifest = {
                "run_timestamp": datetime.fromtimestamp(start_time, UTC).isoformat(),
                "status": status,
                "input_file_count": file_count,
                "wall_clock_duration_seconds": round(time.time() - start_time, 3),
                **(counts or {}),
            }
            manifest.write(spark, path, run_manifest)
            return run_manifest

        # Overwrite any previous manifest so it does not report success while tables are being replaced.
        if files.exists(spark, path):
            write_manifest("running")
        try:
            rows_written = self._write_tables(validated_df, quarantine_df)
        except Exception:
            write_manifest("failed")
            raise
        rows_dropped = {
            name: rule_counts[name] for name in ("input_rows", *manifest.RULE_COUNTS)
        }
        counts = {
            manifest.ROWS_DROPPED_KEY: {**rows_dropped, "missing_required_columns": []},
            manifest.ROWS_WRITTEN_KEY: rows_written,
        }
        return write_manifest(
            "success", {"rows_ingested": rule_counts.input_rows, **counts}
        )

    def _write_tables(
        self, validated_df: DataFrame, quarantine_df: DataFrame
    ) -> dict[str, int]:
        spark = validated_df.sparkSession
        output_dir = self.output_dir
        journal = Journal(spark, output_dir)
        journal_enabled = self.keep_journal or journal.exists()
        if journal_enabled:
            journal.enter(validated_df.where("event_ts IS NOT NULL"), 0)

        def write_quarantine() -> DataFrame:
            table = catalog.BAD_RECORDS
            if not journal_enabled:
                return table.replace(quarantine_df, output_dir)
            table.layout.write(
                quarantine_df.withColumn(BATCH, F.lit(0)),
                table.path(output_dir),
                ["date", BATCH],
                "static",
            )
            return table.read(spark, output_dir)

        def write_concurrently(
            writers: dict[Table, Callable[[], DataFrame]],
        ) -> dict[str, int]:
            tasks = [
                partial(self._write_table, spark, table, writer)
                for table, writer in writers.items()
            ]
            counts = run_together(spark, tasks, self.tables_at_once)
            return {
                table.name: count for table, count in zip(writers, counts, strict=True)
            }

        write_events = partial(
            publish_table,
            catalog.CLEANED_EVENTS,
            cleaning.filter_valid_rows(validated_df),
            output_dir,
        )
        rows_written = write_concurrently(
            {
                catalog.CLEANED_EVENTS: write_events,
                catalog.BAD_RECORDS: write_quarantine,
            }
        )
        cleaned_df = catalog.CLEANED_EVENTS.read(spark, output_dir)
        aggregates = [
            table for table in catalog.OUTPUT_TABLES if table.name not in rows_written
        ]
        rows_written |= write_concurrently(
            {
                table: partial(_publish_aggregate, table, cleaned_df, output_dir)
                for table in aggregates
            }
        )
        if journal_enabled:
            journal.record(0, is_applied=True)
        return rows_written

    def _write_table(
        self, spark: SparkSession, table: Table, writer: Callable[[], DataFrame]
    ) -> int:
        # The marker is stored in the table directory, so any later overwrite also deletes it.
        marker_path = f"{table.path(self.output_dir)}/{_RUN_MARKER}"
        if files.read_text(spark, marker_path) == self.run_id:
            return table.read(spark, self.output_dir).count()
        if self.should_stop and self.should_stop(table.name):
            raise RunStoppedError(f"stopped before writing {table.name}")
        written_df = writer()
        files.write_text(spark, marker_path, self.run_id)
        return written_df.count()


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    manifest_path: str | None = None,
    pattern: str = jsonl.INPUT_PATTERN,
    extra_fields: Sequence[str] = (),
) -> dict:
    """Build the six output tables from a directory of ``date=*/events.jsonl`` files and return the manifest."""
    return RefreshJob(output_dir, manifest_path).from_files(
        spark, input_dir, pattern, extra_fields
    )
