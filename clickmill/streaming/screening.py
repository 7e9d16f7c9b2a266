"""Data quality validation and deduplication for event streams.

``dropDuplicates`` would keep an arbitrary row within a batch and shuffle every duplicate of a hot key. Instead, the
state store counts the occurrences of each event id, with map-side aggregation, and emits the few ids in a batch that
have been seen more than once. If some occurrences are outside the batch, an earlier batch holds the first one.
Otherwise the row with the lowest ``ingest_seq`` is first, so sequence numbers may restart in every batch. Duplicates
can arrive at any time, so there is no watermark; the cost of a batch still depends only on its own data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill import schema
from clickmill.functions.events import all_not_null
from clickmill.operators import cleaning, quality
from clickmill.operators.key_filter import KeyFilter
from clickmill.operators.skew import salted_lookup_join
from clickmill.session import configure
from clickmill.sources import files
from clickmill.sources.scratch import materialize, scratch_scope
from clickmill.sources.tables import StateLog, get_partition_dates

MAX_BATCH_BYTES = 8 * 2**30

_ID_STATE_COLUMNS = ("id_field", "id", "times_seen", "first_seen")

# Packs the batch timestamp (ms) and a row's source date (days) into one integer whose minimum no later batch can lower.
_DAY_RANGE = 2**21


def read_log_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream raw events from the Parquet files in ``input_dir`` and its subdirectories.

    A backlog is processed oldest file first, in batches of ``max_batch_bytes``. Within a batch, ``arrival`` defines
    the row order: ``ingest_seq``, with tie-breakers in case two files use the same sequence numbers.
    """
    reader = files.file_stream_reader(configure(spark)).schema(schema.LOG_DDL)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    arrival_expr = "struct(ingest_seq, xxhash64(_metadata.file_path) AS file, _metadata.row_index) AS arrival"
    return reader.parquet(input_dir, recursiveFileLookup=True).selectExpr(
        "*", arrival_expr
    )


class AffectedKeys(NamedTuple):
    """The distinct ``keys`` in a batch, their ``dates``, and their row ``history`` across all batches so far."""

    keys: DataFrame
    dates: list[str]
    history: DataFrame


@dataclass(frozen=True)
class Batch:
    """A micro-batch, holding its input rows and the state store entries for its tracked ids."""

    number: int
    output_dir: str
    content: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The streaming query's SparkSession."""
        return self.content.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The input rows, with their ``verdict`` before duplicate detection."""
        return self.content.where("id_field IS NULL").drop(*_ID_STATE_COLUMNS)

    def sightings(self, field: str) -> DataFrame:
        """Return the running ``times_seen`` and the immutable ``first_source_date`` for each value of a tracked field.

        Event ids are included only once they have been seen more than once.
        """
        first_source_date = (
            f"date_from_unix_date(int(first_seen % {_DAY_RANGE})) AS first_source_date"
        )
        return self.content.where(f"id_field = '{field}'").selectExpr(
            f"id AS {field}", "times_seen", first_source_date
        )

    def verdicts(self) -> DataFrame:
        """Mark duplicates and return all rows with their final ``verdict``. Rows with unique ids are unchanged."""
        duplicate_ids = self.sightings("event_id").select("event_id", "times_seen")
        key_filter = KeyFilter.of(duplicate_ids, ["event_id"])
        candidates = materialize(key_filter.passing(self.rows))
        first_arrival = F.expr(
            "CASE WHEN count(*) = max(times_seen) THEN min(arrival) END AS first_arrival"
        )
        duplicates = salted_lookup_join(
            candidates.where(all_not_null("event_ts")),
            duplicate_ids,
            ["event_id"],
            "inner",
            nulls_match=True,
        )
        marked_df = quality.mark_duplicates(
            candidates, duplicates.groupBy("event_id").agg(first_arrival), "arrival"
        )
        return key_filter.others(self.rows).unionByName(marked_df)

    def events(self) -> DataFrame:
        """Return the valid, deduplicated events."""
        return cleaning.with_date_and_hour(
            self.verdicts().where(quality.has_verdict(schema.KEPT))
        )

    def remember(self, name: str, df: DataFrame) -> StateLog:
        """Write ``df`` to the named state log for use by later batches, and return the log."""
        log = StateLog(f"{self.output_dir}/partials/{name}", df.schema)
        log.put(df, self.number, start_anew=self.number == 0)
        return log

    def touch(self, name: str, df: DataFrame, keys: Sequence[str]) -> AffectedKeys:
        """Write ``df`` to the named state log and look up the affected keys. ``keys`` must include ``date``."""
        log = self.remember(name, df)
        batch_keys = materialize(
            log.read_batch(self.spark, self.number).select(*keys).distinct()
        )
        dates = get_partition_dates(batch_keys)
        return AffectedKeys(
            batch_keys,
            dates,
            salted_lookup_join(log.read(self.spark, dates), batch_keys, keys, "semi"),
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that passes each validated micro-batch to ``handle``, which must be idempotent.

    ``columns`` lists the event columns that ``handle`` reads, since Spark cannot prune columns through the callback.
    """

    name: str
    columns: tuple[str, ...]
    handle: Callable[[Batch], None]
    tracked_ids: tuple[str, ...] = ("event_id",)

    def writer(
        self, raw_df: DataFrame, output_dir: str, trigger_interval: str | None = None
    ) -> DataStreamWriter:
        """Build the writer that starts or resumes the query. Without ``trigger_interval``, it stops once caught up."""
        validated_df = cleaning.validate_rows(raw_df, self.columns)
        seen_at = F.expr(
            f"unix_millis(current_timestamp()) * {_DAY_RANGE} + pmod(unix_date(source_date), {_DAY_RANGE})"
        )
        id_state_df = (
            validated_df.where(all_not_null("event_ts"))
            .withColumn("seen", seen_at)
            .unpivot("seen", list(self.tracked_ids), "id_field", "id")
            .groupBy("id_field", "id")
            .agg(F.count("*").alias("times_seen"), F.min("seen").alias("first_seen"))
            .where("times_seen > 1 OR id_field != 'event_id'")
        )
        required_cols = dict.fromkeys(
            ["arrival", "ingest_seq", "event_id", "event_ts", "verdict", *self.columns]
        )
        events = quality.clear_raw_text(validated_df).select(*required_cols)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.handle(Batch(batch_id, output_dir, batch_df))

        combined_df = events.unionByName(id_state_df, allowMissingColumns=True)
        return batch_writer(
            combined_df,
            process_batch,
            f"{output_dir}/checkpoints/{self.name}",
            trigger_interval,
        )


def batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that caches each batch during ``process_batch`` and cleans up scratch tables."""

    def process_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_cached)
    )
