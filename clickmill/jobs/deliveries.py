"""Incrementally apply log deliveries to published tables, producing the same result as a full refresh.

Updates are idempotent: each recomputes the affected rows from the journal and overwrites only their date
partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import all_not_null, session_minutes
from clickmill.jobs import refresh
from clickmill.jobs.journal import TABLE_INPUTS, Journal
from clickmill.jobs.parallel import run_together
from clickmill.operators import cleaning, metrics, quality
from clickmill.operators.funnels import USER_DAY
from clickmill.operators.key_filter import KeyFilter
from clickmill.operators.skew import salted_lookup_join
from clickmill.session import configure
from clickmill.sources import catalog
from clickmill.sources.scratch import materialize, scratch_scope
from clickmill.sources.tables import BATCH, Table, get_partition_dates, date_filter


@dataclass(frozen=True)
class Warehouse:
    """Maintains the quarantine and ``tables`` under ``root`` from deliveries numbered in arrival order."""

    spark: SparkSession
    root: str
    tables: Sequence[Table] = tuple(TABLE_INPUTS)

    def __post_init__(self) -> None:
        configure(self.spark)

    @cached_property
    def journal(self) -> Journal:
        """The journal used to update these tables incrementally."""
        return Journal(self.spark, self.root, self.tables)

    def events(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Return the valid events from all ingested deliveries, optionally filtered to ``dates``."""
        return (
            self.journal.log.read(self.spark, dates)
            .where(quality.has_verdict(schema.KEPT))
            .drop("verdict")
        )

    def load(self, raw_df: DataFrame) -> None:
        """Run a full load: reset the journal, ingest the log as delivery 0 and publish the tables."""
        self._enter(raw_df, 0)
        refresh.publish(self.events().drop(BATCH), self.tables, self.root)
        self.journal.record(0, is_applied=True)

    def admit(self, delivery_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest the next delivery, or retry the latest, into the journal and quarantine; return its valid events.

        Event fields missing from this delivery are filled with null, since they are part of the full log's schema.
        """
        self.journal.begin(batch_id)
        self._enter(cleaning.with_missing_fields(delivery_df), batch_id)
        batch_df = self.journal.log.read_batch(self.spark, batch_id)
        return batch_df.where(quality.has_verdict(schema.KEPT)).drop("verdict", BATCH)

    def _enter(self, raw_df: DataFrame, batch_id: int) -> None:
        log = self.journal.log
        quarantine = catalog.get_quarantine_log(self.root)
        validated_df = quality.clear_raw_text(
            cleaning.validate_rows(raw_df, log.schema.names)
        )
        required_columns = {*log.schema.names, *quarantine.schema.names}
        with scratch_scope(self.spark):
            staged_df = materialize(
                validated_df.select(
                    *(name for name in validated_df.columns if name in required_columns)
                )
            )
            deduped_df = quality.deduplicate_stored_events(staged_df)
            if batch_id:
                deduped_df = quality.filter_new_events(
                    deduped_df,
                    log.read(self.spark).where(F.col(BATCH) < batch_id),
                    among=staged_df,
                )
            write_quarantine = partial(
                quarantine.put,
                quality.get_quarantine_records(staged_df),
                batch_id,
                start_anew=batch_id == 0,
            )
            run_together(
                self.spark,
                [partial(self.journal.enter, deduped_df, batch_id), write_quarantine],
            )

    def merge_cleaned(self, new_events_df: DataFrame) -> DataFrame:
        """Merge ingested events into the cleaned table and return the inserted and updated rows.

        A new event changes the sequence numbers of its user-day and can extend its session, which may span several
        dates. Only the affected user-days are shuffled; other rows in a changed partition are copied without a shuffle.
        """
        table = catalog.CLEANED_EVENTS
        duration_col = "session_duration_minutes"
        sessions_df = materialize(self.touched_sessions(new_events_df))
        durations_df = sessions_df.select("session_id", "new_minutes")
        stale_dates_df = sessions_df.where("new_minutes != old_minutes").select(
            F.explode("dates")
        )
        dates = get_partition_dates(new_events_df.select("date").union(stale_dates_df))

        existing_df = table.read(self.spark, self.root, dates)
        session_events_df = KeyFilter.of(sessions_df, ["session_id"]).passing(
            existing_df
        )
        user_day_filter = KeyFilter.of(
            new_events_df.select(*USER_DAY).union(session_events_df.select(*USER_DAY)),
            USER_DAY,
        )

        context = F.struct(*schema.CONTEXT_COLUMNS)
        affected_df = user_day_filter.passing(existing_df).withColumn("before", context)
        inserts_df = quality.filter_new_events(
            new_events_df, existing_df, among=new_events_df
        )
        events_df = materialize(
            affected_df.unionByName(inserts_df, allowMissingColumns=True)
        )
        enriched_df = cleaning.with_session_and_sequence(
            events_df, durations_df
        ).withColumn(duration_col, F.coalesce("new_minutes", duration_col))
        change_type = F.when(F.isnull("before"), "insert").when(
            F.col("before") != context, "update"
        )
        merged_df = materialize(
            cleaning.with_session_bucket(enriched_df).select(
                *table.schema.names, change_type.alias("change_type")
            )
        )

        changes_df = merged_df.where(all_not_null("change_type"))
        output_df = (
            merged_df.drop("change_type")
            .unionByName(user_day_filter.others(existing_df))
            .where(date_filter(get_partition_dates(changes_df)))
        )
        replace(table, layout=replace(table.layout, arranged=True)).replace_dates(
            output_df, self.root
        )
        return changes_df

    def touched_sessions(self, new_events_df: DataFrame) -> DataFrame:
        """Return ``dates``, ``old_minutes`` and ``new_minutes`` for each session that has a new event.

        The journal is filtered to those sessions before aggregating.
        """
        session_ids_df = materialize(
            new_events_df.where(all_not_null("session_id"))
            .select("session_id")
            .distinct()
        )
        history_df = self.events().select("session_id", "event_ts", "date", BATCH)
        session_events_df = salted_lookup_join(
            history_df, session_ids_df, ["session_id"], "semi"
        )
        prior_batch_ts = F.when(F.col(BATCH) < self.journal.latest(), F.col("event_ts"))
        return session_events_df.groupBy("session_id").agg(
            F.collect_set("date").alias("dates"),
            session_minutes(F.min(prior_batch_ts), F.max(prior_batch_ts)).alias(
                "old_minutes"
            ),
            session_minutes(F.min("event_ts"), F.max("event_ts")).alias("new_minutes"),
        )

    def upsert_user_summary(self, new_events_df: DataFrame) -> DataFrame:
        """Recompute and upsert the user-days that have new events; return them labeled as insert or update."""
        table = catalog.DAILY_USER_SUMMARY
        user_days_df = (
            new_events_df.where(all_not_null("user_id")).select(*USER_DAY).distinct()
        )
        dates = get_partition_dates(user_days_df)
        existing_df = table.read(self.spark, self.root, dates)
        events_df = self.events(dates).select(*TABLE_INPUTS[table])
        upserts_df = (
            metrics.daily_user_summary(
                salted_lookup_join(events_df, user_days_df, USER_DAY, "left_semi")
            )
            .join(
                existing_df.select(*USER_DAY, F.lit("update").alias("change_type")),
                USER_DAY,
                "left",
            )
            .fillna({"change_type": "insert"})
        )
        unchanged_df = existing_df.join(user_days_df, USER_DAY, "left_anti")
        return self._store_changes(
            table,
            materialize(upserts_df.unionByName(unchanged_df, allowMissingColumns=True)),
        )

    def _store_changes(self, table: Table, merged_df: DataFrame) -> DataFrame:
        changes_df = merged_df.where(all_not_null("change_type"))
        table.replace_dates(
            merged_df.where(date_filter(get_partition_dates(changes_df))), self.root
        )
        return changes_df

    def restate(self, table: Table, new_events_df: DataFrame) -> DataFrame:
        """Rebuild the date partitions of an aggregate table that have new events, then read them back."""
        dates = get_partition_dates(new_events_df)
        table.replace_dates(
            refresh.TABLE_BUILDERS[table](self.events(dates)), self.root
        )
        return table.read(self.spark, self.root, dates)

    def apply(self, delivery_df: DataFrame, batch_id: int) -> None:
        """Apply the next delivery to all tables. After a failure, retry with the same delivery."""
        new_events_df = self.admit(delivery_df, batch_id)
        upsert_handlers = {
            catalog.CLEANED_EVENTS: self.merge_cleaned,
            catalog.DAILY_USER_SUMMARY: self.upsert_user_summary,
        }
        updates = [
            upsert_handlers.get(table, partial(self.restate, table))
            for table in self.tables
        ]
        with scratch_scope(self.spark):
            run_together(
                self.spark, [partial(update, new_events_df) for update in updates]
            )
        self.journal.record(batch_id, is_applied=True)
