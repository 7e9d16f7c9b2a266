"""Erase users from the published tables and recompute every metric they contributed to.

Only published rows are read, so a duplicate that was dropped in favour of an erased user's event is not restored.
The raw log is not modified: erase the users there as well, or the next full refresh will republish them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, session_minutes
from clickmill.jobs import refresh
from clickmill.jobs.journal import Journal
from clickmill.jobs.parallel import run_together
from clickmill.operators import cleaning
from clickmill.operators.skew import salted_lookup_join
from clickmill.session import configure
from clickmill.sources import catalog
from clickmill.sources.scratch import materialize, scratch_scope
from clickmill.sources.tables import Table, get_partition_dates, date_filter

_DURATION_COLUMN = "session_duration_minutes"


class ErasureRejectedError(ValueError):
    """Raised when the output directory contains user data that an erasure would not remove."""


def _exclude_users(df: DataFrame, users_df: DataFrame) -> DataFrame:
    return salted_lookup_join(df, users_df, ["user_id"], "anti").select(*df.columns)


def _overwrite_date_partitions(
    table: Table, df: DataFrame, dates: Sequence[str], root: str
) -> None:
    """Overwrite the given date partitions with ``df``, which must already be materialized.

    A partition overwrite can't empty a partition. In that case the whole table is rewritten, preserving other dates.
    """
    df = df.select(*table.columns)
    if set(dates) <= set(get_partition_dates(df)):
        table.replace_dates(df, root)
    else:
        unchanged_df = materialize(
            table.read(df.sparkSession, root).where(~date_filter(dates))
        )
        table.replace(unchanged_df.union(df), root)


def _erase_from_quarantine(users_df: DataFrame, root: str) -> None:
    spark = users_df.sparkSession
    table = catalog.BAD_RECORDS
    if not salted_lookup_join(
        table.read(spark, root).select("user_id"), users_df, ["user_id"], "semi"
    ).isEmpty():
        # Read the Parquet files directly, since the quarantine may have columns beyond its declared schema.
        table.replace(
            materialize(_exclude_users(spark.read.parquet(table.path(root)), users_df)),
            root,
        )


def _find_shortened_sessions(
    events_df: DataFrame, user_activity_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Return the sessions in ``user_activity_df`` that the erasure shortens, with ``new_minutes`` and ``dates``."""
    session_ids_df = (
        user_activity_df.where(all_not_null("session_id"))
        .select("session_id")
        .distinct()
    )
    event_times_df = events_df.select(
        "session_id", "user_id", "event_ts", "date", _DURATION_COLUMN
    )
    return materialize(
        _exclude_users(
            materialize(
                salted_lookup_join(
                    event_times_df, session_ids_df, ["session_id"], "semi"
                )
            ),
            users_df,
        )
        .groupBy("session_id")
        .agg(
            session_minutes(F.min("event_ts"), F.max("event_ts")).alias("new_minutes"),
            F.max(_DURATION_COLUMN).alias("old_minutes"),
            F.collect_set("date").alias("dates"),
        )
        .where("new_minutes != old_minutes")
    )


def erase_users(users_df: DataFrame, root: str) -> dict[str, int]:
    """Delete every ``user_id`` in ``users_df`` from the six tables under ``root``.

    Return the number of remaining events with an updated session duration for each changed date of the cleaned table.
    IDs are matched exactly; null, duplicate and unknown IDs are ignored, and erasing the same users again is a
    no-op. Only changed partitions are rewritten, unless one becomes empty. The cleaned table is written last,
    so a run that fails between tables can be retried. Concurrent writes to the directory are not allowed.
    """
    spark = configure(users_df.sparkSession)
    table = catalog.CLEANED_EVENTS
    if Journal(spark, root).exists():
        raise ErasureRejectedError(
            f"{root} has a journal of deliveries; refresh it from a log without these users instead"
        )
    with scratch_scope(spark):
        users_df = materialize(
            users_df.select(F.col("user_id").cast("string")).dropna().distinct()
        )
        _erase_from_quarantine(users_df, root)
        events_df = table.read(spark, root)
        user_events_df = salted_lookup_join(
            events_df.select("user_id", "session_id", "date"),
            users_df,
            ["user_id"],
            "semi",
        )
        user_activity_df = materialize(
            user_events_df.select("session_id", "date").distinct()
        )
        if not (active_dates := get_partition_dates(user_activity_df)):
            return {}

        sessions_df = _find_shortened_sessions(events_df, user_activity_df, users_df)
        dates = get_partition_dates(
            user_activity_df.select("date").union(
                sessions_df.select(F.explode("dates"))
            )
        )
        joined_df = salted_lookup_join(
            _exclude_users(table.read(spark, root, dates), users_df),
            sessions_df.drop("dates"),
            ["session_id"],
        )
        column_updates = {
            _DURATION_COLUMN: F.coalesce("new_minutes", _DURATION_COLUMN),
            "restated": F.col("new_minutes") != F.col(_DURATION_COLUMN),
        }
        remaining_df = materialize(
            cleaning.with_session_bucket(joined_df.withColumns(column_updates))
        )

        def rebuild_aggregate(agg_table: Table) -> None:
            agg_df = refresh.TABLE_BUILDERS[agg_table](
                remaining_df.where(date_filter(active_dates))
            )
            _overwrite_date_partitions(
                agg_table, materialize(agg_df), active_dates, root
            )

        run_together(
            spark,
            [
                partial(rebuild_aggregate, agg_table)
                for agg_table in refresh.TABLE_BUILDERS
                if agg_table != table
            ],
        )
        _overwrite_date_partitions(table, remaining_df, dates, root)
        update_counts_df = (
            remaining_df.where("restated").groupBy(F.col("date").cast("string")).count()
        )
        return dict.fromkeys(dates, 0) | dict(update_counts_df.collect())
