"""Tests that streams recover from mid-batch failures without losing or duplicating rows."""

from dataclasses import replace
from datetime import date
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from clickmill.operators.cleaning import with_missing_fields
from clickmill.plans import batch_sql, inputs, streams_sql
from clickmill.plans.inputs_sql import (
    COMBINED_DELIVERIES,
    CLEANING_CTES,
    build_cleaning_ctes,
)
from clickmill.sources import catalog
from clickmill.sources.tables import BATCH, Table, StateLog
from clickmill.streaming import ingest, live_tables, matching
from clickmill.streaming.backfill import backfill, delivery_number
from clickmill.streaming.screening import Batch, read_log_stream
from tests.support import (
    MALFORMED_LINES,
    assert_matches_sql,
    list_data_files,
    make_event,
    log,
    override_spark_conf,
    sql,
    collect_tuples,
    write_lines,
)


def run_with_batch_retry(job, raw_df, output_dir):
    """Run two micro-batches, failing the second once between its writes and its commit to force a replay."""
    processed_batch_ids = []

    def process_batch(batch):
        job.handle(batch)
        processed_batch_ids.append(batch.number)
        if processed_batch_ids == [0, 1]:
            raise RuntimeError("the machine went away")

    is_first_batch = delivery_number(raw_df, 2) == 0
    first_df = raw_df.where(is_first_batch)
    second_df = raw_df.where(~is_first_batch)
    input_dir = f"{output_dir}/inbox"
    first_df.write.parquet(input_dir)
    writer = replace(job, handle=process_batch).writer(
        read_log_stream(raw_df.sparkSession, input_dir), str(output_dir)
    )
    writer.start().awaitTermination()
    second_df.write.mode("append").parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="went away"):
        writer.start().awaitTermination()
    writer.start().awaitTermination()
    assert processed_batch_ids == [0, 1, 1]
    return str(output_dir)


@pytest.fixture
def raw(cluster_like, odd_dir):
    return inputs.read_raw_log(cluster_like, odd_dir)


def test_events_and_quarantine_records_are_appended_exactly_once(
    spark, raw, odd_dir, tmp_path
):
    root = run_with_batch_retry(ingest.CLEAN_EVENTS, raw, tmp_path)
    assert_matches_sql(
        ingest.flat_event_log(root).read(spark).drop(BATCH),
        odd_dir,
        streams_sql.STREAM_CLEAN_EVENTS,
    )
    assert_matches_sql(
        catalog.get_quarantine_log(root).read(spark).drop(BATCH),
        odd_dir,
        batch_sql.BAD_RECORDS,
    )


def test_hourly_volume_and_late_events_match_reference_sql(
    spark, raw, odd_dir, tmp_path
):
    root = run_with_batch_retry(live_tables.HOURLY_VOLUME, raw, tmp_path)
    assert_matches_sql(
        live_tables.HOURLY_TABLE.read(spark, root),
        odd_dir,
        streams_sql.STREAM_HOURLY_VOLUME,
    )
    late_df = live_tables.late_event_log(root).read(spark).select("ingest_seq")
    assert not late_df.isEmpty()
    assert_matches_sql(
        late_df,
        odd_dir,
        f"WITH {CLEANING_CTES} SELECT ingest_seq FROM kept WHERE source_date > date + 2",
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            live_tables.USER_SUMMARY,
            catalog.DAILY_USER_SUMMARY,
            streams_sql.STREAM_DAILY_USER_UPSERT,
        ),
        (live_tables.FUNNEL, catalog.FUNNEL_ANALYSIS, streams_sql.STREAM_FUNNEL),
        (
            live_tables.QUALITY_COUNTERS,
            live_tables.COUNTER_TABLE,
            streams_sql.STREAM_QUALITY_COUNTERS,
        ),
        (
            live_tables.SESSIONS,
            live_tables.SESSION_TABLE,
            streams_sql.STREAM_SESSION_DURATIONS,
        ),
        (
            live_tables.TRENDS,
            live_tables.TREND_TABLE,
            streams_sql.STREAM_TRENDING_PRODUCTS,
        ),
    ],
    ids=["user_summary", "funnel", "quality_counters", "sessions", "trends"],
)
def test_batch_replay_is_idempotent(
    spark, raw, odd_dir, tmp_path, job, table, statement
):
    stored_df = table.read(spark, run_with_batch_retry(job, raw, tmp_path)).selectExpr(
        "*", "date AS source_date"
    )
    assert_matches_sql(
        stored_df.select(*sql(odd_dir, statement).columns), odd_dir, statement
    )


def run_on_backlog(job, root, *delivery_dfs, max_batch_bytes=None):
    """Write all deliveries to the input directory, then run the job on the backlog."""
    for delivery_df in delivery_dfs:
        delivery_df.coalesce(1).write.mode("append").parquet(f"{root}/inbox")
    stream_df = read_log_stream(
        delivery_dfs[0].sparkSession, f"{root}/inbox", max_batch_bytes
    )
    job.writer(stream_df, str(root)).start().awaitTermination()


def test_backlog_is_split_and_deduplicated_by_earliest_batch_despite_sequence_reset(
    spark, raw, odd_dir, tmp_path
):
    delivery_df = with_missing_fields(
        inputs.read_next_delivery(raw.sparkSession, odd_dir)
    )
    run_on_backlog(ingest.CLEAN_EVENTS, tmp_path, raw, delivery_df, max_batch_bytes=1)
    combined_ctes = build_cleaning_ctes(COMBINED_DELIVERIES, "batch_no, ingest_seq")
    statement = (
        f"WITH {combined_ctes} SELECT event_id, batch_no - 1::BIGINT AS batch FROM kept"
    )
    assert_matches_sql(
        ingest.flat_event_log(str(tmp_path)).read(spark).select("event_id", BATCH),
        odd_dir,
        statement,
    )


def test_duplicate_file_is_counted_once_and_session_keeps_its_partition(
    cluster_like, tmp_path
):
    first_df = log(
        cluster_like, [make_event("a", source_date=date(2026, 3, 2))], first_seq=50
    )
    run_on_backlog(live_tables.SESSIONS, tmp_path, first_df, first_df)
    run_on_backlog(
        live_tables.SESSIONS,
        tmp_path,
        log(cluster_like, [make_event("b", source_date=date(2026, 3, 1))]),
    )
    sessions_df = live_tables.SESSION_TABLE.read(cluster_like, str(tmp_path))
    assert collect_tuples(sessions_df, "event_rows", "date") == [(2, date(2026, 3, 2))]


@pytest.mark.parametrize(
    "job", [live_tables.USER_SUMMARY, live_tables.FUNNEL], ids=lambda job: job.name
)
def test_late_event_recomputes_only_affected_user(
    cluster_like, tmp_path, monkeypatch, job
):
    recomputed_counts = []
    original_touch = Batch.touch

    def touch_spy(*args):
        affected = original_touch(*args)
        recomputed_counts.append(affected.history.count())
        return affected

    run_on_backlog(
        job,
        tmp_path,
        log(cluster_like, [make_event(str(i), f"u{i}") for i in range(100)]),
    )
    monkeypatch.setattr(Batch, "touch", touch_spy)
    run_on_backlog(
        job,
        tmp_path,
        log(cluster_like, [make_event("late", "u7", "signup", "2026-03-01T09:00:00Z")]),
    )
    assert max(recomputed_counts) == 2


def test_state_log_compacts_completed_spans(spark, tmp_path):
    df = spark.range(0, 6, numPartitions=3).selectExpr(
        "id", "DATE '2026-03-01' AS date"
    )
    state_log = StateLog(str(tmp_path), df.schema, batches_per_span=2)
    for batch_id in (0, 1, 1, 2, 2):
        state_log.put(df, batch_id)
    assert sorted(
        collect_tuples(state_log.read(spark, ["2026-03-01"]), BATCH, "id")
    ) == list(product(range(3), range(6)))
    assert sum("span=0" in file_path for file_path in list_data_files(tmp_path)) == 1


def test_write_clusters_rows_by_date_with_aqe_disabled(spark, tmp_path):
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "id", "DATE '2026-03-01' + int(id % 20) AS date"
    )
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        Table("numbers", "id bigint, date date").replace(df, str(tmp_path))
    assert len(list_data_files(tmp_path)) < 20 + 8


def test_click_purchase_join_matches_across_batches(spark, raw, odd_dir, tmp_path):
    root = run_with_batch_retry(matching.CLICK_PURCHASE_PAIRS, raw, tmp_path)
    pairs_df = matching.pair_log(root).read(spark).drop("date", BATCH)
    assert not pairs_df.isEmpty()
    assert_matches_sql(pairs_df, odd_dir, streams_sql.STREAM_CLICK_PURCHASE_JOIN)


def test_ingestion_reads_each_file_once_and_fails_on_malformed_line(spark, tmp_path):
    def ingest_and_read_ids(day, lines):
        write_lines(tmp_path / "in", f"date=2026-03-0{day}/events.jsonl", lines)
        ingest.start_ingestion(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).awaitTermination()
        logs = ingest.ingestion_logs(f"{tmp_path}/out").values()
        return [
            "".join(
                sorted(row[0] for row in collect_tuples(log.read(spark), "event_id"))
            )
            for log in logs
        ]

    for ignored_path in ("old/copy.bak", "events.jsonl"):
        write_lines(
            tmp_path / "in",
            f"date=2026-03-09/events.jsonl/{ignored_path}",
            [make_event("x"), "junk"],
        )
    assert ingest_and_read_ids(2, [make_event("a"), make_event("b", time="junk")]) == [
        "a",
        "b",
    ]
    assert ingest_and_read_ids(1, [make_event("a"), make_event("c")]) == ["aac", "b"]
    for line in MALFORMED_LINES:
        with pytest.raises(StreamingQueryException, match="not a JSON object"):
            ingest_and_read_ids(3, [line])


def test_backfill_rejects_existing_input_directory(raw, tmp_path):
    (tmp_path / "inbox").mkdir()
    with pytest.raises(FileExistsError):
        backfill(live_tables.FUNNEL, raw, str(tmp_path))
