"""Recover events from leftover or corrupt files and from the quarantine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import all_not_null
from clickmill.functions.json_text import is_blank
from clickmill.functions.times import repair_timestamp
from clickmill.jobs.parallel import run_together
from clickmill.operators import cleaning, quality
from clickmill.operators.skew import salted_lookup_join
from clickmill.sources import catalog, jsonl
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import Table

RECOVERED_EVENTS = Table(
    "recovered_events", catalog.FLAT_EVENT_DDL, catalog.CLEANED_EVENTS.layout
)
CORRUPT_LINES = "corrupt_lines"
RECOVERED_RECORDS = "recovered_records"


def recover_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read every file under ``input_dir`` permissively and return line counts by file and line type.

    Corrupt lines are written unchanged to the Parquet table ``corrupt_lines``. Records whose event ID is not in
    any regular input file are written to ``recovered_records`` as JSON Lines, ready for re-ingestion.
    """
    line_type = (
        F.when(all_not_null("record"), "record")
        .when(is_blank(F.col("line_text")), "blank")
        .otherwise("corrupt")
    )
    is_input = jsonl.is_input_file(F.col("file_path"))
    lines_df = materialize(
        jsonl.with_parsed_record(
            jsonl.read_all_lines(spark, input_dir), ["event_id"]
        ).select(
            "file_path",
            is_input.alias("is_input"),
            line_type.alias("kind"),
            "record.event_id",
            F.when(~(is_input & all_not_null("record")), F.col("line_text")).alias(
                "line_text"
            ),
        )
    )
    records_df = lines_df.where(all_not_null("event_id"))
    known_ids_df = records_df.where("is_input").select("event_id").distinct()
    recovered_df = materialize(
        salted_lookup_join(
            records_df.where("NOT is_input"), known_ids_df, ["event_id"], "left_anti"
        )
    )
    corrupt_df = lines_df.where(F.col("kind") == "corrupt").select(
        "file_path", "line_text"
    )
    run_together(
        spark,
        [
            partial(
                corrupt_df.hint("rebalance").write.mode("overwrite").parquet,
                f"{output_dir}/{CORRUPT_LINES}",
            ),
            partial(
                recovered_df.select("line_text").write.mode("overwrite").text,
                f"{output_dir}/{RECOVERED_RECORDS}",
            ),
        ],
    )
    line_counts_df = lines_df.groupBy("file_path", "is_input").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("kind") == name).alias(f"{name}_lines")
            for name in ("blank", "record", "corrupt")
        ),
    )
    recovered_counts_df = recovered_df.groupBy("file_path").agg(
        F.count_distinct("event_id").alias("unseen_event_ids")
    )
    return line_counts_df.join(recovered_counts_df, "file_path", "left").fillna(
        {"unseen_event_ids": 0}
    )


def replay_quarantine(
    quarantine_df: DataFrame, existing_ids_df: DataFrame, output_dir: str
) -> DataFrame:
    """Repair the timestamps in a stored quarantine table and return each row with its ``outcome``.

    Repaired rows go through the standard quality rules and never replace an event in ``existing_ids_df``.
    Valid rows overwrite the ``recovered_events`` table. The quarantine is not modified, so rows that are still
    malformed remain there and replays are idempotent.
    """
    repaired_df = quarantine_df.withColumn(
        "event_ts", repair_timestamp("event_timestamp")
    )
    first_seen_df = (
        repaired_df.where(all_not_null("event_ts"))
        .groupBy("event_id")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    new_ids_df = quality.filter_new_events(
        first_seen_df,
        existing_ids_df.select("event_id").distinct(),
        among=quarantine_df,
    )
    validated_df = materialize(
        repaired_df.join(
            new_ids_df.select("ingest_seq", F.lit(True).alias("claims_id")),
            "ingest_seq",
            "left",
        ).withColumn("verdict", quality.quality_verdict(is_repeat="claims_id IS NULL"))
    )
    recovered_df = cleaning.flatten_payload(cleaning.filter_valid_rows(validated_df))
    RECOVERED_EVENTS.replace(recovered_df.select(*schema.FLAT_COLUMNS), output_dir)
    outcome = F.when(quality.has_verdict(schema.KEPT), "recovered").otherwise(
        F.col("verdict")
    )
    return validated_df.select(
        "ingest_seq", "event_id", "event_ts", outcome.alias("outcome")
    )
