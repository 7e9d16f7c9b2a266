"""Ordered data quality rules.

A row's verdict is the first rule it fails: malformed timestamp, duplicate id, bot traffic, event type,
device type. A row with a malformed timestamp is therefore ignored during deduplication, while a bot row
can still be the first occurrence of its event id. All null ids are treated as one id, and strings are
compared exactly. ``order_cols`` names the columns that define the log's arrival order.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.numbers import sum_or_zero
from clickmill.functions.times import parse_timestamp
from clickmill.operators.key_filter import KeyFilter
from clickmill.operators.skew import equi_join, salted_lookup_join
from clickmill.sources.scratch import materialize

ARRIVAL_ORDER_COLUMNS = ("ingest_seq",)

# SQL failure condition for each row-level rule.
_RULE_FAILURE_CONDITIONS = {
    schema.MALFORMED_TIMESTAMP: "event_ts IS NULL",
    schema.BOT_TRAFFIC: "is_bot IS NOT NULL AND is_bot",
    schema.INVALID_EVENT_TYPE: f"event_type IS NULL OR event_type NOT IN {schema.EVENT_TYPES}",
    schema.INVALID_DEVICE_TYPE: f"device_type IS NOT NULL AND device_type NOT IN {schema.DEVICE_TYPES}",
    schema.NULL_DEVICE_TYPE: "device_type IS NULL",
}


class MissingFieldsError(ValueError):
    """Raised when required event fields are missing from the entire input."""

    def __init__(self, fields: Sequence[str]):
        super().__init__(
            f"required event fields are absent from the input: {', '.join(fields)}"
        )
        self.fields = list(fields)


def validate_required_fields(field_names: Collection[str]) -> None:
    """Raise ``MissingFieldsError`` if ``field_names`` lacks any event field. Extra fields are allowed."""
    if missing_fields := sorted(set(schema.EVENT_FIELDS) - set(field_names)):
        raise MissingFieldsError(missing_fields)


def with_event_time(raw_df: DataFrame) -> DataFrame:
    """Validate the required fields and add ``event_ts``, which is null for malformed timestamps."""
    validate_required_fields(raw_df.columns)
    return raw_df.withColumn("event_ts", parse_timestamp("event_timestamp"))


def passes_rules(*rules: str) -> Column:
    """Return whether a row passes all the given row-level rules."""
    return F.expr(
        " AND ".join(f"NOT ({_RULE_FAILURE_CONDITIONS[rule]})" for rule in rules)
    )


def quality_verdict(is_repeat: str = "false") -> Column:
    """Return the first rule a row fails, or ``kept``. ``is_repeat`` is a SQL predicate that identifies duplicates."""
    conditions = {**_RULE_FAILURE_CONDITIONS, schema.DUPLICATE_EVENT_ID: is_repeat}
    cases = " ".join(
        f"WHEN {conditions[rule]} THEN '{rule}'" for rule in schema.DROP_RULES
    )
    return F.expr(f"CASE {cases} ELSE '{schema.KEPT}' END")


def failed_rules(is_repeat: str = "false") -> Column:
    """Return every rule a row fails as a comma-separated string, in rule order."""
    conditions = {**_RULE_FAILURE_CONDITIONS, schema.DUPLICATE_EVENT_ID: is_repeat}
    return F.concat_ws(
        ",",
        *(
            F.expr(f"CASE WHEN {conditions[rule]} THEN '{rule}' END")
            for rule in schema.DROP_RULES
        ),
    )


def has_verdict(verdict: str) -> Column:
    """Return whether a row's ``verdict`` column equals the given value."""
    return F.expr(f"verdict = '{verdict}'")


def deduplicate_events(
    parsed_df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Keep the first row with a valid timestamp for each event id, in arrival order.

    Spark also applies the ``row_number() = 1`` filter before the shuffle, so each task emits at most
    one row per id regardless of the number of duplicates.
    """
    window = Window.partitionBy("event_id").orderBy(F.isnull("event_ts"), *order_cols)
    ranked_df = parsed_df.withColumn("_copy", F.row_number().over(window))
    return ranked_df.where("_copy = 1 AND event_ts IS NOT NULL").drop("_copy")


def deduplicate_stored_events(
    parsed_df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Apply ``deduplicate_events`` to input that is cheap to rescan. Rows with a unique id skip the shuffle."""
    duplicate_filter = KeyFilter.of_repeated(parsed_df, ["event_id"])
    deduped_df = materialize(
        deduplicate_events(duplicate_filter.passing(parsed_df), order_cols)
    )
    return (
        duplicate_filter.others(parsed_df)
        .where("event_ts IS NOT NULL")
        .unionByName(deduped_df)
    )


def deduplicate_with_counts(
    checked_df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Keep the first row for each event id, with its occurrence count in ``copies``.

    Rows with a malformed timestamp are kept individually. This provides everything that cleaning,
    quarantine and the quality report need in a single pass over the log.
    """
    sort_key = F.struct(*order_cols)
    value_cols = [name for name in checked_df.columns if name != "event_id"]
    return (
        checked_df.groupBy(
            "event_id", F.when(has_verdict(schema.MALFORMED_TIMESTAMP), sort_key)
        )
        .agg(
            F.min_by(F.struct(*value_cols), sort_key).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("event_id", "first.*", "copies")
    )


def deduplicate_stored_with_counts(
    checked_df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Apply ``deduplicate_with_counts`` to input that is cheap to rescan. Rows with a unique id skip the shuffle."""
    duplicate_filter = KeyFilter.of_repeated(checked_df, ["event_id"])
    deduped_df = materialize(
        deduplicate_with_counts(duplicate_filter.passing(checked_df), order_cols)
    )
    return deduped_df.unionByName(
        duplicate_filter.others(checked_df).withColumn("copies", F.lit(1))
    )


def aggregate_rule_counts(deduped_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``deduplicate_with_counts`` output to one row of per-rule drop and flag counts, plus ``extra_aggs``."""
    is_kept = has_verdict(schema.KEPT)
    return deduped_df.agg(
        sum_or_zero("copies").alias("input_rows"),
        F.count_if(has_verdict(schema.MALFORMED_TIMESTAMP)).alias(
            schema.MALFORMED_TIMESTAMP
        ),
        sum_or_zero(F.col("copies") - 1).alias(schema.DUPLICATE_EVENT_ID),
        *(F.count_if(has_verdict(rule)).alias(rule) for rule in schema.CONTENT_RULES),
        F.count_if(is_kept & F.isnull("country_code")).alias(
            "null_country_code_flagged"
        ),
        F.count_if(is_kept).alias("kept_rows"),
        *extra_aggs,
    )


def build_quality_report(
    raw_df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Build a one-row report counting input rows, rows dropped or flagged by each rule, and kept rows."""
    checked_df = with_event_time(raw_df).select(
        "event_id", *order_cols, "country_code", quality_verdict().alias("verdict")
    )
    return aggregate_rule_counts(deduplicate_with_counts(checked_df, order_cols))


def mark_duplicates(
    checked_df: DataFrame, duplicate_ids: DataFrame, order_col: str = "ingest_seq"
) -> DataFrame:
    """Set the duplicate verdict on rows whose ``event_id`` is in ``duplicate_ids``.

    The row at ``first_arrival`` (which may be null) and rows with a malformed timestamp keep their verdict.
    """
    is_duplicate = F.expr(
        f"event_ts IS NOT NULL AND is_repeated AND {order_col} IS DISTINCT FROM first_arrival"
    )
    return (
        salted_lookup_join(
            checked_df,
            duplicate_ids.withColumn("is_repeated", F.lit(True)),
            ["event_id"],
            nulls_match=True,
        )
        .withColumn(
            "verdict",
            F.when(is_duplicate, schema.DUPLICATE_EVENT_ID).otherwise(F.col("verdict")),
        )
        .drop("is_repeated", "first_arrival")
    )


def with_verdicts(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return every row's ``ingest_seq`` (arrival order), ``event_id``, ``event_ts``, ``verdict`` and ``extra_cols``."""
    parsed_df = with_event_time(raw_df)
    duplicate_ids = (
        parsed_df.where("event_ts IS NOT NULL")
        .groupBy("event_id")
        .agg(F.min("ingest_seq").alias("first_arrival"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    checked_df = parsed_df.select(
        "ingest_seq",
        "event_id",
        "event_ts",
        quality_verdict().alias("verdict"),
        *extra_cols,
    )
    return mark_duplicates(checked_df, duplicate_ids)


def filter_new_events(
    events: DataFrame, history: DataFrame, among: DataFrame
) -> DataFrame:
    """Return the events whose id is not in ``history``. Both must have one row per id, so there is no hot key.

    ``among`` holds the stored rows that ``events`` was derived from. The history is prefiltered to those ids
    to minimize the shuffle.
    """
    incoming_ids = among.select("event_id").distinct()
    candidate_ids = KeyFilter.of(among, ["event_id"]).passing(
        history.select("event_id")
    )
    existing_ids = equi_join(
        candidate_ids, incoming_ids, ["event_id"], "left_semi", nulls_match=True
    )
    return equi_join(events, existing_ids, ["event_id"], "left_anti", nulls_match=True)


def clear_raw_text(checked_df: DataFrame) -> DataFrame:
    """Blank the raw timestamp, payload and line text of parsed rows, since only quarantined rows still need them."""
    return checked_df.withColumns(
        {
            name: F.expr(
                f"CASE WHEN event_ts IS NULL OR {name} IS NULL THEN {name} ELSE '' END"
            )
            for name in ("event_timestamp", "payload", "line_text")
            if name in checked_df.columns
        }
    )


def get_quarantine_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rows with a malformed timestamp, adding ``bad_record_reason`` and a ``date`` of ``unknown``."""
    return parsed_df.where(F.isnull("event_ts")).withColumns(
        {
            "bad_record_reason": F.lit(schema.MALFORMED_TIMESTAMP),
            "date": F.lit("unknown"),
        }
    )
