"""Clean raw events: validate, fill defaults, flatten payloads, and add calendar, session and sequence columns."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import (
    event_order,
    all_not_null,
    session_bucket,
    session_minutes,
)
from clickmill.functions.json_text import (
    quote_json_numbers,
    may_have_keys,
    strip_number_markers,
    with_json_object,
)
from clickmill.functions.numbers import number_or_zero
from clickmill.functions.times import utc_date, utc_hour
from clickmill.operators import quality
from clickmill.operators.skew import HotKeys
from clickmill.operators.timeline import Timeline, row_number
from clickmill.sources.scratch import materialize


def union_deliveries(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by column name, adding a 1-based ``batch_no`` in arrival order."""
    numbered = [
        df.select(F.lit(batch_no).alias("batch_no"), "*")
        for batch_no, df in enumerate(batches, 1)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered
    )


def with_missing_fields(batch: DataFrame) -> DataFrame:
    """Add any event fields missing from the batch as typed null columns."""
    missing_fields = {
        name: dtype
        for name, dtype in schema.FIELD_TYPES.items()
        if name not in batch.columns
    }
    return batch.select(
        "*",
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in missing_fields.items()
        ),
    )


def flatten_payload(
    df: DataFrame, columns: Collection[str] = schema.FLAT_COLUMNS
) -> DataFrame:
    """Extract ``page``, ``referrer``, ``product_id`` and ``purchase_value`` from each row's JSON payload.

    Only fields listed in ``columns`` are added, and only payloads that may contain one are parsed. Few payloads
    have a product and even fewer have a value, so queries on those fields skip most of the parsing.
    """
    keys = {
        name: key for name, key in schema.PAYLOAD_COLUMNS.items() if name in columns
    }
    if not keys:
        return df
    payload = F.when(
        may_have_keys("payload", keys.values()),
        quote_json_numbers("payload", numeric_key="value"),
    )
    parsed = with_json_object(
        df.withColumn("_members", payload),
        "_members",
        "_members",
        keys.values(),
        allow_nan=True,
    )
    flat = parsed.withColumns(
        {name: strip_number_markers(f"_members.{key}") for name, key in keys.items()}
    ).drop("_members")
    return (
        flat.withColumn("purchase_value", number_or_zero("purchase_value"))
        if "purchase_value" in keys
        else flat
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill null country and category values with their defaults. Empty strings are left unchanged."""
    return df.fillna(schema.FIELD_DEFAULTS)


def with_date_and_hour(df: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour`` of ``event_ts``."""
    return df.withColumns({"date": utc_date("event_ts"), "hour": utc_hour("event_ts")})


def validate_rows(
    raw_events: DataFrame, columns: Collection[str] = schema.FLAT_COLUMNS
) -> DataFrame:
    """Parse the event time and requested payload ``columns``, and add a quality verdict that ignores duplicates.

    This runs before deduplication so that only the fields a query uses are shuffled, rather than full payloads.
    """
    return flatten_payload(quality.with_event_time(raw_events), columns).withColumn(
        "verdict", quality.quality_verdict()
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows whose verdict is ``kept``, with defaults filled and date and hour columns added."""
    return with_date_and_hour(
        fill_defaults(validated.where(quality.has_verdict(schema.KEPT)))
    )


def get_valid_events(
    raw_events: DataFrame,
    columns: Collection[str] = schema.FLAT_COLUMNS,
    arrival_order: Sequence[str] = quality.ARRIVAL_ORDER_COLUMNS,
    store: bool = False,
) -> DataFrame:
    """Return events that pass all quality rules, with the input columns and at least the requested flat ``columns``.

    If ``store`` is true, only ``columns`` are returned. They are eagerly materialized for reuse, so only events
    with duplicates need to be shuffled.
    """
    validated = validate_rows(raw_events, columns)
    if not store:
        return filter_valid_rows(quality.deduplicate_events(validated, arrival_order))
    required_cols = {
        "event_id",
        "event_ts",
        "verdict",
        *schema.FIELD_DEFAULTS,
        *arrival_order,
        *columns,
    }
    materialized = materialize(
        validated.select(*(name for name in validated.columns if name in required_cols))
    )
    return filter_valid_rows(
        quality.deduplicate_stored_events(materialized, arrival_order)
    ).select(*columns)


def session_durations(events: DataFrame) -> DataFrame:
    """Return the minutes between the first and last event of each session ID, across users and dates."""
    minutes = session_minutes(F.min("event_ts"), F.max("event_ts"))
    return (
        events.where(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(minutes.alias("session_duration_minutes"))
    )


def with_session_bucket(df: DataFrame) -> DataFrame:
    """Add the duration bucket for ``session_duration_minutes``."""
    return df.withColumn(
        "session_duration_bucket", session_bucket(F.col("session_duration_minutes"))
    )


def with_session_attributes(df: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich ``df`` with the session duration and duration bucket computed from ``events``."""
    hot_keys = HotKeys.of(events, ["session_id"])
    return with_session_bucket(hot_keys.join(df, session_durations(events), "left"))


def with_sequence_number(events: DataFrame) -> DataFrame:
    """Add a 1-based sequence number per user and date, in event order. Events without a user get null."""
    return _add_row_numbers(Timeline.of(events, ["date", "user_id"], event_order()))


def _add_row_numbers(timeline: Timeline) -> DataFrame:
    numbered = timeline.add(event_sequence_number=row_number()).rows
    return numbered.withColumn(
        "event_sequence_number",
        F.when(all_not_null("user_id"), F.col("event_sequence_number")),
    )


def with_session_and_sequence(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join materialized events to ``sessions`` on ``session_id`` and add their sequence numbers.

    Events are range-partitioned by date and user in one shuffle, so writing them by date needs no repartitioning.
    """
    return _add_row_numbers(
        Timeline.of(events, ["date", "user_id"], event_order()).in_ranges_with(
            sessions, "session_id"
        )
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Build the cleaned event table: valid events with their session duration and daily sequence number."""
    flat = events.select(*schema.FLAT_COLUMNS)
    enriched = with_session_bucket(
        with_session_and_sequence(flat, session_durations(flat))
    )
    return enriched.select(*schema.FLAT_COLUMNS, *schema.CONTEXT_COLUMNS)
