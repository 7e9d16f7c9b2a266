"""Column expressions for validated events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.numbers import round_half_even, stable_sum
from clickmill.functions.times import seconds_between

# Inclusive upper bounds of the session duration buckets, in minutes.
SHORT_SESSION_MINUTES = 5
MEDIUM_SESSION_MINUTES = 30


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def all_not_null(*columns: str) -> Column:
    """Check whether all of the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_view() -> Column:
    """Check whether the event is a page view with a non-null page and session ID."""
    return F.expr(
        "event_type = 'page_view' AND page IS NOT NULL AND session_id IS NOT NULL"
    )


def is_interaction() -> Column:
    """Check whether the event is a click or purchase with a non-null product ID."""
    return F.expr("event_type IN ('click', 'purchase') AND product_id IS NOT NULL")


def event_order() -> list[Column]:
    """Return the chronological sort keys: timestamp, then event ID with nulls last."""
    return [F.col("event_ts"), F.isnull("event_id"), F.col("event_id")]


def event_order_key() -> Column:
    """Return ``event_order`` as a sortable struct whose ``event_ts`` field holds the event timestamp."""
    return F.expr("struct(event_ts, event_id IS NULL AS no_id, event_id)")


def purchase_amount() -> Column:
    """Return the purchase value, or 0.0 for other event types even if their payload has a value."""
    return F.when(is_event_type("purchase"), F.col("purchase_value")).otherwise(0.0)


def revenue() -> Column:
    """Sum the purchase values in a group, including refunds."""
    return stable_sum("purchase_value", where="event_type = 'purchase'")


def session_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the session duration in minutes, rounded to two decimal places."""
    return round_half_even(seconds_between(start, end) / 60, 2)


def session_bucket(
    minutes: Column,
    short_max: float = SHORT_SESSION_MINUTES,
    medium_max: float = MEDIUM_SESSION_MINUTES,
) -> Column:
    """Return the session duration bucket, or null if the duration is null."""
    return (
        F.when(minutes > medium_max, "long")
        .when(minutes > short_max, "medium")
        .when(minutes.isNotNull(), "short")
    )
