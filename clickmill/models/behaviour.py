"""Session-level behavioural features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null
from clickmill.functions.times import seconds_between
from clickmill.operators.pages import session_timeline
from clickmill.operators.timeline import previous_value

BEHAVIOUR_FEATURES = (
    "log_events",
    "is_single_event",
    "mean_log_pause",
    "log_pause_spread",
    "rapid_share",
    "same_page_share",
    "click_share",
    "signup_share",
    "purchase_share",
)

_RAPID_SECONDS = 5


def session_behaviour(events: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return one row per session with ``event_rows``, the ``BEHAVIOUR_FEATURES`` and any extra aggregates."""

    def share_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    gap_seconds = seconds_between("previous_ts", "event_ts")
    features = {
        "log_events": F.log(F.count("*")),
        "is_single_event": (F.count("*") == 1).cast("double"),
        "mean_log_pause": F.avg(F.log1p(gap_seconds)),
        "log_pause_spread": F.stddev_pop(F.log1p(gap_seconds)),
        "rapid_share": share_where(gap_seconds < _RAPID_SECONDS),
        "same_page_share": share_where(F.col("page") == F.col("previous_page")),
        **{
            f"{name}_share": share_where(F.col("event_type") == name)
            for name in ("click", "signup", "purchase")
        },
    }
    aggregates = {"event_rows": F.count("*"), **features, **extra_aggregates}
    return (
        session_timeline(events.where(all_not_null("session_id")))
        .add(
            previous_ts=previous_value(F.col("event_ts")),
            previous_page=previous_value(F.col("page")),
        )
        .rows.groupBy("session_id")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .fillna(0.0, BEHAVIOUR_FEATURES)
    )
