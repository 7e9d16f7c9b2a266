"""Predict the next page a visitor will view."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, is_view
from clickmill.operators.pages import session_timeline
from clickmill.operators.skew import HotKeys
from clickmill.operators.timeline import next_value
from clickmill.sources.scratch import materialize

# Context columns in backoff order, from most to least specific. A section is the first segment of a path.
_CONTEXTS = ("page", "section")


def _most_frequent_next_pages(
    transitions: DataFrame, context: str, min_count: int
) -> DataFrame:
    """Return the most frequent next page for each value of ``context``."""
    most_frequent = F.min(F.struct(-F.col("count"), "actual_next_page"))[
        "actual_next_page"
    ]
    return (
        transitions.groupBy(context, "actual_next_page")
        .count()
        .where(F.col("count") >= min_count)
        .groupBy(context)
        .agg(most_frequent.alias(f"after_{context}"))
    )


def predict_next_pages(
    events: DataFrame, cutoff: date, min_count: int = 2
) -> DataFrame:
    """Return the actual and predicted next page for each view on or after ``cutoff`` that has a subsequent view.

    Uses a first-order Markov model trained on transitions before the cutoff. If a page has no transition observed
    at least ``min_count`` times, the model backs off to the page's section, and then to the most viewed page.
    """
    views = events.where(is_view())
    transitions = materialize(
        session_timeline(views)
        .add(
            actual_next_page=next_value(F.col("page")),
            next_date=next_value(F.col("date")),
        )
        .rows.where(all_not_null("actual_next_page"))
        .withColumn("section", F.substring_index("page", "/", 2))
    )
    training = transitions.where(F.col("next_date") < cutoff)
    holdout = transitions.where(F.col("date") >= cutoff)
    for context in _CONTEXTS:
        holdout = HotKeys.of(transitions, [context]).join(
            holdout, _most_frequent_next_pages(training, context, min_count), "left"
        )

    most_viewed = (
        views.where(F.col("date") < cutoff)
        .groupBy("page")
        .count()
        .orderBy(F.desc("count"), "page")
        .first()
    )
    fallback_page = F.lit(most_viewed.page if most_viewed else None)
    prediction = F.coalesce(
        *(f"after_{context}" for context in _CONTEXTS), fallback_page
    )
    return holdout.select(
        "event_id",
        "session_id",
        "page",
        "actual_next_page",
        prediction.alias("predicted_next_page"),
    )
