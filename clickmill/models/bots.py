"""Bot session detection using only behavioural features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import utc_date
from clickmill.models.behaviour import BEHAVIOUR_FEATURES, session_behaviour
from clickmill.models.logistic import fit_probability
from clickmill.sources.scratch import materialize


def score_sessions(deduplicated_events: DataFrame, cutoff: date) -> DataFrame:
    """Score sessions that start on or after ``cutoff`` with a model trained on earlier sessions.

    ``deduplicated_events`` holds the first occurrence of every event, including bot events. The bot flag is used
    only as the label, never as a feature.
    """
    sessions = materialize(
        session_behaviour(
            deduplicated_events,
            is_bot_session=F.count_if("is_bot") * 2 > F.count("*"),
            session_start=F.min("event_ts"),
        ).withColumn("is_recent", utc_date("session_start") >= cutoff)
    )
    score = fit_probability(
        sessions.where("NOT is_recent"), BEHAVIOUR_FEATURES, "is_bot_session"
    )
    return sessions.where("is_recent").select(
        "session_id", "event_rows", "is_bot_session", score.alias("bot_score")
    )
