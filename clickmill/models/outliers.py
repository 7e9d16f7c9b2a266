"""Unsupervised anomaly detection for sessions.

The model is the empirical distribution of each feature indicating abuse or faulty tracking (based on ECOD,
Li et al., 2022). A session's surprisal for a feature grows with the negative log of its upper-tail probability.
This assumes no distribution shape or scale and, unlike a mean and variance, is robust to the outliers themselves.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import revenue
from clickmill.functions.times import seconds_between
from clickmill.models.behaviour import session_behaviour
from clickmill.operators.timeline import Timeline, row_number
from clickmill.sources.scratch import materialize

# SQL expression for each feature; null if the session has too few events. All are logarithms, proportions or
# flags, so quantizing them yields at most a few hundred levels each, regardless of the number of sessions.
ANOMALY_FEATURES = {
    "many_events": "log_events",
    "long_lasting": "log1p(seconds)",
    "fast": "CASE WHEN event_rows >= 4 THEN -mean_log_pause END",
    "evenly_paced": "CASE WHEN event_rows >= 6 THEN -log_pause_spread END",
    "one_page": "CASE WHEN event_rows >= 6 THEN same_page_share END",
    "many_signups": "log1p(signup_share * event_rows)",
    "many_purchases": "log1p(purchase_share * event_rows)",
    "large_amounts": "log1p(least(abs(revenue), 1e15))",
    "mixes_users": "int(mixes_users)",
    "mixes_countries": "int(mixes_countries)",
    "mixes_devices": "int(mixes_devices)",
}

_LEVELS_PER_UNIT = 20
# Feature values with a tail probability above this threshold are considered normal and add nothing to the score.
_ORDINARY_SHARE = 0.1


def _fit_surprisals(sessions: DataFrame) -> dict[str, dict[int, float]]:
    """Return, per feature, the surprisal of each observed level whose tail probability is below the threshold."""
    window = Window.partitionBy("sign")
    tail_probability = F.sum("count").over(window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(window)
    levels = (
        sessions.unpivot([], list(ANOMALY_FEATURES), "sign", "level")
        .groupBy("sign", "level")
        .count()
        .select(
            "sign", "level", F.log(_ORDINARY_SHARE / tail_probability).alias("surprise")
        )
    )
    model = defaultdict(dict)
    for feature, level, surprisal in sorted(levels.where("surprise > 0").collect()):
        model[feature][level] = surprisal
    return model


def _feature_contribution(feature: str, surprisals: dict[int, float]) -> Column:
    map_entries = ", ".join(
        f"{level}, {surprisal}D" for level, surprisal in surprisals.items()
    )
    return F.expr(
        f"struct(coalesce(map({map_entries})[{feature}], 0D) AS surprise, '{feature}' AS sign)"
    )


def rank_unusual_sessions(events: DataFrame) -> DataFrame:
    """Return each session's ``anomaly_score``, its rank (most anomalous first) and its top contributing feature.

    The score is the sum of the per-feature surprisals. ``main_reason`` is ``none`` when the score is zero.
    """
    dimensions = {
        "users": "user_id",
        "countries": "nullif(country_code, 'UNKNOWN')",
        "devices": "device_type",
    }
    behaviour = session_behaviour(
        events,
        session_start=F.min("event_ts"),
        seconds=seconds_between(F.min("event_ts"), F.max("event_ts")),
        revenue=revenue(),
        **{
            f"mixes_{name}": F.expr(f"min({expr}) != max({expr})")
            for name, expr in dimensions.items()
        },
    )
    base_cols = ("session_id", "session_start", "event_rows")
    level_exprs = [
        f"int(rint(({expr}) * {_LEVELS_PER_UNIT})) AS {name}"
        for name, expr in ANOMALY_FEATURES.items()
    ]
    sessions = materialize(behaviour.selectExpr(*base_cols, *level_exprs))

    contributions = [
        _feature_contribution(name, surprisals)
        for name, surprisals in _fit_surprisals(sessions).items()
    ]
    score = sum(
        (contribution["surprise"] for contribution in contributions), F.lit(0.0)
    )
    top_contribution = F.array_max(
        F.array(*contributions).cast("array<struct<surprise: double, sign: string>>")
    )
    main_reason = F.when(score > 0, top_contribution["sign"]).otherwise("none")
    scores = materialize(
        sessions.select(
            *base_cols, score.alias("anomaly_score"), main_reason.alias("main_reason")
        )
    )
    return (
        Timeline.of(scores, [], [-F.col("anomaly_score"), "session_id"])
        .add(anomaly_rank=row_number())
        .rows
    )
