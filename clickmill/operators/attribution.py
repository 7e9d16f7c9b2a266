"""Last-touch, linear and Markov attribution of purchases to referrers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import (
    event_order,
    event_order_key,
    all_not_null,
    is_event_type,
)
from clickmill.functions.times import to_micros
from clickmill.operators import markov
from clickmill.operators.skew import salted_lookup_join
from clickmill.operators.timeline import (
    Timeline,
    next_value,
    last_non_null,
    previous_value,
    running_sum,
)
from clickmill.sources.scratch import materialize

DIRECT = "direct"
LOOKBACK = timedelta(days=7)

ATTRIBUTION_INPUT = (
    "event_id",
    "user_id",
    "event_type",
    "event_ts",
    "date",
    "referrer",
    "purchase_value",
)

# Markov chain states. Referrer states are prefixed to avoid collisions with the three reserved states.
_START = "start"
_BOUGHT = "bought"
_LEFT = "left"
_VIA = "via "


def _is_touch() -> Column:
    return is_event_type("page_view", "click") & all_not_null("referrer", "user_id")


def last_touch_attribution(
    events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each purchase to the user's latest non-direct touch within ``lookback``."""
    is_touch = _is_touch() & (F.col("referrer") != DIRECT)
    in_lookback = F.unix_micros("event_ts") - F.unix_micros(
        "touch.event_ts"
    ) <= to_micros(lookback)
    return (
        Timeline.of(
            events.where(is_touch | is_event_type("purchase")),
            ["user_id"],
            event_order(),
        )
        .add(touch=last_non_null(F.when(is_touch, F.struct("referrer", "event_ts"))))
        .rows.where(is_event_type("purchase"))
        .select(
            "event_id",
            "user_id",
            "event_ts",
            "purchase_value",
            F.when(in_lookback, F.col("touch.referrer"))
            .otherwise(DIRECT)
            .alias("credited_referrer"),
            F.when(in_lookback, F.col("touch.event_ts")).alias("touch_ts"),
        )
    )


def linear_attribution(events: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return purchases and revenue per date and referrer, splitting credit equally among touches in ``lookback``.

    To avoid joining purchases to individual touches, a running touch count per user and referrer is evaluated
    at both boundaries of each purchase's lookback window. The difference is that referrer's touch count.
    """
    micros = F.unix_micros("event_ts")
    touches = events.where(_is_touch()).select(
        "user_id", "referrer", micros.alias("time"), F.lit(1).alias("is_touch")
    )
    purchase_cols = ["event_id", "date", "purchase_value"]
    purchases = events.where(is_event_type("purchase")).select(
        "user_id", "event_ts", *purchase_cols
    )
    boundaries = (
        salted_lookup_join(
            purchases, touches.select("user_id", "referrer").distinct(), ["user_id"]
        )
        .withColumn("sign", F.explode(F.lit([-1, 1])))
        .withColumns(
            {
                "time": micros
                - F.when(F.col("sign") < 0, to_micros(lookback)).otherwise(0),
                "is_touch": F.lit(0),
            }
        )
        .drop("event_ts")
    )
    boundaries_and_touches = materialize(
        boundaries.unionByName(touches, allowMissingColumns=True)
    )
    touch_counts = (
        Timeline.of(
            boundaries_and_touches, ["user_id", "referrer"], ["time", "is_touch"]
        )
        .add(touches_before=running_sum(F.col("is_touch")))
        .rows.where(F.col("is_touch") == 0)
        .groupBy(*purchase_cols, "referrer")
        .agg(F.sum(F.col("sign") * F.col("touches_before")).alias("touches"))
    )
    # There is one row per purchase and referrer. If a purchase has no touches, all its rows are credited to direct.
    purchase_window = Window.partitionBy("event_id")
    total_touches = F.sum("touches").over(purchase_window)
    shares = touch_counts.select(
        "date",
        "purchase_value",
        F.when(total_touches > 0, F.col("referrer"))
        .otherwise(DIRECT)
        .alias("referrer"),
        F.coalesce(
            F.try_divide("touches", total_touches),
            1 / F.count("*").over(purchase_window),
        ).alias("share"),
    )
    return (
        shares.where(F.col("share") > 0)
        .groupBy("date", "referrer")
        .agg(
            F.sum("share").alias("credited_purchases"),
            F.sum(F.col("share") * F.col("purchase_value")).alias("credited_revenue"),
        )
    )


def _count_transitions(visits: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count transitions across all journeys: from the start state, between referrers, and into the terminal state."""
    state = F.concat(F.lit(_VIA), "referrer")
    ordered = (
        Timeline.of(visits, ["user_id"], event_order())
        .add(before=previous_value(state), after=next_value(state))
        .rows
    )
    incoming_transition = F.struct(
        F.coalesce("before", F.lit(_START)).alias("source"), state.alias("target")
    )
    terminal_transition = F.when(
        F.isnull("after"),
        F.struct(state.alias("source"), F.col("outcome").alias("target")),
    )
    users_without_referrer = outcomes.join(
        visits.select("user_id").distinct(), "user_id", "left_anti"
    )
    return (
        ordered.select(F.inline(F.array(incoming_transition, terminal_transition)))
        .where(all_not_null("source"))
        .union(users_without_referrer.select(F.lit(_START), "outcome"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Return, per referrer, the first-purchase conversion probability overall and with that referrer removed.

    A user's journey is their sequence of referrers up to the first purchase; all journeys form one Markov chain.
    """
    user_events = events.where(all_not_null("user_id"))
    outcomes = materialize(
        user_events.groupBy("user_id")
        .agg(
            F.min(F.when(is_event_type("purchase"), event_order_key())).alias(
                "first_purchase"
            )
        )
        .withColumn(
            "outcome", F.when(all_not_null("first_purchase"), _BOUGHT).otherwise(_LEFT)
        )
    )
    referred_events = user_events.where(all_not_null("referrer")).select(
        "user_id", "referrer", "event_ts", "event_id"
    )
    visits = materialize(
        salted_lookup_join(referred_events, outcomes, ["user_id"], "inner")
        .where(
            F.isnull("first_purchase") | (event_order_key() <= F.col("first_purchase"))
        )
        .drop("first_purchase")
    )
    probabilities = markov.removal_effects(
        materialize(_count_transitions(visits, outcomes)), _START, _BOUGHT
    )
    journey_counts = visits.groupBy("referrer").agg(
        F.count_distinct("user_id").alias("journeys")
    )
    return journey_counts.join(
        probabilities, F.col("state") == F.concat(F.lit(_VIA), "referrer")
    ).drop("state")
