"""Ordered funnel analysis.

A funnel is matched greedily as a subsequence: each step matches the earliest qualifying event after the
event matched by the previous step. Matched events need not be consecutive.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import (
    event_order,
    event_order_key,
    all_not_null,
    is_event_type,
)
from clickmill.functions.numbers import ratio, safe_rate
from clickmill.functions.times import to_micros, seconds_between
from clickmill.operators.ranks import value_at_rank, compute_value_ranks
from clickmill.operators.skew import HotKeys, salted_lookup_join
from clickmill.sources.scratch import materialize

# Signup funnel event types in step order, mapped to the column that counts the users reaching that step.
SIGNUP_FUNNEL = {
    "signup": "signup_users",
    "page_view": "page_view_after_signup_users",
    "click": "click_after_page_view_users",
    "purchase": "purchase_after_click_users",
}

# The (start, end) step pairs for which a conversion rate is published.
CONVERSIONS = (
    ("signup", "page_view"),
    ("page_view", "click"),
    ("click", "purchase"),
    ("signup", "purchase"),
)

USER_DAY = ["user_id", "date"]
FUNNEL_INPUT = (*USER_DAY, "event_type", "event_ts", "event_id")

_STEPS_PER_PLAN = 8


def match_steps(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    first_step_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that matches the first step, with the matched timestamps in ``step_times``.

    ``first_step_cols`` are copied from the event that matched the first step. Non-skewed keys are matched in one
    shuffle. Hot keys use one shuffle per step instead, which avoids collecting their events in a single partition.
    """
    hot_keys = HotKeys.of(events, keys)
    if not hot_keys:
        return _match_by_windows(events, keys, steps, first_step_cols)
    non_skewed_matches = _match_by_windows(
        events.where(~hot_keys.matches()), keys, steps, first_step_cols
    )
    return non_skewed_matches.unionByName(
        _match_by_joins(events.where(hot_keys.matches()), keys, steps, first_step_cols)
    )


def _match_by_windows(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    first_step_cols: Sequence[str],
) -> DataFrame:
    """Match each step with a window minimum over the key's events. All steps share one shuffle and sort."""
    key_window = Window.partitionBy(*keys)
    df = events.withColumn(
        "place", F.row_number().over(key_window.orderBy(*event_order()))
    )
    step_positions = [F.lit(0)]
    for index, condition in enumerate(steps):
        is_candidate = condition & (F.col("place") > step_positions[-1])
        df = df.withColumn(
            f"taken_{index}",
            F.min(F.when(is_candidate, F.col("place"))).over(key_window),
        )
        step_positions.append(F.col(f"taken_{index}"))
        # Most keys drop off early, so keep only matched events and candidates for the remaining steps.
        df = df.where(
            F.col("place").isin(step_positions[1:])
            | (F.col("place") > step_positions[-1])
        )

    def value_at(position: Column, name: str) -> Column:
        return F.max(F.when(F.col("place") == position, F.col(name)))

    step_times = F.array_compact(
        F.array(*(value_at(position, "event_ts") for position in step_positions[1:]))
    )
    first_step_values = (
        value_at(step_positions[1], name).alias(name) for name in first_step_cols
    )
    return df.groupBy(*keys).agg(step_times.alias("step_times"), *first_step_values)


def _match_by_joins(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    first_step_cols: Sequence[str],
) -> DataFrame:
    """Match each step with a minimum over its qualifying events. At most ``MAX_SPLITS`` hot keys are broadcast."""
    position = event_order_key()
    matches = (
        events.where(steps[0])
        .groupBy(*keys)
        .agg(F.min(F.struct(position.alias("taken"), *first_step_cols)).alias("first"))
        .select(*keys, "first.*", F.array("first.taken.event_ts").alias("step_times"))
    )
    next_match = F.min("position").alias("taken")
    passthrough_cols = [
        F.any_value(name).alias(name) for name in ("step_times", *first_step_cols)
    ]
    updated_times = F.when(
        all_not_null("taken"), F.concat("step_times", F.array("taken.event_ts"))
    ).otherwise(F.col("step_times"))
    for index, condition in enumerate(steps[1:], 1):
        # Include first-step events so that the inner join retains keys with no further match.
        candidates = events.where(condition | steps[0]).select(
            *keys, F.when(condition, position).alias("position")
        )
        matches = (
            candidates.join(F.broadcast(matches), list(keys))
            .withColumn(
                "position",
                F.when(F.col("position") > F.col("taken"), F.col("position")),
            )
            .groupBy(*keys)
            .agg(next_match, *passthrough_cols)
            .withColumn("step_times", updated_times)
        )
        if index % _STEPS_PER_PLAN == 0:
            matches = materialize(matches)
            if matches.where(all_not_null("taken")).isEmpty():
                break
    return matches.drop("taken")


def _signup_funnel(
    events: DataFrame, keys: Sequence[str], first_step_cols: Sequence[str] = ()
) -> DataFrame:
    steps = [is_event_type(step) for step in SIGNUP_FUNNEL]
    return match_steps(
        events.where(all_not_null("user_id")), keys, steps, first_step_cols
    ).withColumn("depth", F.size("step_times"))


def _stage_counts() -> list[Column]:
    return [
        F.count_if(F.col("depth") >= depth).alias(name)
        for depth, name in enumerate(SIGNUP_FUNNEL.values(), 1)
    ]


def user_funnel_stages(events: DataFrame) -> DataFrame:
    """Return the funnel stages reached per active user and date. Progress resets at midnight UTC."""
    user_days = events.where(all_not_null("user_id")).select(*USER_DAY).distinct()
    depth = F.coalesce("depth", F.lit(0))
    return user_days.join(_signup_funnel(events, USER_DAY), USER_DAY, "left").select(
        "date",
        "user_id",
        depth.alias("depth"),
        *(
            (depth >= step_number).alias(f"reached_{step}")
            for step_number, step in enumerate(SIGNUP_FUNNEL, 1)
        ),
    )


def daily_stage_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the users reaching each stage, grouped by date and the ``by`` columns, for dates with active users."""
    active_dates = events.where(all_not_null("user_id")).select(
        "date", *by, F.lit(0).alias("depth")
    )
    depths = (
        _signup_funnel(events, [*USER_DAY, *by])
        .select("date", *by, "depth")
        .unionByName(active_dates)
    )
    return depths.groupBy("date", *by).agg(*_stage_counts())


def with_conversion_rates(stage_counts: DataFrame) -> DataFrame:
    """Add a conversion rate column for each step pair in ``CONVERSIONS``."""
    return stage_counts.withColumns(
        {
            f"{start}_to_{end}_rate": safe_rate(
                SIGNUP_FUNNEL[end], SIGNUP_FUNNEL[start]
            )
            for start, end in CONVERSIONS
        }
    )


def funnel_analysis(events: DataFrame) -> DataFrame:
    """Compute same-day stage counts and conversion rates for each date with active users."""
    return with_conversion_rates(daily_stage_counts(events))


def funnel_by_segment(events: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute daily stage counts, segmented by the attributes of each user's first signup of the day."""
    return (
        _signup_funnel(events, USER_DAY, segment_cols)
        .groupBy("date", *segment_cols)
        .agg(*_stage_counts())
    )


def funnel_step_latency(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and maximum latency since the previous step, per date and step."""
    matched_steps = (
        _signup_funnel(events, USER_DAY)
        .select(
            "date", "step_times", F.posexplode("step_times").alias("index", "step_ts")
        )
        .where(F.col("index") > 0)
    )
    latencies = matched_steps.select(
        "date",
        F.get(F.lit(list(SIGNUP_FUNNEL)), "index").alias("step"),
        seconds_between(F.get("step_times", F.col("index") - 1), "step_ts").alias(
            "seconds"
        ),
    )
    user_count = F.col("group_rows")
    return (
        compute_value_ranks(latencies, ["date", "step"], "seconds")
        .groupBy("date", "step")
        .agg(
            F.max(user_count).alias("users"),
            value_at_rank("seconds", F.ceil(user_count / 2)).alias("p50_seconds"),
            value_at_rank("seconds", F.ceil(user_count * 9 / 10)).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def funnel_conversion_window(
    events: DataFrame, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each user's funnel progress within ``window`` of their first signup, across dates.

    Greedy matching picks the earliest possible event for every step, so a step matched after the deadline
    has no earlier match, and the conversion window can be applied as a filter afterwards.
    """
    deadline = F.unix_micros(F.get("step_times", 0)) + to_micros(window)
    times_in_window = F.filter("step_times", lambda ts: F.unix_micros(ts) <= deadline)
    return (
        _signup_funnel(events, ["user_id"])
        .withColumn("step_times", times_in_window)
        .select(
            "user_id",
            *(
                F.get("step_times", index).alias(f"{step}_ts")
                for index, step in enumerate(SIGNUP_FUNNEL)
            ),
            F.size("step_times").alias("depth"),
        )
    )


def configured_funnels(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Count the sessions reaching each step of every funnel in ``definitions``, matching all funnels together.

    A definition row has ``funnel_name``, ``step_no``, ``event_type`` and a nullable ``page_prefix``.
    """
    funnel_window = Window.partitionBy("funnel_name").orderBy("step_no")
    steps = materialize(
        definitions.withColumn("depth", F.row_number().over(funnel_window))
    )
    max_depth = steps.agg(F.max("depth")).first()[0] or 1

    session_events = events.where(all_not_null("session_id")).select(
        "session_id", "event_type", "page", "event_ts", "event_id"
    )
    candidates = materialize(
        salted_lookup_join(session_events, steps, ["event_type"], "inner")
        .where(F.isnull("page_prefix") | F.startswith("page", "page_prefix"))
        .select("session_id", "funnel_name", "depth", "event_ts", "event_id")
    )
    conditions = [F.col("depth") == depth for depth in range(1, max_depth + 1)]
    session_counts = (
        match_steps(candidates, ["session_id", "funnel_name"], conditions)
        .select(
            "funnel_name",
            F.explode(F.sequence(F.lit(1), F.size("step_times"))).alias("depth"),
        )
        .groupBy("funnel_name", "depth")
        .agg(F.count("*").alias("session_count"))
    )
    step_rate = F.when(
        F.col("depth") > 1,
        ratio("session_count", F.lag("session_count").over(funnel_window)),
    )
    return (
        steps.join(session_counts, ["funnel_name", "depth"], "left")
        .fillna({"session_count": 0})
        .select("funnel_name", "step_no", "session_count", step_rate.alias("step_rate"))
    )
