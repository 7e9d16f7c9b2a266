"""Removal effects: how much each state of an absorbing Markov chain contributes to reaching a goal.

Let ``V`` be the fundamental matrix, where ``V[i, j]`` is the expected number of visits to ``j`` starting from ``i``.
A walk reaches the goal with probability ``V[start, goal]`` and visits state ``s`` with probability
``V[start, s] / V[s, s]``. One matrix therefore covers all states, without solving the chain again for each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.graphs import with_normalized_weights
from clickmill.operators.skew import salted_many_to_many_join
from clickmill.sources.scratch import materialize

_PROBABILITY_TOLERANCE = 1e-15


def _sum_entries(entries: DataFrame) -> DataFrame:
    return materialize(
        entries.groupBy("source", "target").agg(F.sum("share").alias("share"))
    )


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = salted_many_to_many_join(
        left.toDF("source", "via", "before"),
        right.toDF("via", "target", "after"),
        ["via"],
    )
    return joined.select(
        "source", "target", (F.col("before") * F.col("after")).alias("share")
    )


def _expected_visits(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the fundamental matrix, repeatedly squaring the transition matrix until its entries are negligible."""
    visits = _sum_entries(
        states.select("state", "state", F.lit(1.0)).toDF("source", "target", "share")
    )
    matrix_power = materialize(transitions)
    while not matrix_power.where(F.col("share") > _PROBABILITY_TOLERANCE).isEmpty():
        visits = _sum_entries(visits.union(_multiply_matrices(visits, matrix_power)))
        matrix_power = _sum_entries(_multiply_matrices(matrix_power, matrix_power))
    return visits


def removal_effects(edges: DataFrame, start: str, goal: str) -> DataFrame:
    """Compute ``base_probability`` and ``probability_without`` each ``state`` from materialized weighted edges."""
    # Self-loops affect when a state is reached, but not the probability of reaching it.
    transitions = with_normalized_weights(edges.where("source != target")).drop(
        "weight"
    )
    states = edges.select(
        F.explode(F.array("source", "target")).alias("state")
    ).distinct()
    visits = _expected_visits(transitions, states)

    source, target = F.col("source"), F.col("target")
    from_start = visits.where(source == start).select(
        target.alias("state"), F.col("share").alias("arrivals")
    )
    diagonal = visits.where(source == target).select(
        source.alias("state"), F.col("share").alias("returns")
    )
    to_goal = visits.where(target == goal).select(
        source.alias("state"), F.col("share").alias("onwards")
    )
    base_probability = (
        to_goal.where(F.col("state") == start).agg(F.max("onwards")).first()[0] or 0.0
    )
    probability_via_state = (
        F.col("arrivals") / F.col("returns") * F.coalesce("onwards", F.lit(0.0))
    )
    return (
        from_start.join(diagonal, "state")
        .join(to_goal, "state", "left")
        .select(
            "state",
            F.lit(base_probability).alias("base_probability"),
            F.greatest(base_probability - probability_via_state, F.lit(0.0)).alias(
                "probability_without"
            ),
        )
    )
