"""Graph algorithms implemented with joins and aggregations.

``nodes`` has the string column ``node``; ``edges`` has ``source``, ``target`` and, if weighted, ``weight``.
Iterative algorithms materialize their state to truncate lineage and to recover from executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.skew import HotKeys, with_group_aggregates
from clickmill.sources.scratch import materialize

_STEPS_PER_PASS = 8


def _propagate(
    hot_keys: HotKeys,
    edges: DataFrame,
    state: DataFrame,
    agg_expr: Column,
    iterations: int,
) -> DataFrame:
    """In each iteration, send every source's ``value`` along its edges and apply ``agg_expr`` per target."""
    for _ in range(iterations):
        state = (
            hot_keys.join(edges, state, "inner")
            .groupBy("target")
            .agg(agg_expr)
            .toDF("source", "value")
        )
    return state


def with_normalized_weights(edges: DataFrame) -> DataFrame:
    """Add each edge's ``share`` of its source's total outgoing weight. Expects materialized edges."""
    totals = with_group_aggregates(edges, ["source"], leaving=F.sum("weight"))
    return totals.selectExpr("source", "target", "weight", "weight / leaving AS share")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``, iterating until the relative L1 change is below ``tolerance``.

    Teleportation is modelled as a virtual node with edges to and from every node. Each iteration is then a
    single join and sum that handles dangling nodes and conserves mass. Initial ranks are proportional to
    the nodes' positive ``weight``, which can speed up convergence and does not affect the result.
    """
    teleport_node = F.lit("")

    def prefix_node_id(name: str) -> Column:
        return F.concat(F.lit(">"), name)

    normalized_edges = materialize(with_normalized_weights(materialize(edges)))
    node_count, total_weight = nodes.selectExpr(
        "greatest(count(*), 1)", "zeroifnull(sum(weight))"
    ).first()
    flagged_nodes = nodes.join(
        normalized_edges.selectExpr("source AS node", "true AS linked").distinct(),
        "node",
        "left",
    )
    one_row = nodes.sparkSession.range(0, 1, numPartitions=1)
    # The teleport node has a self-loop with probability 0.5. This preserves the relative ranks of the
    # real nodes and prevents oscillation when most of them are dangling.
    transitions = materialize(
        normalized_edges.select(
            prefix_node_id("source"), prefix_node_id("target"), F.col("share") * damping
        )
        .union(
            flagged_nodes.select(
                prefix_node_id("node"),
                teleport_node,
                F.when(F.col("linked"), 1 - damping).otherwise(1.0),
            )
        )
        .union(
            nodes.select(teleport_node, prefix_node_id("node"), F.lit(0.5 / node_count))
        )
        .union(one_row.select(teleport_node, teleport_node, F.lit(0.5)))
        .toDF("source", "target", "share")
    )
    hot_keys = HotKeys.of(transitions, ["source"])
    incoming_rank = F.expr("sum(value * share)")
    ranks = nodes.select(
        prefix_node_id("node").alias("source"), F.expr("double(weight) AS value")
    ).union(one_row.select(teleport_node, F.lit(2 * (1 - damping) * total_weight)))
    while True:
        residual, real_node_mass = (
            _propagate(hot_keys, transitions, ranks, incoming_rank, 1)
            .selectExpr("source", "value AS change", "0D AS held")
            .union(ranks.selectExpr("source", "-value", "value"))
            .groupBy("source")
            .agg(F.abs(F.sum("change")).alias("change"), F.sum("held").alias("held"))
            .agg(
                F.sum("change"),
                F.sum(F.when(F.col("source") != teleport_node, F.col("held"))),
            )
            .first()
        )
        if not real_node_mass or residual < tolerance * real_node_mass:
            score = F.col("value") / F.lit(real_node_mass or 1.0)
            return ranks.where(F.col("source") != teleport_node).select(
                F.expr("substr(source, 2) AS node"), score.alias("score")
            )
        ranks = materialize(
            _propagate(hot_keys, transitions, ranks, incoming_rank, _STEPS_PER_PASS)
        )


def shortest_paths(goals: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` and the ``next_node`` (smallest on ties) for each node that can reach a goal.

    Runs a multi-source breadth-first search from the goals over the reversed edges, one hop per iteration,
    until the maximum distance found is less than the search depth.
    """
    reversed_edges = materialize(
        edges.selectExpr("target AS source", "source AS target", "1 AS length").union(
            goals.selectExpr("node", "node", "0")
        )
    )
    hot_keys = HotKeys.of(reversed_edges, ["source"])
    min_distance = F.expr("min(value + length)")
    distances = goals.selectExpr("node AS source", "0 AS value")
    search_depth = max_distance = 0
    while max_distance == search_depth:
        distances = materialize(
            _propagate(
                hot_keys, reversed_edges, distances, min_distance, _STEPS_PER_PASS
            )
        )
        search_depth += _STEPS_PER_PASS
        max_distance = distances.agg(F.max("value")).first()[0]
    return (
        hot_keys.join(reversed_edges, distances, "inner")
        .groupBy("target")
        .agg(F.expr("min(struct(value + length AS steps, source)) AS best"))
        .selectExpr(
            "target AS node",
            "best.steps",
            "CASE WHEN best.steps > 0 THEN best.source END AS next_node",
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = F.struct("source", "target")
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return (
        edges.where("source != target")
        .select(F.inline(F.array(forward_edge, reverse_edge)))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected ``component`` label to each ``node`` that shares an edge with another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of its
    neighbourhood with the smallest hash. Each round removes a constant fraction of the nodes, so even a long
    chain needs only O(log n) rounds, and a hub costs one salted join instead of enumerating all its pairs.
    In alternate rounds a node cannot be its own representative, which merges all the leaves of a hub at once.
    """
    edges = materialize(_symmetrize_edges(edges))
    rounds = []
    while edge_count := edges.count():
        endpoints = [
            F.expr(f"struct(xxhash64({len(rounds)}, {name}), {name} AS node)")
            for name in ("source", "target")
        ]
        candidate = F.least(*endpoints) if len(rounds) % 2 else endpoints[1]
        representatives = materialize(
            edges.groupBy("source").agg(F.min(candidate)["node"].alias("merged"))
        )
        rounds.append((representatives, edge_count))
        # Edges are symmetric, so the source and target columns have the same hot keys.
        hot_keys = HotKeys.of(edges, ["source"], edge_count)
        for _ in endpoints:
            edges = (
                hot_keys.join(edges, representatives, "inner")
                .selectExpr("target AS source", "merged AS target")
                .distinct()
            )
        edges = materialize(edges.where("source != target"))

    labels = edges.toDF("merged", "component")
    for representatives, edge_count in reversed(rounds):
        labelled = HotKeys.of(representatives, ["merged"], edge_count).join(
            representatives, labels, "left"
        )
        labels = labelled.selectExpr(
            "source AS merged", "coalesce(component, merged) AS component"
        )
    return labels.toDF("node", "component")
