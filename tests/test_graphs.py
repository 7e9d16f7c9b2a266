"""Tests comparing graph algorithms and Markov attribution with reference solutions."""

from itertools import pairwise

import numpy as np
import pytest

from clickmill.operators import graphs, markov
from clickmill.plans import navigation, navigation_sql
from clickmill.plans.inputs_sql import IS_VIEW, CLEANING_CTES
from tests.support import assert_same_rows, make_df, sql, collect_tuples


def make_edges_df(spark, weights):
    sources, targets = zip(*weights, strict=True)
    return make_df(spark, source=sources, target=targets, weight=list(weights.values()))


def transition_matrix(states, weights):
    """Return transition probabilities from ``states[i]`` in row ``i``, or zeros if it has no outgoing edges."""
    state_index = {state: i for i, state in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for (source, target), weight in weights.items():
        counts[state_index[source], state_index[target]] = weight
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def reference_page_rank(nodes, weights):
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix(nodes, weights).T,
        np.ones(len(nodes)),
    )
    return dict(zip(nodes, ranks / ranks.sum(), strict=True))


def reference_absorption_probability(weights, start, goal, removed_state=None):
    states = list({start, goal, *(state for edge in weights for state in edge)})
    transitions = transition_matrix(states, weights) * [
        state != removed_state for state in states
    ]
    return float(
        np.linalg.inv(np.eye(len(states)) - transitions)[
            states.index(start), states.index(goal)
        ]
    )


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir", "empty_dir"])
def test_page_importance_matches_stationary_distribution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    views = dict(
        sql(
            data_dir,
            f"WITH {CLEANING_CTES} SELECT page, count(*) FROM kept WHERE {IS_VIEW} GROUP BY 1",
        ).fetchall()
    )
    weights = {
        row[:2]: row[2]
        for row in sql(data_dir, navigation_sql.PAGE_TRANSITIONS).fetchall()
    }
    expected = [
        (page, views[page], float(score))
        for page, score in reference_page_rank(list(views), weights).items()
    ]
    assert_same_rows(
        collect_tuples(navigation.page_importance(spark, data_dir)), expected
    )


def test_page_rank_is_independent_of_initial_weights(cluster_like):
    nodes = ["", "hub", "dead end", "alone", *"abcd"]
    weights = {
        ("", "hub"): 9,
        ("hub", ""): 1,
        ("hub", "hub"): 2,
        ("hub", "dead end"): 3,
        ("a", "b"): 1,
    }
    edges_df = make_edges_df(cluster_like, weights)
    scores_df = graphs.page_rank(
        make_df(cluster_like, node=nodes, weight=[1, 1, 1, 90, 2, 3, 4, 5]), edges_df
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_page_rank(nodes, weights), abs=1e-9
    )


def test_shortest_paths_have_no_length_limit(cluster_like):
    chain = [f"n{i:02}" for i in range(18)]
    weights = dict.fromkeys(
        [*pairwise(chain[::-1]), ("n00", "dead end"), ("n01", "n01"), ("n03", "n09")], 1
    )
    paths_df = graphs.shortest_paths(
        make_df(cluster_like, node=["n00"]), make_edges_df(cluster_like, weights)
    )
    assert sorted(collect_tuples(paths_df)) == list(
        zip(chain, range(18), [None, *chain[:-1]], strict=True)
    )


def test_connected_components_handles_long_chains_and_hubs(cluster_like):
    chain, spokes = (
        [f"{prefix}{i}" for i in range(100)] for prefix in ("chain", "spoke")
    )
    weights = dict.fromkeys(
        [*pairwise(chain), *(("hub", spoke) for spoke in spokes), ("", "pair")], 1
    )
    labels = dict(
        collect_tuples(
            graphs.connected_components(make_edges_df(cluster_like, weights))
        )
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {
        frozenset(chain),
        frozenset(["hub", *spokes]),
        frozenset(["", "pair"]),
    }


def test_removal_effects_match_reference_for_chain_with_cycles(spark):
    weights = {
        ("in", "a"): 3,
        ("in", "b"): 1,
        ("a", "a"): 9,
        ("a", "b"): 1,
        ("b", "a"): 1,
    }
    weights |= {("a", "goal"): 4, ("b", "goal"): 2, ("b", "out"): 7}
    effects_df = markov.removal_effects(make_edges_df(spark, weights), "in", "goal")
    baseline = reference_absorption_probability(weights, "in", "goal")
    expected = [
        (
            state,
            baseline,
            reference_absorption_probability(weights, "in", "goal", state),
        )
        for state in "ab"
    ]
    assert_same_rows(collect_tuples(effects_df.where("state IN ('a', 'b')")), expected)
