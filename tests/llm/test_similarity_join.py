"""Compare the Jaccard similarity join with a brute-force all-pairs reference implementation."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from clickmill.llm import similarity_join
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents_df,
    generate_words,
    build_shingles,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_similarity_join(rows, threshold=Fraction(4, 5), width=5):
    shingle_sets = [
        build_shingles(split_words((text or "").encode().lower().decode()), width)
        for _, text in rows
    ]
    components = [{row} for row in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for row in merged:
                components[row] = merged
    component_ids = [
        min({rows[row][0] for row in members} - {None}, default=None)
        for members in components
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            degrees,
            strict=True,
        )
    )


def make_corpus():
    """Build rows with duplicates, a near-duplicate cluster with outliers, a chain, borderline pairs and a shared passage."""
    rng = random.Random(0)
    base_words = generate_words("family", 120)
    chain_words = generate_words("chain", 200)
    texts = [generate_words("copied", 30)] * 40
    for i in range(70):
        edited = list(base_words)
        for position in rng.sample(range(120), i % 5):
            edited[position] = f"edit{rng.randrange(3)}"
        texts.append(edited)
    texts += [chain_words[start : start + 60] for start in range(0, 140, 5)]
    for size, prefix_size in [(9, 8), (14, 12), (14, 11), (104, 84), (104, 83)]:
        texts += [
            generate_words(f"{size} and {prefix_size}", size)[:length]
            for length in (size, prefix_size)
        ]
    texts += [generate_words("passage", 20) + generate_words(i, i) for i in range(25)]
    texts += [
        text.split()
        for text in ("a b", "A  B", "a b c", "É", "é", "a a a a a", "a a a a a a a")
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (9100, EDGE_CASE_ROWS[-1][1][:-900]),
        (9101, EDGE_CASE_ROWS[0][1]),
    ]


ROWS = make_corpus()


@pytest.mark.parametrize(
    ("boundary", "block_shingles"), [(None, 2**20), (0, 1500), (90, 1500)]
)
def test_components_and_link_counts_are_exact_for_any_size_boundary(
    spark, boundary, block_shingles
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "component_id", "tokens", "first"
    )
    linked_df = similarity_join.link_documents(
        docs_df, count_links=True, boundary=boundary, block_shingles=block_shingles
    )
    assert_same_rows(collect_tuples(linked_df), brute_force_similarity_join(ROWS))


def test_pruning_already_connected_tiles_preserves_components(cluster_like):
    linked_df = similarity_join.link_documents(
        make_documents_df(cluster_like, ROWS), block_shingles=300
    )
    assert_same_rows(
        collect_tuples(linked_df),
        [row[:3] for row in brute_force_similarity_join(ROWS)],
    )


def test_counts_clique_links_without_tile_comparisons(cluster_like, monkeypatch):
    def compare_spy(*args):
        tile_results.append(original_compare(*args))
        return tile_results[-1]

    original_compare = similarity_join._compare
    tile_results = []
    text = " ".join(generate_words("template", 60))
    monkeypatch.setattr(similarity_join, "_compare", compare_spy)
    docs_df = make_documents_df(
        cluster_like, [(doc_id, f"{text} page{doc_id % 90}") for doc_id in range(100)]
    )
    linked_df = similarity_join.link_documents(
        docs_df, count_links=True, block_shingles=500
    )
    assert sorted(collect_tuples(linked_df)) == [
        (doc_id, 57, 0, 99) for doc_id in range(100)
    ]
    assert [result_df.count() for result_df in tile_results] == [0]


def test_link_counts_are_exact_across_clusters_and_at_clique_boundaries(spark):
    words = [f"w{position}" for position in range(140)]
    spans = [
        (start, length)
        for start in (0, 1, 2, 9, 10, 11, 20, 21)
        for length in range(86, 112, 2)
    ]
    rows = [
        (doc_id, " ".join(words[start : start + length]))
        for doc_id, (start, length) in enumerate(spans * 2)
    ][:-30]
    linked_df = similarity_join.link_documents(
        make_documents_df(spark, rows), count_links=True, block_shingles=700
    )
    assert_same_rows(collect_tuples(linked_df), brute_force_similarity_join(rows))


def test_custom_threshold_and_width_with_single_shingle_overlap(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(f"w{rng.randrange(60)}" for _ in range(rng.randint(1, 7))))
        for doc_id in range(150)
    ]
    linked_df = similarity_join.link_documents(
        make_documents_df(spark, rows), 0.5, width=1, count_links=True, boundary=5
    )
    assert_same_rows(
        collect_tuples(linked_df), brute_force_similarity_join(rows, Fraction(1, 2), 1)
    )


@pytest.mark.parametrize(
    ("longest_lists", "boundary"),
    [([2, 2, 2], 0), ([900, 2, 2], 11), ([900, 900, 900], 31)],
)
def test_size_boundary_prefers_subsets_when_posting_lists_cost_more(
    spark, longest_lists, boundary
):
    ordered_df = make_df(
        spark, size=[10, 30, 1000], prefix=[3, 7, 201], longest_list=longest_lists
    )
    assert similarity_join.choose_size_boundary(ordered_df) == boundary


def test_deduplication_keeps_one_row_per_component(spark):
    near_duplicate = f"{EDGE_CASE_ROWS[6][1]} more"
    rows = [
        *EDGE_CASE_ROWS,
        (9200, near_duplicate),
        (9201, near_duplicate),
        (1, EDGE_CASE_ROWS[0][1]),
        (2, EDGE_CASE_ROWS[8][1]),
    ]
    deduplicated_df = similarity_join.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "keeper")
    )
    dropped_rows = {
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[8],
        (9200, near_duplicate),
        (9201, near_duplicate),
    }
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        list(set(rows) - dropped_rows),
    )
    assert_preserves_extra_columns(deduplicated_df)


def test_empty_input_yields_no_components(spark):
    assert similarity_join.link_documents(make_documents_df(spark, [])).isEmpty()
