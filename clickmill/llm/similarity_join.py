"""An exact Jaccard self-join of word shingle sets, using the size-aware method of Deng, Tao and Li (2018).

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Prune sets with too many unique shingles to match any other set. This removes most of a corpus.
3. Sort the remaining sets' shingles by ascending frequency. Two similar sets must then overlap in their prefixes.
4. Generate signatures: two-element subsets of the prefix for small sets, inverted list entries for large sets.
   The size boundary between small and large is chosen to minimize the estimated cost.
5. Group sets that share a signature, split the groups into bounded-size tiles and verify them exactly. A tile returns
   its connected components and per-set link counts, so no stage materializes all pairs of a group.
6. In a large cluster of near-duplicates, the sets close to the centroid provably form a clique, whose links are
   counted without pairwise comparison.

Every filter is a bound that similar sets provably satisfy; only a 64-bit shingle hash collision could change a link.
"""

from fractions import Fraction
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm import tiles, words
from clickmill.llm.ragged import Ragged
from clickmill.llm.runtime import (
    make_batch_udf,
    materialize_and_release,
    row_key,
    temp_column_name,
    with_struct_fields,
)
from clickmill.llm.sieve import might_contain
from clickmill.operators.graphs import connected_components
from clickmill.operators.skew import salted_lookup_join, with_group_aggregates
from clickmill.sources.scratch import materialize

MIN_SIMILARITY = 0.8

# Target shingles per block. Each set also has a minimum load, which caps a block at about 512 sets.
BLOCK_SHINGLES = 2**20
_SETS_PER_BLOCK = 512

# Beyond the maximum number of unshared shingles, the prefilter reads one extra for every this many in the set.
_SCREEN_SURPLUS = 10
# Approximate cost of comparing two sets in a tile, relative to shuffling and joining one row.
_COMPARISON_COST = 1 / 32


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return words.hash_shingles(words.hash_words(texts), width).as_sets()


def _min_overlap(size: str, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share with another to reach the threshold."""
    return F.expr(
        f"({size} * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _build_sketches(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return each document's ``key`` with the ``digest``, ``size`` and ``lowest`` hashes of its shingle set."""

    def sketch_batch(texts: pa.Array) -> tuple:
        sets = _shingle_sets(texts, width)
        sizes = sets.sizes
        max_unshared = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        lowest = sets.heads(
            np.minimum(sizes, max_unshared + -(-sizes // _SCREEN_SURPLUS))
        )
        return (
            [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
            sizes,
            lowest.to_arrow(),
        )

    sketch_udf = make_batch_udf(
        docs.sparkSession, "digest binary, size long, lowest array<long>", sketch_batch
    )
    return materialize(
        with_struct_fields(
            docs.select(row_key().alias("key"), "text"), sketch_udf("text")
        ).drop("text")
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a ``set_id``, its ``first`` document key and its number of ``copies``."""
    by_set = sketches.where("size > 0").groupBy("digest", "size")
    sets = by_set.agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    return materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))


def _filter_candidates(
    sketches: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune sets that cannot link to any other set.

    Two linked sets share at least as many ``lowest`` hashes as the smaller set's sketch has surplus hashes. A set is
    pruned if fewer of its hashes occur in other sketches. Counting them needs no self-join or inverted lists.
    """
    owner = F.xxhash64("digest").alias("owner")
    unshared_counts = (
        sketches.select(owner, F.explode("lowest").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    min_overlap = _min_overlap("size", threshold)
    sketch_size = F.least(
        "size", F.col("size") - min_overlap + F.ceil(F.col("size") / _SCREEN_SURPLUS)
    )
    # Sets whose owner hashes collide are filtered as one, which can only add false positives.
    shared_count = F.sum(sketch_size).over(Window.partitionBy("owner")) - F.zeroifnull(
        "unshared"
    )
    with_counts = (
        sets.select("*", owner)
        .join(unshared_counts, "owner", "left")
        .withColumn("shared", shared_count)
    )
    candidates = with_counts.where(
        F.col("shared") >= F.ceil(min_overlap / _SCREEN_SURPLUS)
    )
    return materialize_and_release(
        candidates.select("set_id", "size", "copies", "first")
    )


def _order_tokens_by_frequency(
    docs: DataFrame, candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Attach each candidate's shared ``tokens``, rarest first, and drop candidates with too few to link.

    Any linked set shares one of the first ``prefix`` tokens. ``longest_list`` is the number of sets that contain the
    last, and most frequent, of these tokens.
    """
    shingle_udf = make_batch_udf(
        docs.sparkSession,
        "tokens array<long>",
        lambda texts: [_shingle_sets(texts, width).to_arrow()],
    )
    prefiltered = docs.select(row_key().alias("first"), "text").where(
        might_contain(candidates, "first")
    )
    # Numeric join keys, unlike the struct, let the join reuse the deduplication shuffle.
    join_keys = {
        "id_hash": F.xxhash64("first.doc_id"),
        "text_hash": F.col("first.text_hash"),
    }
    deduplicated = prefiltered.withColumns(join_keys).dropDuplicates(list(join_keys))
    texts = deduplicated.join(
        candidates.withColumns(join_keys).select(*join_keys, "set_id"), list(join_keys)
    )
    full_sets = materialize_and_release(
        with_struct_fields(texts, shingle_udf("text")).select("set_id", "tokens")
    )
    postings = full_sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = postings.groupBy("token").count().where("count > 1")
    ranked = (
        salted_lookup_join(postings, frequencies, ["token"], "inner")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ranked"))
    )
    return materialize_and_release(
        ranked.join(candidates.drop("first"), "set_id")
        .withColumn(
            "prefix",
            (F.size("ranked") - _min_overlap("size", threshold) + 1).cast("int"),
        )
        .where("prefix > 0")
        .selectExpr(
            "*", "ranked.token AS tokens", "ranked[prefix - 1].count AS longest_list"
        )
        .drop("ranked")
    )


def choose_size_boundary(ordered_sets: DataFrame) -> int:
    """Return the size at which a set counts as large, chosen to minimize the total estimated cost.

    Subsets generate rows quadratic in the prefix length, but avoid pairing sets that only share a common phrase.
    Inverted lists cost one row per prefix token, plus a comparison with every other set in those lists.
    """
    size_buckets = sorted(
        ordered_sets.groupBy(F.floor(4 * F.log2("size")))
        .agg(
            F.max("size").alias("largest"),
            F.sum(F.expr("prefix * (prefix + 1D) / 2")).alias("subsets"),
            F.sum(F.col("prefix") + F.col("longest_list") * _COMPARISON_COST).alias(
                "lists"
            ),
        )
        .collect()
    )
    extra_costs = accumulate(
        (bucket.subsets - bucket.lists for bucket in size_buckets), initial=0
    )
    return min(
        zip(
            extra_costs,
            [0, *(bucket.largest + 1 for bucket in size_buckets)],
            strict=True,
        )
    )[1]


def _generate_signatures(
    ordered_sets: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Generate signatures such that any two linked sets share at least one.

    ``at_most`` bounds the overlap of two sets for which this is the first shared signature. Small sets that could
    match a large set are also added to the inverted lists, but a list is only used if it has a large set (``opens``).
    """
    sets = ordered_sets.withColumn("held", F.size("tokens"))
    token_signatures = (
        sets.where(
            F.col("size") * threshold.denominator >= boundary * threshold.numerator
        )
        .selectExpr(
            "set_id",
            "size",
            "held",
            "posexplode(slice(tokens, 1, prefix)) AS (i, signature)",
        )
        .selectExpr(
            "set_id",
            "size",
            "held",
            "signature",
            "held - i AS at_most",
            f"size >= {boundary} AS opens",
        )
    )
    # Append a common sentinel token so that sets that can link on a single shingle still get a subset.
    subset_signatures = (
        sets.where(F.col("size") < boundary)
        .selectExpr(
            "set_id",
            "size",
            "held",
            "slice(array_append(tokens, 0L), 1, prefix + 1) AS head",
        )
        .selectExpr("*", "posexplode(head) AS (j, second)")
        .selectExpr("*", "explode(slice(head, 1, j)) AS first")
        .selectExpr(
            "set_id", "size", "held", "xxhash64(first, second)", "held - j + 1", "true"
        )
    )
    return token_signatures.union(subset_signatures)


def _build_candidate_groups(
    signatures: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Assign sets to groups so that any two linked sets share one. ``load`` is the fraction of a block a set fills.

    Signatures with the same minimum set id form one group. Near-duplicates share hundreds of signatures but few groups.
    """
    signature_groups = (
        signatures.groupBy("signature")
        .agg(
            F.min("set_id").alias("group"),
            F.min("size").alias("smallest"),
            F.expr("count(*) > 1 AND any(opens) AS used"),
        )
        .where("used")
    )
    can_link = F.col("at_most").cast("long") * (
        threshold.numerator + threshold.denominator
    ) >= ((F.col("size") + F.col("smallest")) * threshold.numerator)
    load = F.least(
        F.greatest(F.col("held") / block_shingles, F.lit(1 / _SETS_PER_BLOCK)),
        F.lit(1.0),
    )
    members = salted_lookup_join(
        signatures, signature_groups, ["signature"], "inner"
    ).where(can_link)
    return materialize_and_release(
        members.select("group", "set_id", load.alias("load")).distinct()
    )


def _compare(
    members: DataFrame,
    ordered_sets: DataFrame,
    threshold: Fraction,
    only_neighbours: bool = False,
) -> DataFrame:
    """Split each group into blocks and compare each pair of blocks as one tile.

    With ``only_neighbours``, a block is compared only with itself and adjacent blocks. ``settled`` members of a group
    are known to be connected, so they go into separate blocks that are not compared with each other. The caller must
    count links between sets in the same ``clique``.
    """
    block_counts = members.groupBy("group").agg(
        F.count("*").alias("sets"),
        F.ceil(F.sum(F.expr("if(settled, 0, load)"))).alias("open_blocks"),
        F.ceil(F.sum(F.expr("if(settled, load, 0)"))).alias("settled_blocks"),
    )
    hash_expr = "xxhash64(set_id, group)"
    block_expr = f"if(settled, open_blocks + pmod({hash_expr}, settled_blocks), pmod({hash_expr}, open_blocks))"
    partners_expr = "sequence(0L, open_blocks + if(settled, 0, settled_blocks) - 1)"
    if only_neighbours:
        partners_expr = (
            "sequence(greatest(block - 1, 0), least(block + 1, open_blocks - 1))"
        )
    block_assignments = (
        salted_lookup_join(
            members,
            materialize(block_counts.where("sets > 1 AND open_blocks > 0")),
            ["group"],
            "inner",
        )
        .withColumn("block", F.expr(block_expr))
        .groupBy("set_id", "clique")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(group, block, settled, open_blocks, settled_blocks))) AS places"
            )
        )
    )
    return materialize_and_release(
        block_assignments.join(ordered_sets, "set_id")
        .selectExpr("*", "inline(places)")
        .selectExpr(
            "*", "filter(places.group, other -> other < group) AS earlier_groups"
        )
        .selectExpr("*", f"explode({partners_expr}) AS partner")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "group",
            "low",
            "high",
            "block",
            "set_id",
            "clique",
            "size",
            "copies",
            "tokens",
            "earlier_groups",
        )
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: tiles.compare_tile(tile, threshold), tiles.RESULT_SCHEMA
        )
    )


def _label_components(matches: DataFrame) -> DataFrame:
    labels = connected_components(
        matches.selectExpr("set_id AS source", "root AS target")
    )
    return materialize(labels.withColumnRenamed("node", "set_id"))


def _find_large_groups(members: DataFrame) -> DataFrame:
    return materialize(
        members.groupBy("group")
        .agg(F.sum("load").alias("blocks"))
        .where("blocks > 1.5")
    )


def _mark_settled(members: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Left-join ``label`` onto the members and mark those with their group's most frequent label as ``settled``."""
    labelled = materialize(
        members.join(labels.select("set_id", label), "set_id", "left")
    )
    label_counts = labelled.dropna(subset=label).groupBy("group", label).count()
    top_labels = label_counts.groupBy("group").agg(
        F.max(F.struct("count", label))[label].alias("largest")
    )
    is_settled = F.expr(f"({label} = largest) IS TRUE")
    return materialize(
        salted_lookup_join(labelled, top_labels, ["group"]).withColumn(
            "settled", is_settled
        )
    )


def _mark_unsettled(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"settled": F.lit(False), "clique": F.lit(None).cast("long")}
    )


def _connect_components(
    members: DataFrame, ordered_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find enough links to recover the connected components, skipping most comparisons within large clusters.

    Adjacent blocks are compared first, which fully covers groups of up to two blocks. In a larger group, members of
    the largest component are then marked as settled, and only the rest are compared with the whole group.
    """
    members, large_groups = _mark_unsettled(members), _find_large_groups(members)
    matches = _compare(members, ordered_sets, threshold, only_neighbours=True)
    if large_groups.isEmpty():
        return matches
    marked = _mark_settled(
        salted_lookup_join(members, large_groups, ["group"], "semi"),
        _label_components(matches),
        "component",
    )
    return matches.union(_compare(marked, ordered_sets, threshold))


def _find_cliques(
    members: DataFrame,
    large_groups: DataFrame,
    ordered_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets in ``large_groups`` that provably belong to a ``clique`` of pairwise linked sets.

    Sets are clustered by their largest group. A cluster's centroid ``C`` holds the tokens found in a majority of its
    sets, so it is less than twice the average set size. Sets with ``a`` and ``b`` centroid tokens share at least
    ``a + b - |C|``, so two sets link if each contributes its half of the overlap required for their sizes.
    """
    largest_group = F.max(F.struct("blocks", "group"))["group"].alias("clique")
    assignments = materialize(
        salted_lookup_join(members, large_groups, ["group"], "inner")
        .groupBy("set_id")
        .agg(largest_group)
    )
    clusters = materialize_and_release(
        with_group_aggregates(assignments, ["clique"], sets=F.count("*")).join(
            ordered_sets, "set_id"
        )
    )
    by_token = clusters.select(
        "clique", "sets", F.explode("tokens").alias("token")
    ).groupBy("clique", "sets", "token")
    centroids = (
        by_token.count()
        .where("2 * count > sets")
        .groupBy("clique")
        .agg(F.collect_list("token").alias("centre"))
    )
    contribution = F.expr("2L * size(array_intersect(tokens, centre)) - size(centre)")
    is_close = contribution * (
        threshold.numerator + threshold.denominator
    ) >= 2 * threshold.numerator * F.col("size")
    cliques = salted_lookup_join(
        clusters, materialize_and_release(centroids), ["clique"], "inner"
    ).where(is_close)
    return materialize_and_release(cliques.select("set_id", "clique", "copies"))


def _count_links(
    members: DataFrame, ordered_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count all links, deriving those within a clique from its size and comparing tiles for the rest."""
    large_groups = _find_large_groups(members)
    if large_groups.isEmpty():
        return _compare(_mark_unsettled(members), ordered_sets, threshold)
    cliques = _find_cliques(members, large_groups, ordered_sets, threshold)
    totals = with_group_aggregates(
        cliques, ["clique"], root=F.min("set_id"), documents=F.sum("copies")
    )
    clique_links = totals.selectExpr("set_id", "root", "documents - copies AS links")
    return clique_links.union(
        _compare(_mark_settled(members, cliques, "clique"), ordered_sets, threshold)
    )


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    width: int,
    count_links: bool,
    boundary: int | None,
    block_shingles: int,
) -> DataFrame:
    """Return each document's ``key``, ``size``, ``keeper`` (the smallest key in its component) and ``links``."""
    ratio = words.as_fraction(threshold)
    sketches = _build_sketches(docs, ratio, width)
    sets = _deduplicate_sets(sketches)
    ordered_sets = _order_tokens_by_frequency(
        docs, _filter_candidates(sketches, sets, ratio), ratio, width
    )
    signatures = _generate_signatures(
        ordered_sets,
        choose_size_boundary(ordered_sets) if boundary is None else boundary,
        ratio,
    )
    members = _build_candidate_groups(signatures, ratio, block_shingles)
    matches = (_count_links if count_links else _connect_components)(
        members, ordered_sets, ratio
    )

    labelled = materialize(
        sets.join(_label_components(matches), "set_id", "left")
        .join(
            matches.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .selectExpr(
            "digest", "first", "component", "copies - 1 + zeroifnull(links) AS links"
        )
    )
    canonical_keys = (
        labelled.where(F.isnotnull("component"))
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    linked = salted_lookup_join(
        labelled.dropna(subset="component"), canonical_keys, ["component"]
    ).select("digest", "keeper", "links")
    exact_duplicates = labelled.where("component IS NULL AND links > 0").select(
        "digest", "first", "links"
    )
    return salted_lookup_join(
        sketches.drop("lowest"), linked.union(exact_duplicates), ["digest"]
    ).select(
        "key",
        "size",
        F.coalesce("keeper", "key").alias("keeper"),
        F.zeroifnull("links").alias("links"),
    )


def link_documents(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = words.SHINGLE_WORDS,
    count_links: bool = False,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds the distinct ``width``-word shingles of its full ``text``, with ASCII letters lowercased.
    A shorter text yields one shingle. Two documents link if their Jaccard similarity is at least ``threshold``. A text
    that is null or has no words has no links. Every row is a document, even if its id is duplicated or null; a
    component with only null ids has a null id. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This compares members of a large
    cluster that are far from its centroid with the whole cluster, whereas components alone need few tiles. ``boundary``
    overrides the cost-based size boundary and ``block_shingles`` sets the tile size; neither changes the result.
    """
    clusters = _cluster_documents(
        docs, threshold, width, count_links, boundary, block_shingles
    )
    columns = ["key.doc_id", "size AS n_shingles", "keeper.doc_id AS component_id"]
    return clusters.selectExpr(*columns, *(["links AS n_links"] if count_links else []))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = MIN_SIMILARITY, width: int = words.SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each ``link_documents`` component, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    candidate_col = temp_column_name()
    duplicate_keys = materialize(
        _cluster_documents(docs, threshold, width, False, None, BLOCK_SHINGLES)
        .groupBy(F.col("key").alias(key_col), F.expr("key = keeper").alias(keep_col))
        .count()
        .where(~F.col(keep_col) | (F.col("count") > 1))
        .drop("count")
    )
    keyed = with_struct_fields(
        docs.withColumn(key_col, row_key()),
        F.struct(might_contain(duplicate_keys, key_col).alias(candidate_col)),
    )
    parts = [
        keyed.where(~F.col(candidate_col)),
        keyed.where(candidate_col).join(duplicate_keys, key_col, "anti"),
    ]
    if not (tied_keys := duplicate_keys.where(keep_col)).isEmpty():
        parts.append(
            keyed.where(candidate_col)
            .join(tied_keys, key_col, "semi")
            .dropDuplicates([key_col])
        )
    return reduce(
        DataFrame.union, (part.drop(key_col, candidate_col) for part in parts)
    )
