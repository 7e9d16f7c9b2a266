"""Product recommendations from an item-based nearest-neighbour model.

Two products are similar when users interact with them in close succession. This generates a fixed number of
co-occurrence pairs per interaction, whereas pairing all of a user's products would be quadratic.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, is_interaction
from clickmill.operators.ranks import top_k_per_group
from clickmill.operators.skew import HotKeys, salted_lookup_join
from clickmill.operators.timeline import Timeline, next_value, row_number
from clickmill.session import get_task_count
from clickmill.sources.scratch import materialize

# Added to a product's user count when normalizing co-occurrences, to down-weight scores with low support.
_SHRINKAGE = 3


def _find_nearest_neighbours(
    interactions: DataFrame, catalogue: DataFrame, k: int, window_size: int
) -> DataFrame:
    """Return each product's ``k`` most similar products as ``candidate``, with a similarity ``score``."""
    timeline = Timeline.of(interactions, ["user_id"], ["first_ts", "product_id"])
    lead_cols = [f"after_{offset}" for offset in range(1, window_size + 1)]
    for source_col, lead_col in pairwise(["product_id", *lead_cols]):
        timeline = timeline.add(**{lead_col: next_value(F.col(source_col))})
    pairs = timeline.rows.select(
        "product_id", F.explode(F.array_compact(F.array(*lead_cols))).alias("candidate")
    )
    swapped = F.struct(
        F.col("candidate").alias("product_id"), F.col("product_id").alias("candidate")
    )
    pair_counts = (
        pairs.select(F.inline(F.array(F.struct(*pairs.columns), swapped)))
        .groupBy(*pairs.columns)
        .count()
    )
    neighbours = top_k_per_group(
        pair_counts, ["product_id"], [F.desc("count"), "candidate"], k, "closeness"
    )
    # Decimal sums are order-independent, which keeps the ranking deterministic.
    score = F.expr(f"cast(count / (users + {_SHRINKAGE}) AS decimal(8, 6)) AS score")
    return neighbours.join(catalogue, "product_id").select(
        "product_id", "candidate", score
    )


def recommend_products(
    events: DataFrame,
    cutoff: date,
    top_n: int = 10,
    num_neighbours: int = 20,
    window_size: int = 2,
) -> DataFrame:
    """Recommend ``top_n`` unseen products to each user with clicks or purchases before ``cutoff``.

    Candidates are scored by similarity to the products in the user's history. Remaining slots are filled by
    popularity, so a list is short only when the catalogue is exhausted. The model pairs each product with the next
    ``window_size`` products in a user's history and keeps its ``num_neighbours`` most frequent pairs.
    """
    interactions = materialize(
        events.where(
            is_interaction() & all_not_null("user_id") & (F.col("date") < cutoff)
        )
        .groupBy("user_id", "product_id")
        .agg(F.min("event_ts").alias("first_ts"))
    )
    catalogue = materialize(
        interactions.groupBy("product_id").agg(F.count("*").alias("users"))
    )
    popularity_ranks = (
        Timeline.of(catalogue, [], [-F.col("users"), "product_id"])
        .add(place=row_number())
        .rows
    )

    # Spark sizes tasks by input bytes, but here each input row fans out into many candidates.
    history_sizes = materialize(interactions.groupBy("user_id").count())
    num_partitions = get_task_count(
        events.sparkSession,
        interactions.count() * (num_neighbours + 2) + history_sizes.count() * top_n,
    )

    model = materialize(
        _find_nearest_neighbours(interactions, catalogue, num_neighbours, window_size)
    )
    user_products = interactions.select("user_id", "product_id").repartition(
        num_partitions, "user_id", "product_id"
    )
    similar = HotKeys.of(interactions, ["product_id"]).join(
        user_products, model, "inner"
    )
    # Taking history size + top_n ranks leaves enough unseen products even if the user has seen the most popular ones.
    users = history_sizes.repartition(num_partitions, "user_id")
    user_ranks = users.selectExpr(
        "user_id", f"explode(sequence(1, count + {top_n})) AS place"
    )
    # Without the hint, Spark estimates the exploded user_ranks to be as small as users and broadcasts it.
    rank_lookup = popularity_ranks.select(
        "place", F.col("product_id").alias("candidate")
    ).hint("shuffle_hash")
    popular = salted_lookup_join(user_ranks, rank_lookup, ["place"], "inner")
    seen = interactions.select(
        "user_id", F.col("product_id").alias("candidate"), F.lit(True).alias("is_known")
    )

    candidates = (
        similar.drop("product_id")
        .unionByName(popular, allowMissingColumns=True)
        .unionByName(seen, allowMissingColumns=True)
        .withColumnRenamed("candidate", "product_id")
        .repartition(num_partitions, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.sum("score").alias("score"),
            F.min("place").alias("place"),
            F.count("is_known").alias("times_known"),
        )
        .where(F.col("times_known") == 0)
    )
    sort_order = [F.desc_nulls_last("score"), F.asc_nulls_last("place"), "product_id"]
    recommendations = top_k_per_group(
        candidates, ["user_id"], sort_order, top_n, "product_rank"
    )
    return recommendations.select("user_id", "product_rank", "product_id")
