"""Product rankings, abandoned clicks and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import all_not_null, is_interaction, is_event_type
from clickmill.functions.numbers import sum_of_cents
from clickmill.operators.ranks import top_k_per_group
from clickmill.operators.skew import salted_lookup_join, with_group_aggregates
from clickmill.sources.scratch import materialize

_PRODUCTS_PER_SALT_BUCKET = 128


def top_products_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue per date, with their purchase, buyer and click counts."""
    is_purchase = is_event_type("purchase")
    sales = (
        events.where(is_interaction())
        .groupBy("date", "product_id")
        .agg(
            sum_of_cents("if(event_type = 'purchase', purchase_value, NULL)").alias(
                "revenue"
            ),
            F.count_if(is_purchase).alias("purchase_count"),
            F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
            F.count_if(~is_purchase).alias("click_count"),
        )
        .where(F.col("purchase_count") > 0)
    )
    return top_k_per_group(
        sales, ["date"], [F.desc("revenue"), "product_id"], k, "product_rank"
    ).selectExpr(
        "date",
        "product_rank",
        "product_id",
        "revenue.total AS revenue",
        "purchase_count",
        "buyers",
        "click_count",
    )


def abandoned_product_clicks(events: DataFrame) -> DataFrame:
    """Aggregate clicks with no subsequent purchase of the same product, per user and product."""
    keys = ["user_id", "product_id"]
    keyed_events = events.where(all_not_null(*keys))
    last_purchases = (
        keyed_events.where(is_event_type("purchase"))
        .groupBy(*keys)
        .agg(F.max("event_ts").alias("bought_ts"))
    )
    return (
        salted_lookup_join(
            keyed_events.where(is_event_type("click")).select(*keys, "event_ts"),
            last_purchases,
            keys,
        )
        .where(F.isnull("bought_ts") | (F.col("event_ts") > F.col("bought_ts")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("open_clicks"),
            F.min("event_ts").alias("first_click_ts"),
            F.max("event_ts").alias("last_click_ts"),
            F.bool_or(all_not_null("bought_ts")).alias("bought_before"),
        )
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets in which each product pair co-occurs. The self-join is salted for large baskets."""
    num_buckets = F.ceil(F.col("basket_size") / _PRODUCTS_PER_SALT_BUCKET)
    product = F.struct("product_id", "sessions", "largest")
    left = items.select(
        "session_id",
        F.pmod(F.xxhash64("product_id"), num_buckets).alias("lane"),
        product.alias("a"),
    )
    right = items.select(
        "session_id",
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lane"),
        product.alias("b"),
    )
    return (
        left.join(right, ["session_id", "lane"])
        .where(F.col("a.product_id") < F.col("b.product_id"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("counted"))
    )


def product_affinity(events: DataFrame) -> DataFrame:
    """Return the product pairs clicked or purchased together in at least two sessions, with their lift.

    Candidates are generated by prefix filtering. Two products that share two baskets also share one that is the
    largest of neither, so each product is excluded from its largest basket. An outlier session containing the
    whole catalogue therefore generates no pairs. One lookup per candidate then adds back the excluded basket.
    """
    interactions = events.where(is_interaction() & all_not_null("session_id"))
    session_products = materialize(
        interactions.select("session_id", "product_id").distinct()
    )
    items = materialize(
        with_group_aggregates(
            session_products, ["session_id"], basket_size=F.count("*")
        )
    )
    basket_count = session_products.select("session_id").distinct().count()
    largest_basket = F.max(F.struct("basket_size", "session_id"))
    prefixes = materialize(
        with_group_aggregates(
            items, ["product_id"], sessions=F.count("*"), largest=largest_basket
        )
        .where(F.col("session_id") != F.col("largest.session_id"))
        .where(F.col("basket_size") > 1)
    )
    # Of the two products' largest baskets, only the smaller can contain both products.
    lookup_key = F.least(
        F.struct("a.largest", "b.product_id"),
        F.struct("b.largest", "a.product_id"),
    )
    candidates = _count_pairs(prefixes).withColumns(
        {
            "session_id": lookup_key["largest"]["session_id"],
            "product_id": lookup_key["product_id"],
        }
    )
    # Each join key has at most one candidate per other product, so there is no need to materialize and sample for skew.
    joined = candidates.join(
        session_products.withColumn("also_there", F.lit(1)),
        ["session_id", "product_id"],
        "left",
    )
    pair_sessions = F.col("counted") + F.coalesce("also_there", F.lit(0))
    return joined.where(pair_sessions >= 2).select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        pair_sessions.alias("pair_sessions"),
        F.col("a.sessions").alias("sessions_a"),
        F.col("b.sessions").alias("sessions_b"),
        (
            pair_sessions
            * float(basket_count)
            / F.expr("double(a.sessions) * b.sessions")
        ).alias("lift"),
    )
