"""Exact ranks and order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.skew import HotKeys
from clickmill.operators.timeline import Timeline, running_sum
from clickmill.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``rank_col``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so large groups do not cause skew.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_num).where(F.col(rank_col) <= k)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with its rank range in the group.

    ``group_rows`` is the group size, ``rows_below`` counts rows with a smaller value, and ``value_rows`` counts
    rows with this value. ``extra_aggs`` are also computed per group and value.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("value_rows"), *extra_aggs)
    )
    group_totals = value_counts.groupBy(*keys).agg(
        F.sum("value_rows").alias("group_rows")
    )
    running_counts = (
        Timeline.of(value_counts, keys, [value_col])
        .add(rows_through=running_sum(F.col("value_rows")))
        .rows
    )
    return (
        HotKeys.of(value_counts, keys)
        .join(running_counts, group_totals, "inner", nulls_match=True)
        .withColumn("rows_below", F.col("rows_through") - F.col("value_rows"))
        .drop("rows_through")
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over ``compute_value_ranks`` output that selects the value at a 1-based ``rank``."""
    return F.max(F.when(F.col("rows_below") < rank, F.col(value_col)))
