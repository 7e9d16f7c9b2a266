"""Benchmark decontamination: detect documents that contain benchmark items.

The benchmark is much smaller than the corpus, so it is indexed in size-limited blocks, and each block is broadcast
and matched against every document map-side. A benchmark that fits in one block requires one scan and no shuffle.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm import words
from clickmill.llm.containment import ContainmentIndex
from clickmill.llm.ragged import Ragged
from clickmill.llm.runtime import (
    make_batch_udf,
    row_key,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from clickmill.sources.scratch import materialize

MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6

# Bytes of text indexed per block. The index uses about 15x as much memory.
BLOCK_BYTES = 8 * 2**20
# Per-item signature overhead in equivalent text bytes, so that blocks of tiny items are also bounded.
_ITEM_BYTES = 100


def _hash_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    return words.hash_shingles(
        words.hash_words(texts, words.normalize_alphanumeric), shingle_size
    )


def _make_search_udf(
    items_df: DataFrame, threshold: float, shingle_size: int, miss_rate: float
) -> Callable[[Column], Column]:
    """Build a UDF that returns a text's ``hits`` against one block of benchmark items."""
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    index = ContainmentIndex(
        _hash_shingles(texts, shingle_size).as_sets(),
        words.as_fraction(threshold),
        miss_rate,
    )
    broadcast_index = items_df.sparkSession.sparkContext.broadcast((item_ids, index))

    def search(batch: pa.Array) -> list[pa.Array]:
        ids, block_index = broadcast_index.value
        matches, scores = block_index.search(_hash_shingles(batch, shingle_size))
        hits = pa.StructArray.from_arrays(
            [ids.take(matches.values), pa.array(scores)], ["item_id", "containment"]
        )
        return [pa.ListArray.from_arrays(pa.array(matches.offsets, pa.int32()), hits)]

    return make_batch_udf(
        items_df.sparkSession,
        "hits array<struct<item_id: long, containment: double>>",
        search,
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    shingle_size: int = words.SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag for rows whose full ``text`` contains a benchmark item (``item_id``, ``text``).

    A document matches an item if it contains at least ``threshold`` of the item's distinct shingles of
    ``shingle_size`` words, ignoring case, punctuation and symbols. ``item_ids`` holds the sorted IDs of the matching
    items, and ``containment`` is the highest score among them, or 0.0 if there are none.

    Texts with no words never match. An item with fewer than ``shingle_size`` words is too short to indicate
    contamination in a longer text, so it only matches a document of exactly those words. Items with a null ID count
    as matches but are not listed. Duplicate rows get the same result, and existing columns with the three output
    names are overwritten.
    """
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), sanitize_utf8())
        .where(F.isnotnull("text"))
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    )
    num_blocks = max(1, ceil(total_bytes / block_bytes))

    def search_block(block_id: int) -> Column:
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        return _make_search_udf(block_df, threshold, shingle_size, miss_rate)(
            sanitize_utf8()
        )["hits"]

    key_col = temp_column_name()
    other_hits_col = temp_column_name()
    first_hits_col = temp_column_name()
    hits = F.col(first_hits_col)
    if num_blocks > 1:
        block_hit_dfs = (
            docs_df.select(row_key().alias(key_col), F.explode(search_block(block_id)))
            for block_id in range(1, num_blocks)
        )
        hits_by_doc = reduce(DataFrame.union, map(materialize, block_hit_dfs)).groupBy(
            key_col
        )
        other_hits_df = hits_by_doc.agg(F.collect_set("col").alias(other_hits_col))
        docs_df = docs_df.join(other_hits_df, row_key() == F.col(key_col), "left")
        hits = F.coalesce(F.concat(first_hits_col, other_hits_col), first_hits_col)
    result_struct = F.struct(
        (F.size(hits) > 0).alias("contaminated"),
        F.coalesce(F.array_max(hits["containment"]), F.lit(0.0)).alias("containment"),
        F.sort_array(F.array_distinct(F.array_compact(hits["item_id"]))).alias(
            "item_ids"
        ),
    )
    docs_with_hits_df = with_struct_fields(
        docs_df, F.struct(search_block(0).alias(first_hits_col))
    )
    return with_struct_fields(docs_with_hits_df, result_struct).drop(
        key_col, other_hits_col, first_hits_col
    )
