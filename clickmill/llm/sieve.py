"""Single-hash Bloom filter to avoid shuffling large rows in joins where few of them match."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.runtime import make_batch_udf

# Caps the broadcast bitmap at 32 MB.
MAX_BITS = 2**28

_BITS_PER_KEY = 32


def might_contain(keys: DataFrame, name: str) -> Column:
    """Return a predicate on column ``name`` matching all its values in materialized ``keys``, with few false positives.

    Each key sets one bit in a bitmap. With very many keys the bitmap saturates and the false positive rate rises. An
    exact join must follow, and at worst it takes as long as it would have without the filter.
    """
    bitmap = np.zeros(min(MAX_BITS, _BITS_PER_KEY * keys.count()) // 64 + 1, np.int64)
    position = F.pmod(F.xxhash64(name), F.lit(64 * len(bitmap)))
    words = (
        keys.select(position.alias("bit"))
        .groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(1L << int(bit % 64))"))
    )
    word_indices, bitmasks = (column.to_numpy() for column in words.toArrow().columns)
    bitmap[word_indices] = bitmasks
    bitmap_bc = keys.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(positions: pa.Array) -> list[np.ndarray]:
        word_idx, bit_idx = np.divmod(positions.to_numpy(), 64)
        return [(bitmap_bc.value[word_idx] >> bit_idx) & 1 == 1]

    return make_batch_udf(keys.sparkSession, "is_set boolean", is_set)(position)[
        "is_set"
    ]
