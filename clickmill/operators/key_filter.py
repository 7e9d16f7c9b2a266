"""A Bloom-style key filter that separates the few rows that need a shuffle from the rest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.sources.scratch import materialize

# Caps the size of the broadcast bitmap, regardless of the number of keys.
MAX_WORDS = 2**20


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(MAX_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )


@dataclass(frozen=True)
class KeyFilter:
    """An approximate set of ``keys`` values, including nulls, stored as a bitmap of their hashes.

    There are no false negatives, and equal keys always get the same result. The false positive rate grows with the
    set, so an exact check must follow. The filter only reduces the input to that check.
    """

    keys: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from the keys in ``rows``."""
        return cls.of_hashes(rows.select(F.xxhash64(*keys).alias("key_hash")), keys)

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from the duplicate keys in ``rows``, shuffling only the key hashes."""
        return cls.of_hashes(
            rows.groupBy(F.xxhash64(*keys).alias("key_hash"))
            .count()
            .where("count > 1"),
            keys,
        )

    @classmethod
    def of_hashes(cls, hashes: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from precomputed ``xxhash64`` values in the ``key_hash`` column."""
        key_hash = F.col("key_hash")
        words = hashes.groupBy(_word(key_hash).alias("_word")).agg(
            F.bit_or(_bit_mask(key_hash)).alias("_bits")
        )
        return cls(tuple(keys), materialize(words))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._probe(rows, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set, the complement of ``passing``."""
        return self._probe(rows, "anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(*self.keys)
        is_bit_set = (F.col("_word") == _word(key_hash)) & (
            F.col("_bits").bitwiseAND(_bit_mask(key_hash)) != 0
        )
        return rows.join(F.broadcast(self.words), is_bit_set, how)
