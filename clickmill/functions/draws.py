"""Deterministic, hash-based random values.

Each value is a hash of the seed, a salt and the row key. Unlike ``rand(seed)``, it is stable across
row ordering, partitioning and task retries. Different salts produce independent values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator for rows identified by the ``key`` column."""

    key: str = "ingest_seq"
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.key)

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.bits(salt), 12) + 0.5) / float(2**52)

    def below(self, salt: str, upper_bound: int) -> Column:
        """Return a random integer from 0 to ``upper_bound - 1``."""
        return F.pmod(self.bits(salt), upper_bound)

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.get(F.lit(list(values)), self.below(salt, len(values)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample one key of ``weights`` with probability proportional to its weight."""
        total_weight = sum(weights.values())
        if total_weight <= 0 or min(weights.values()) < 0:
            raise ValueError(
                "weights must not be negative, and at least one must be positive"
            )
        sample = self.uniform(salt) * total_weight
        thresholds = list(accumulate(weights.values()))[:-1]
        index = sum(
            ((sample >= threshold).cast("int") for threshold in thresholds), F.lit(0)
        )
        return F.get(F.lit(list(weights)), index)
