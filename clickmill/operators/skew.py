"""Salted joins for skewed data.

Event logs always have hot keys, such as a shared guest account, a stuck session id or the null event id.
They are detected by sampling, which only affects how rows are distributed across tasks, never the results.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil, inf, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD_CONF = "spark.clickmill.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

# Caps both the number of hot keys and the splits per key. A key excluded by the cap is smaller than
# every selected key, so it holds less than 1 / MAX_SPLITS of the rows and is left unsalted.
MAX_SPLITS = 8192

_SAMPLES_PER_HOT_KEY = 50
_SALT_COLUMN = "_salt"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def get_split_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of splits for ``row_count`` hot-key rows."""
    return min(MAX_SPLITS, ceil(row_count / get_hot_key_threshold(spark)))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``. With ``nulls_match``, use null-safe equality and keep the key columns from ``left``."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` with too many rows for one task. ``sizes`` maps each key hash to its estimated row count."""

    keys: tuple[str, ...]
    sizes: dict[int, int]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], max_row_count: float = inf
    ) -> "HotKeys":
        """Detect hot keys in one scan of the key columns. Skip the scan if ``max_row_count`` is below the threshold."""
        threshold = get_hot_key_threshold(rows.sparkSession)
        if max_row_count < threshold:
            return cls(tuple(keys), {})
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        top_key_counts = (
            rows.sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys))
            .count()
            .where(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"))
            .take(MAX_SPLITS)
        )
        return cls(
            tuple(keys),
            {key_hash: ceil(count / fraction) for key_hash, count in top_key_counts},
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def _is_among(self, key_hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"

    def matches(self) -> Column:
        """Return whether a row's key is hot."""
        return F.expr(self._is_among(self.sizes))

    def _parts(self, spark: SparkSession) -> Column:
        """Return the split count for a row's key. Powers of two limit the expression to a few set lookups."""
        hashes_by_splits = defaultdict(list)
        for key_hash, row_count in self.sizes.items():
            hashes_by_splits[2 ** ceil(log2(get_split_count(spark, row_count)))].append(
                key_hash
            )
        cases = " ".join(
            f"WHEN {self._is_among(key_hashes)} THEN {num_splits}"
            for num_splits, key_hashes in hashes_by_splits.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END")

    def join(
        self, rows: DataFrame, table: DataFrame, how: str, nulls_match: bool = False
    ) -> DataFrame:
        """Join ``rows`` with a lookup ``table`` that has few rows per key.

        Hot-key rows are salted by a hash of their content, and the matching lookup rows are replicated
        for every salt value. A right join can therefore report the same lookup row as unmatched for one
        salt value and matched for another, so it must be followed by a per-key aggregation.
        """
        if not self:
            return equi_join(rows, table, self.keys, how, nulls_match)
        return equi_join(
            *self.salted(rows, table, _SALT_COLUMN),
            [*self.keys, _SALT_COLUMN],
            how,
            nulls_match,
        ).drop(_SALT_COLUMN)

    def salted(
        self, skewed_df: DataFrame, replicated_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign one salt value to each ``skewed_df`` row and explode ``replicated_df`` over each key's salt values."""
        num_splits = self._parts(skewed_df.sparkSession) if self else F.lit(1)
        return (
            skewed_df.withColumn(
                salt_col,
                F.when(
                    num_splits > 1, F.pmod(F.hash(*skewed_df.columns), num_splits)
                ).otherwise(0),
            ),
            replicated_df.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), num_splits - 1))
            ),
        )


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a lookup ``table`` with few rows per key (left, inner, semi or anti), salting the hot keys of ``rows``."""
    return HotKeys.of(rows, keys).join(rows, table, how, nulls_match)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join. A key that is hot on both sides is salted into a grid, one task per cell."""
    left_hot_keys = HotKeys.of(left, keys)
    right_hot_keys = HotKeys.of(right, keys)
    left, right = left_hot_keys.salted(left, right, "_grid_row")
    right, left = right_hot_keys.salted(right, left, "_grid_column")
    return left.join(right, [*keys, "_grid_row", "_grid_column"]).drop(
        "_grid_row", "_grid_column"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row with a salted join, since a window would send a whole group to one task."""
    aggregated_df = rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return salted_lookup_join(rows, aggregated_df, keys, nulls_match=True)
