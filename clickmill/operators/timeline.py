"""Ordered window functions for skewed data.

A standard window sends all rows of a key to one task. ``Timeline`` splits hot keys into contiguous slices
and evaluates the window per slice. State needed from other slices, such as their sum or last value, is
pre-aggregated to one row per slice and joined back. Without hot keys, the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickmill.operators.skew import MAX_SPLITS, HotKeys, equi_join, get_split_count
from clickmill.session import get_shuffle_partitions

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_SAMPLES_PER_SLICE = 16
# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and merged across slices.

    ``over`` applies the function over a window, either to the rows of a slice or to per-slice summaries.
    ``summarize`` aggregates a slice to one value, given each row's sort key. ``merge`` combines the local
    result with the value carried over from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null integer column, including the current row."""
    return SlicedWindowFunction(
        value.cast("long"),
        over=lambda values, window: F.sum(values).over(_preceding_rows_frame(window)),
        summarize=lambda values, sort_key: F.sum(values),
        merge=lambda local, carry: value.cast("long")
        + F.coalesce(local, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def _adjacent_value(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    return SlicedWindowFunction(
        F.struct(value.alias("value")),
        over=lambda values, window: offset_fn(values).over(window),
        summarize=boundary_agg,
        merge=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous_value(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value (lag), or null for a key's first row."""
    return _adjacent_value(value, F.lag, F.max_by)


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value (lead), or null for a key's last row."""
    return _adjacent_value(value, F.lead, F.min_by)


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value before the current row."""
    return SlicedWindowFunction(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def _estimate_slice_boundaries(
    sort_keys_df: DataFrame, row_count: int, num_slices: int
) -> list[str]:
    """Estimate the lower bounds of ``num_slices`` equal-sized slices from a bounded sample, as JSON strings."""
    sample_df = sort_keys_df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=1
    )
    boundaries = F.transform(
        F.sequence(F.lit(0), F.lit(num_slices - 1)),
        lambda i: F.to_json(
            F.get("sorted", (i / num_slices * F.size("sorted")).cast("int")),
            _JSON_TIMESTAMP_OPTIONS,
        ),
    )
    sorted_df = sample_df.agg(
        F.sort_array(F.collect_list(_POSITION_COLUMN)).alias("sorted")
    )
    return [boundary or "null" for boundary in sorted_df.select(boundaries).first()[0]]


def _with_slice_ids(
    df: DataFrame, is_hot: Column, sort_key: Column, row_count: int, num_slices: int
) -> DataFrame:
    """Assign hot-key rows a slice id that is non-decreasing in ``sort_key``. Other rows get null.

    The id is found by binary search, with one projection per level. Boundaries are embedded in the plan
    as literals, so slice assignment is deterministic across passes and task retries.
    """
    num_levels = max(1, (num_slices - 1).bit_length())
    df = df.withColumns({_POSITION_COLUMN: sort_key, _SLICE_COLUMN: F.when(is_hot, 0)})
    boundaries = _estimate_slice_boundaries(
        df.where(is_hot).select(_POSITION_COLUMN), row_count, 2**num_levels
    )
    array_type = ArrayType(df.schema[_POSITION_COLUMN].dataType)
    for step in (2**level for level in reversed(range(num_levels))):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[step :: 2 * step])}]"),
            array_type,
            _JSON_TIMESTAMP_OPTIONS,
        )
        slice_id = F.expr(
            f"{_SLICE_COLUMN} * 2 + if(get(_midpoints, {_SLICE_COLUMN}) <= {_POSITION_COLUMN}, 1, 0)"
        )
        df = df.withColumn("_midpoints", midpoints).withColumn(_SLICE_COLUMN, slice_id)
    return df.drop(_POSITION_COLUMN, "_midpoints")


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``. Null is treated as a regular key value."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    is_hot: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
    ) -> "Timeline":
        """Build a timeline from a materialized DataFrame. If ``keys`` is empty, all rows form one global sequence."""
        spark = df.sparkSession
        if not keys:
            is_hot = F.lit(True)
            sort_key = F.struct(*order_cols)
            row_count = df.count()
        elif hot_keys := HotKeys.of(df, keys):
            is_hot = hot_keys.matches()
            sort_key = F.struct(F.xxhash64(*keys), *order_cols)
            row_count = sum(hot_keys.sizes.values())
        else:
            return cls(df, tuple(keys), tuple(order_cols))
        num_slices = min(
            MAX_SPLITS,
            max(
                get_split_count(spark, row_count),
                _SLICES_PER_TASK * get_shuffle_partitions(spark),
            ),
        )
        return cls(
            _with_slice_ids(df, is_hot, sort_key, row_count, num_slices),
            tuple(keys),
            tuple(order_cols),
            is_hot,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal slice id."""
        return self.sliced.drop(_SLICE_COLUMN)

    @property
    def _parts(self) -> tuple[str, ...]:
        return self.keys if self.is_hot is None else (*self.keys, _SLICE_COLUMN)

    def in_ranges(self) -> "Timeline":
        """Use range partitioning instead of hash partitioning, at the cost of an extra pass to sample the keys."""
        return replace(self, sliced=self.sliced.repartitionByRange(*self._parts))

    def in_ranges_with(self, lookup_df: DataFrame, join_key: str) -> "Timeline":
        """Apply ``in_ranges`` and left-join ``lookup_df``, which must have one row per ``join_key`` value.

        A regular join would shuffle the rows again. Instead, each lookup row is replicated to the keys and
        slices that need it and repartitioned in the same shuffle as their rows.
        """
        group_cols = [*self._parts, join_key]
        value_cols = lookup_df.drop(join_key).columns
        replicated_df = HotKeys.of(self.rows, [join_key]).join(
            self.sliced.select(*group_cols).distinct(), lookup_df, "inner"
        )
        union_df = self.sliced.withColumn("_is_row", F.lit(True)).unionByName(
            replicated_df, allowMissingColumns=True
        )
        lookup_exprs = {
            name: F.max(name).over(Window.partitionBy(*group_cols))
            for name in value_cols
        }
        joined_df = (
            replace(self, sliced=union_df).in_ranges().sliced.withColumns(lookup_exprs)
        )
        return replace(self, sliced=joined_df.where("_is_row").drop("_is_row"))

    def add(self, **columns: SlicedWindowFunction) -> "Timeline":
        """Add window columns. Chained calls can reference earlier columns and reuse the same shuffle and sort."""
        if self.is_hot is not None:
            return replace(self, sliced=self._add_by_slice(columns))
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        window_exprs = {
            name: fn.merge(fn.over(fn.value, window), F.lit(None))
            for name, fn in columns.items()
        }
        return replace(self, sliced=self.sliced.withColumns(window_exprs))

    def _add_by_slice(self, columns: dict[str, SlicedWindowFunction]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_cols = {name: f"_beyond_{name}" for name in columns}

        # Small enough to broadcast: one row per slice boundary or hot key, with at most MAX_SPLITS of each.
        carry_df = (
            self.sliced.where(self.is_hot)
            .groupBy(*slice_keys)
            .agg(
                *(
                    fn.summarize(fn.value, F.struct(*self.order)).alias(name)
                    for name, fn in columns.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: fn.over(F.col(name), cross_slice_window)
                    for name, fn in columns.items()
                }
            )
            .drop(*columns)
        )
        local_df = self.sliced.withColumns(
            {name: fn.over(fn.value, slice_window) for name, fn in columns.items()}
        )
        return (
            equi_join(
                local_df, F.broadcast(carry_df), slice_keys, "left", nulls_match=True
            )
            .withColumns(
                {
                    name: fn.merge(F.col(name), F.col(carry_cols[name]))
                    for name, fn in columns.items()
                }
            )
            .drop(*carry_cols.values())
        )
