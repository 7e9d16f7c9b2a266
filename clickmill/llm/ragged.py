"""Ragged arrays: variable-length numeric lists stored in one flat array for vectorized NumPy operations."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def as_sets(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])
