"""MinHash containment search for small shingle sets in long texts, based on LSH Ensemble (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document even at full containment.
Items are therefore partitioned by size, and each partition scans documents in windows of its maximum item size.
If a document contains a fraction ``t`` of an item's ``q`` shingles, at any positions, then for each hash function the
item's MinHash matches that of a window of ``w`` shingles with probability at least ``t * q / (q + w - 1)``.
This bound is independent of document length and determines the number of hash functions per partition.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, log

import numpy as np

from clickmill.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Shingles hashed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**15
_FILTER_SLOTS_PER_KEY = 16


class _Partition:
    """MinHash index for items with more than ``window_size / 2`` and at most ``window_size`` shingles."""

    def __init__(
        self,
        items: Ragged,
        item_indices: np.ndarray,
        window_size: int,
        threshold: Fraction,
        miss_rate: float,
    ):
        partition_items = items.take(item_indices)
        min_size = int(partition_items.sizes.min())
        self._window = window_size
        self._min_shingles = ceil(threshold * min_size)
        collision_prob = min(0.5, threshold * min_size / (min_size + window_size - 1))
        num_hashes = ceil(log(miss_rate) / log(1 - collision_prob))
        self._factors = np.random.default_rng(window_size).integers(
            0, 2**64, num_hashes, np.uint64
        ) | np.uint64(1)
        shingles = partition_items.values.view(np.uint64)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(shingles * factor, partition_items.offsets[:-1])
                for factor in self._factors
            ]
        )
        order = np.argsort(minhashes)
        self._keys = minhashes[order]
        self._items = np.tile(item_indices, num_hashes)[order].astype(np.int32)
        self._maybe_key = np.zeros(
            1 << (_FILTER_SLOTS_PER_KEY * len(minhashes)).bit_length(), bool
        )
        self._maybe_key[self._slots(minhashes)] = True

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self._maybe_key) - 1)

    def candidates(self, docs: Ragged) -> Iterator[np.ndarray]:
        """Yield (document row, item) pairs, packed into 64-bit integers, where a window and an item share a MinHash."""
        window_counts = np.where(
            docs.sizes >= self._min_shingles, -(-docs.sizes // self._window), 0
        )
        doc_rows = np.repeat(np.arange(len(docs)), window_counts)
        window_starts = (
            docs.offsets[doc_rows]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        )
        windows_per_chunk = max(1, _CHUNK_SIZE // self._window)
        for start in range(0, len(window_starts), windows_per_chunk):
            rows = doc_rows[start : start + windows_per_chunk]
            # One column per window. Pad each document's last window by repeating its last shingle.
            positions = (
                window_starts[start : start + windows_per_chunk]
                + np.arange(self._window)[:, None]
            )
            positions = np.minimum(positions, docs.offsets[rows + 1] - 1)
            windows = docs.values.view(np.uint64)[positions]
            minhashes = np.concatenate(
                [(windows * factor).min(axis=0) for factor in self._factors]
            )
            filter_hits = np.flatnonzero(self._maybe_key[self._slots(minhashes)])
            low, high = (
                np.searchsorted(self._keys, minhashes[filter_hits], side)
                for side in ("left", "right")
            )
            matched_rows = np.repeat(rows[filter_hits % len(rows)], high - low)
            yield np.unique(
                matched_rows << 32 | self._items[concat_ranges(low, high - low)]
            )


class ContainmentIndex:
    """Finds the shingle sets in ``items`` whose containment in a document is at least ``threshold``.

    The false negative rate per pair is at most ``miss_rate``. Every candidate is verified with an exact count.
    """

    def __init__(self, items: Ragged, threshold: Fraction, miss_rate: float):
        self._items, self._threshold = items, threshold
        window_sizes = np.array(
            [size and 1 << (size - 1).bit_length() for size in items.sizes.tolist()],
            int,
        )
        self._partitions = [
            _Partition(
                items,
                np.flatnonzero(window_sizes == window_size),
                window_size,
                threshold,
                miss_rate,
            )
            for window_size in np.unique(window_sizes[window_sizes > 0]).tolist()
        ]

    def search(self, docs: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each document's matching items and their containment scores. Shingles must be in text order."""
        pair_batches = [
            pairs
            for partition in self._partitions
            for pairs in partition.candidates(docs)
        ]
        pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pair_batches]))
        candidates = Ragged(
            pairs & (2**32 - 1),
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(docs))),
        )
        overlap_counts = Ragged(np.zeros(len(pairs), np.int64), candidates.offsets)
        for row in np.flatnonzero(candidates.sizes):
            doc_shingles = np.sort(docs[row])
            item_shingles = self._items.take(candidates[row])
            is_present = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles.values), mode="clip"
                )
                == item_shingles.values
            )
            overlap_counts[row][:] = Ragged(is_present, item_shingles.offsets).sums()
        item_sizes = self._items.sizes[candidates.values]
        meets_threshold = (
            overlap_counts.values * self._threshold.denominator
            >= item_sizes * self._threshold.numerator
        )
        return (
            candidates.where(meets_threshold),
            (overlap_counts.values / item_sizes)[meets_threshold],
        )
