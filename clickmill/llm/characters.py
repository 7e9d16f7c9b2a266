"""Hashed character n-gram features for batches of text, represented as sparse count matrices."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.ragged import Ragged, sizes_to_offsets

# Characters processed per chunk. Keeps the working set in the CPU cache regardless of text length.
_CHUNK_SIZE = 2**16
_SPACE = ord(" ")
# Odd 32-bit hash multiplier derived from the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _unicode_categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode category."""
    major_categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(major_categories.encode(), "S1")


@cache
def _letter_translation_table() -> np.ndarray:
    """Build a lookup table that preserves letters and combining marks and maps other code points to spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.isin(_unicode_categories(), [b"L", b"M"]), code_points, np.uint32(_SPACE)
    )


def _to_code_points(texts: list[str]) -> Ragged:
    """Convert each text to code points, with a single space before, between and after its words."""
    code_points = _letter_translation_table().take(
        np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    )
    offsets = sizes_to_offsets([len(text) + 2 for text in texts])
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return Ragged(
        code_points[keep_mask],
        sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)),
    )


def _iter_chunks(texts: list[str]) -> Iterator[tuple[int, Ragged]]:
    """Yield the start row and code points of each chunk of texts. An oversized text gets its own chunk."""
    start_row = chunk_chars = 0
    for row, text in enumerate(texts):
        if chunk_chars and chunk_chars + len(text) + 2 > _CHUNK_SIZE:
            yield start_row, _to_code_points(texts[start_row:row])
            start_row, chunk_chars = row, 0
        chunk_chars += len(text) + 2
    if chunk_chars:
        yield start_row, _to_code_points(texts[start_row:])


class SparseCounts(NamedTuple):
    """Sparse COO matrix sorted by row: text ``rows[i]`` has ``counts[i]`` n-grams in ``buckets[i]``."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes all n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    Text is lowercased, and each sequence of non-letter characters is collapsed to a single space.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        return 2**self.bits

    def count(self, texts: pa.Array) -> Iterator[SparseCounts]:
        """Yield partial counts that sum to the count matrix of ``texts``. Only very long texts span multiple parts."""
        for start_row, chunk in _iter_chunks(
            pc.utf8_lower(texts.fill_null("")).to_pylist()
        ):
            index_dtype = np.uint32 if len(chunk) << self.bits <= 2**32 else np.uint64
            for start in range(0, len(chunk.values), _CHUNK_SIZE):
                code_points = chunk.values[
                    start : start + _CHUNK_SIZE + self.longest - 1
                ]
                sizes = np.diff(np.clip(chunk.offsets, start, start + len(code_points)))
                row_offsets = np.repeat(
                    np.arange(len(chunk), dtype=index_dtype) << self.bits, sizes
                )
                flat_indices, counts = np.unique(
                    np.concatenate(
                        [row_offsets[:0], *self._cells(code_points, row_offsets)]
                    ),
                    return_counts=True,
                )
                flat_indices = flat_indices.astype(np.int64)
                yield SparseCounts(
                    (flat_indices >> self.bits) + start_row,
                    flat_indices & (self.buckets - 1),
                    counts,
                )

    def _cells(
        self, code_points: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield flattened (row, bucket) indices of n-grams that start in this slice and stay within one text."""
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for length in range(1, min(self.longest, len(code_points)) + 1):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[length - 1 :]
            ) * _MULTIPLIER
            if length >= self.shortest:
                ngram_row_offsets = row_offsets[: len(hashes)][:_CHUNK_SIZE]
                yield (ngram_row_offsets | (hashes[:_CHUNK_SIZE] >> (32 - self.bits)))[
                    ngram_row_offsets == row_offsets[length - 1 :][:_CHUNK_SIZE]
                ]

    def multiply(
        self, texts: pa.Array, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count matrix times a dense ``matrix`` with one row per bucket, and each text's n-gram total."""
        product = np.zeros((len(texts), matrix.shape[1]))
        totals = np.zeros(len(texts), np.int64)
        for rows, buckets, counts in self.count(texts):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            totals[rows[row_starts]] += np.add.reduceat(counts, row_starts)
            for column, weights in enumerate(matrix.T):
                product[rows[row_starts], column] += np.add.reduceat(
                    weights[buckets] * counts, row_starts
                )
        return product, totals
