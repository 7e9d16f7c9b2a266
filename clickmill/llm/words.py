"""Tokenize batches of text into 64-bit word and shingle hashes. Null text yields no words."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickmill.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

SHINGLE_WORDS = 5

# The standard multiplicative hashing constant: an odd 64-bit integer derived from the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WordNormalizer = Callable[[pa.Array], pa.Array]


def ascii_lower(words: pa.Array) -> pa.Array:
    """Normalize words by lowercasing ASCII letters only."""
    return pc.ascii_lower(words)


def normalize_alphanumeric(words: pa.Array) -> pa.Array:
    """Normalize words by lowercasing them and removing punctuation and symbols."""
    return pc.replace_substring(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", ""),
        "ß",
        "ss",
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split on ASCII whitespace and return each text's token IDs and the vocabulary. Tokens may be empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(),
            sizes_to_offsets(pc.list_value_length(tokens).to_numpy()),
        ),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, mapping empty strings to 0."""
    string_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, string_bytes), np.uint64, len(string_bytes)
    )
    return np.where(pc.binary_length(strings).to_numpy() > 0, hashes, np.uint64(0))


def hash_words(texts: pa.Array, normalizer: WordNormalizer = ascii_lower) -> Ragged:
    """Return each text's word hashes in order, dropping words that are empty after normalization."""
    token_ids, vocabulary = split_words(texts)
    hashes = hash_strings(normalizer(vocabulary))[token_ids.values]
    return Ragged(hashes, token_ids.offsets).where(hashes != 0)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    mixed = hashes * HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + next_hashes


def hash_shingles(words: Ragged, shingle_size: int = SHINGLE_WORDS) -> Ragged:
    """Return each text's shingle hashes in order, as signed integers to match Spark's long type.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
    """
    word_counts = words.sizes
    offsets = sizes_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.values
    hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        hashes = combine_hashes(hashes, padded[shift : shift - shingle_size])
    return Ragged(hashes.view(np.int64), offsets).heads(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so boundary cases can be compared with exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10**6)
