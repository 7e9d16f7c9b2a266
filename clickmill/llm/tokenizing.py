"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickmill.llm.ragged import Ragged

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches token ids by word until the cache reaches this size.
_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 4096
# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_ID_LIST_TYPE = pa.list_(pa.uint32())
# The symbol for a space in a byte-level vocabulary.
_SPACE_SYMBOL = "Ġ"


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file as text. Defaults to the byte-level tokenizer in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def _find_word_boundaries(
    content: np.ndarray, starts_text: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return UTF-8 byte offsets that a byte-level tokenizer never merges across.

    Boundaries fall before a word's leading space, on both sides of a newline that precedes a word, and between a
    lowercase ASCII letter and a comma or period.
    """
    delimiters = np.flatnonzero(
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    )
    delimiters = delimiters[
        starts_word[content[delimiters + 1]] & ~starts_text[delimiters + 1]
    ]
    before_punct = np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(",")))
    word_ends = (
        before_punct[
            (content[before_punct] >= ord("a")) & (content[before_punct] <= ord("z"))
        ]
        + 1
    )
    return np.concatenate(
        [delimiters, delimiters[content[delimiters] == ord("\n")] + 1, word_ends]
    )


class CachingEncoder:
    """An encoder that caches token ids by word and matches ``Tokenizer.encode`` without added special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there and each distinct piece
    looked up in the cache. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str, special_as_text: bool):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = special_as_text
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    @cached_property
    def _splits_at_spaces(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
            and not any(
                set(" \n.,") & set(token["content"]) for token in config["added_tokens"]
            )
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        """Mask of byte values that always start a word, never whitespace or an added token."""
        mask = np.arange(256) > ord(" ")
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        mask[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        return mask

    def _is_spaced(self, pieces: pa.Array) -> np.ndarray:
        """Return whether each piece is a word with one leading space and no other spaces."""
        first_bytes = "".join(
            rf"\x{byte:02x}" for byte in np.flatnonzero(self._starts_word)
        )
        return (
            np.asarray(pc.match_substring_regex(pieces, f"^ [{first_bytes}][^ ]*$"))
            & self._splits_at_spaces
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all pieces, along with the index of each text's first piece."""
        raw = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
        _, offsets, data = raw.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(raw) + 1)
        content = np.frombuffer(data, np.uint8, bounds[-1])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[bounds] = True
        if self._splits_at_spaces:
            is_boundary[
                _find_word_boundaries(content, is_boundary, self._starts_word)
            ] = True
        splits = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, [None, pa.py_buffer(splits), data]
        )
        return pieces, np.searchsorted(splits, bounds)

    @cached_property
    def _leads_word(self) -> np.ndarray:
        """Mask of token ids whose token starts with a space."""
        mask = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, bool)
        base_vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        mask[
            [
                token_id
                for token, token_id in base_vocab.items()
                if token.startswith(_SPACE_SYMBOL)
            ]
        ] = True
        return mask

    def _tokenize_each(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _tokenize_joined(self, spaced_words: pa.Array) -> pa.Array:
        """Tokenize space-prefixed words as one text, which halves the cost, then split at space-prefixed tokens."""
        ids = self._tokenize_each(
            pa.array([b"".join(spaced_words.to_numpy(zero_copy_only=False))])
        ).values
        starts = np.flatnonzero(self._leads_word[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            pa.array(np.append(starts, len(ids)), pa.int32()), ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text yields no ids."""
        pieces, text_offsets = self._pieces(texts)
        encoded = pieces.dictionary_encode()
        words = encoded.dictionary
        batch_indices = pc.index_in(self._known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_spaced = self._is_spaced(words.take(misses))
        misses = np.concatenate([misses[is_spaced], misses[~is_spaced]])
        n_spaced = int(is_spaced.sum())
        new_words = words.take(misses)
        cache_indices[misses] = len(self._known_words) + np.arange(len(new_words))
        new_ids = (
            tokenize(subset[i : i + _WORDS_PER_CALL])
            for tokenize, subset in (
                (self._tokenize_joined, new_words[:n_spaced]),
                (self._tokenize_each, new_words[n_spaced:]),
            )
            for i in range(0, len(subset), _WORDS_PER_CALL)
        )
        known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                known_ids,
            )
        ids = Ragged.from_arrow(
            known_ids.take(cache_indices[encoded.indices.to_numpy()])
        )
        return Ragged(ids.values, ids.offsets[text_offsets])

    def encode_documents(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Return the token ids of each text with ``eos_id`` appended."""
        ids = self.encode(texts)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


@lru_cache(maxsize=1)
def get_encoder(definition: str, special_as_text: bool = False) -> CachingEncoder:
    """Return this process's cached encoder. With ``special_as_text``, special tokens are encoded as ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition, special_as_text)
