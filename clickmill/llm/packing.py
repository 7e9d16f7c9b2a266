"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into chunks of at most one sequence length. Full chunks become sequences directly. Partial chunks
are packed using a plan built from their length histogram, whose size is bounded by the sequence length regardless of
corpus size. The plan is therefore global, while each task only processes its own partition of the chunks.

Partial chunks stay intact if that requires little padding, as is the case with mixed lengths. When one hard-to-pack
length dominates (e.g. many copies of one text), gaps that no chunk fits are filled with the head of a split chunk.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm import tokenizing
from clickmill.llm.ragged import sizes_to_offsets, concat_ranges
from clickmill.llm.runtime import make_batch_udf, configure_session, temp_column_name
from clickmill.session import get_shuffle_partitions
from clickmill.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
MAX_PADDING = 0.01
ID_TYPE = np.dtype("<u4")


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding chunks of the given ``lengths`` in order.

    If ``cut`` is nonzero, a chunk of that length is split: its head fills the slack, its tail goes to a later pattern.
    """

    lengths: tuple[int, ...]
    repeats: int
    cut: int = 0


def _count_tokens(histogram: Mapping[int, int]) -> int:
    return sum(length * count for length, count in histogram.items())


def _solve_subset_sum(available: Counter, capacity: int) -> Counter:
    """Return the multiset of ``available`` lengths with the largest sum not exceeding ``capacity``.

    Reachable sums are tracked in a bitset, where bit ``s`` represents sum ``s``. Lengths are tried in descending order
    and the search stops at the first exact fit, which saves short chunks for gaps that nothing else can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        steps.append((length, reachable))
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << (group_size * length)) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        while not (prev_reachable >> total) & 1:
            total -= length
            selected[length] += 1
    return selected


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_slack: float = inf
) -> list[PackingPattern]:
    """Build patterns covering all chunks. Each starts with the longest remaining chunk and repeats while it can.

    If the best fit leaves more than ``max_slack`` tokens unused, the longest remaining chunk is split to fill the gap.
    Tails are deferred until the remaining chunks run out. There are at most half as many, so few passes are needed.
    """
    available, tails, patterns = +Counter(histogram), Counter(), []
    if not all(0 < length <= capacity for length in available):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    while available:
        longest = Counter([max(available)])
        selected = longest + _solve_subset_sum(
            available - longest, capacity - max(available)
        )
        slack = capacity - _count_tokens(selected)
        split_length = max(available - selected, default=0) if slack > max_slack else 0
        used = selected + Counter([split_length] if split_length else [])
        repeats = min(available[length] // count for length, count in used.items())
        patterns.append(
            PackingPattern(
                tuple(sorted(selected.elements(), reverse=True)), repeats, split_length
            )
        )
        available -= Counter(
            {length: count * repeats for length, count in used.items()}
        )
        if split_length:
            tails[split_length - slack] += repeats
        if _count_tokens(available) < capacity:
            available, tails = available + tails, Counter()
    return patterns


def plan_packing(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, max_padding: float = MAX_PADDING
) -> list[PackingPattern]:
    """Plan patterns for ``chunk_documents`` output, padding at most ``max_padding`` (excluding the last sequence).

    Chunks are only split if packing them intact would exceed that ratio, so a ratio of 1 disables splitting.
    """
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    unsplit_plan = plan_patterns(histogram, capacity)
    if _count_tokens(histogram) >= (1 - max_padding) * capacity * sum(
        pattern.repeats for pattern in unsplit_plan
    ):
        return unsplit_plan
    return plan_patterns(histogram, capacity, max_padding * capacity)


class _Slots:
    """Run-length encoded index of a packing plan's slots, ordered by chunk length and then by sequence.

    For each length, the first slots are assigned to original chunks and the last to tails of split chunks.
    """

    PARTS = "parts array<struct<skipped: long, length: long, sequence_id: long, offset: long>>"

    def __init__(self, patterns: Sequence[PackingPattern], capacity: int):
        runs, sequence_id = [], 0
        for lengths, repeats, split_length in patterns:
            offset = 0
            for length, count in Counter(lengths).items():
                runs.append(
                    (length, sequence_id, offset, length, count, count * repeats)
                )
                offset += length * count
            if split_length:
                runs.append(
                    (split_length, sequence_id, offset, capacity - offset, 1, repeats)
                )
            sequence_id += repeats
        (
            self._length,
            self._sequence,
            self._offset,
            self._taken,
            self._per_sequence,
            sizes,
        ) = (
            np.array(sorted(runs), np.int64).reshape(-1, 6).T
        )
        self._first_slot = sizes_to_offsets(sizes)
        self._first_tail_slot = np.zeros(len(runs), np.int64)
        free_slot_ends = self._first_slot[
            np.searchsorted(self._length, np.arange(capacity), "right")
        ]
        for run in np.flatnonzero(self._taken < self._length):
            tail_length = self._length[run] - self._taken[run]
            free_slot_ends[tail_length] -= sizes[run]
            self._first_tail_slot[run] = free_slot_ends[tail_length]

    def locate(self, length: np.ndarray, rank: np.ndarray) -> pa.ListArray:
        """Look up each chunk's ``PARTS`` (one unless split) by its zero-based ``rank`` within its ``length``."""
        slot = self._first_slot[np.searchsorted(self._length, length)] + rank
        chunk_idx = np.arange(len(slot))
        part_arrays = [np.zeros((5, 0), np.int64)]
        while len(chunk_idx):
            run = np.searchsorted(self._first_slot, slot, "right") - 1
            run_offset = slot - self._first_slot[run]
            remaining = self._length[run]
            taken = self._taken[run]
            repeat, position = np.divmod(run_offset, self._per_sequence[run])
            sequence_id = self._sequence[run] + repeat
            offset = self._offset[run] + position * taken
            part_arrays.append(
                np.stack(
                    [
                        chunk_idx,
                        length[chunk_idx] - remaining,
                        taken,
                        sequence_id,
                        offset,
                    ]
                )
            )
            chunk_idx = chunk_idx[taken < remaining]
            slot = (self._first_tail_slot[run] + run_offset)[taken < remaining]
        parts = np.concatenate(part_arrays, axis=1)
        parent_indices, *fields = parts[:, np.argsort(parts[0], kind="stable")]
        records = pa.StructArray.from_arrays(
            fields, ["skipped", "length", "sequence_id", "offset"]
        )
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(np.bincount(parent_indices)), pa.int32()), records
        )


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, a ``start`` offset within the document's ``doc_tokens``, a ``length``, and ``ids`` as
    little-endian 32-bit integers. Null text is treated as empty and yields one token. Every row is a document, even
    duplicates and rows with null ids. Other columns are ignored. Special token strings in a text encode as that token.
    """
    tokenizer_bc = configure_session(docs.sparkSession).sparkContext.broadcast(
        tokenizing.read_tokenizer_definition(tokenizer_file)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizing.get_encoder(tokenizer_bc.value)
        for batch in batches:
            ids = encoder.encode_documents(batch["text"], eos_id)
            counts = -(-ids.sizes // capacity)
            row = np.repeat(np.arange(len(ids)), counts)
            start = concat_ranges(np.zeros_like(counts), counts) * capacity
            length = np.minimum(ids.sizes[row] - start, capacity)
            buffers = [
                None,
                *map(
                    pa.py_buffer,
                    (
                        sizes_to_offsets(length) * ID_TYPE.itemsize,
                        ids.values.astype(ID_TYPE),
                    ),
                ),
            ]
            id_bytes = pa.Array.from_buffers(pa.large_binary(), len(row), buffers).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row), start, length, ids.sizes[row], id_bytes],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Materialize the output of ``chunk_documents``, then run ``plan_packing`` and ``apply_packing_plan``."""
    materialized = materialize(chunks)
    return apply_packing_plan(
        materialized, plan_packing(materialized, capacity, max_padding), capacity
    )


def apply_packing_plan(
    chunks: DataFrame,
    patterns: Sequence[PackingPattern],
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the materialized chunks that ``patterns`` was planned for.

    A split chunk yields one row per part, with its own ``start``, ``length`` and ``ids``; null ids stay null.
    Sequence ids are consecutive from 0. Chunks of equal length are assigned to slots by a hash of their source
    position, so the result is independent of input partitioning. Ranking is bucketed by ranges of that hash to avoid
    skew, since most chunks may have the same length. Other columns are preserved.
    """
    spark = chunks.sparkSession
    sort_key, bucket, bucket_offset, rank, part = (temp_column_name() for _ in range(5))
    bucket_bits = get_shuffle_partitions(spark).bit_length() + 1
    chunks = chunks.withColumn(sort_key, F.xxhash64("doc_id", "start", "doc_tokens"))
    chunks = chunks.withColumn(bucket, F.shiftright(sort_key, 64 - bucket_bits))
    slots_bc = spark.sparkContext.broadcast(_Slots(patterns, capacity))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket)
    ) - F.col("count")
    buckets = (
        chunks.groupBy("length", bucket)
        .count()
        .select("length", bucket, preceding_count.alias(bucket_offset))
    )
    # Break ties between chunks of documents with the same id using the columns Spark can hash.
    content_hash = F.xxhash64(
        *(f"`{name}`" for name, dtype in chunks.dtypes if "map<" not in dtype)
    )
    bucket_window = Window.partitionBy("length", bucket).orderBy(sort_key, content_hash)
    ranked = chunks.join(buckets, ["length", bucket]).withColumn(
        rank, F.col(bucket_offset) + F.row_number().over(bucket_window) - 1
    )
    locate_udf = make_batch_udf(
        spark,
        _Slots.PARTS,
        lambda batch: [slots_bc.value.locate(*map(np.asarray, batch.flatten()))],
    )
    parts = ranked.withColumn(
        part, F.explode_outer(locate_udf(F.struct("length", rank))["parts"])
    )
    skipped = F.col(part)["skipped"]
    length = F.col(part)["length"]
    part_columns = {
        "start": F.col("start") + skipped,
        "ids": F.substring(
            "ids", skipped * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        ),
        **{name: F.col(part)[name] for name in ("length", "sequence_id", "offset")},
    }
    return parts.withColumns(part_columns).drop(
        sort_key, bucket, bucket_offset, rank, part
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into ``n_tokens``, ``ids`` padded to ``capacity``, and ordered ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                token_ids,
                capacity * ID_TYPE.itemsize,
                F.lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Pack ``docs`` into training sequences padded with ``eos_id``. Empty input yields no sequences."""
    chunks = chunk_documents(docs, capacity, tokenizer_file, eos_id)
    return assemble_sequences(
        assign_chunks(chunks, capacity, max_padding), capacity, eos_id
    )
