"""Find document boundaries in flat token files that have no index.

Each file contains only fixed-width token ids, with a separator after each document. Files are split into blocks that
tasks scan independently. A prefix scan over one summary row per block then gives each block the start offset of its
first document and the number of preceding documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.llm.runtime import configure_session
from clickmill.session import get_shuffle_partitions
from clickmill.sources import files
from clickmill.sources.scratch import materialize

BLOCK_TOKENS = 2**21

# The prefix scan runs within sections of this many blocks, then across sections, to parallelize even one huge file.
_SECTION_BLOCKS = 1024
_ROWS_PER_BATCH = 2**14


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``n_bytes`` of files in a directory or matching a glob, without reading their content."""
    listing = spark.read.format("binaryFile").load(pattern)
    return listing.select(
        F.col("_metadata.file_path").alias("path"), F.col("length").alias("n_bytes")
    )


def _split_into_blocks(
    token_files: DataFrame, id_bytes: int, block_tokens: int
) -> DataFrame:
    truncation_error = F.raise_error(
        F.concat("path", F.lit(f" does not hold whole ids of {id_bytes} bytes"))
    )
    file_tokens = F.when(
        F.col("n_bytes") % id_bytes == 0, F.expr(f"n_bytes div {id_bytes}")
    ).otherwise(truncation_error)
    return (
        token_files.where(F.col("path").isNotNull() & (F.col("n_bytes") > 0))
        .groupBy("path")
        .agg(F.max("n_bytes").alias("n_bytes"))
        .select("path", file_tokens.alias("file_tokens"))
        .withColumn(
            "block",
            F.explode(F.expr(f"sequence(0L, (file_tokens - 1) div {block_tokens})")),
        )
        .repartition(get_shuffle_partitions(token_files.sparkSession), "path", "block")
    )


def _scan_blocks(
    blocks: DataFrame, separator: int, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    """Find the documents that end in each block, indexed by ``place``. The first one's ``start`` is left null."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, file_tokens, block in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            block_start = block * block_tokens
            size = min(block_tokens, file_tokens - block_start)
            filesystem, path = files.resolve_executor_path(uri)
            with filesystem.open_input_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(
                        size * id_type.itemsize, block_start * id_type.itemsize
                    ),
                    id_type,
                    size,
                )
            ends = np.flatnonzero(ids == separator) + block_start
            if block_start + size == file_tokens and ids[-1] != separator:
                ends = np.append(ends, file_tokens)
            doc_indices = np.arange(len(ends))
            starts = pa.array(np.roll(ends, 1) + 1, mask=doc_indices == 0)
            for i in range(0, len(ends), _ROWS_PER_BATCH):
                spans = pa.record_batch(
                    {"place": doc_indices, "start": starts, "end": ends}
                )[i : i + _ROWS_PER_BATCH]
                for name, value in {
                    "path": uri,
                    "file_tokens": file_tokens,
                    "block": block,
                }.items():
                    spans = spans.append_column(name, pa.repeat(value, len(spans)))
                yield spans

    return blocks.mapInArrow(
        scan_partition,
        "place long, start long, end long, path string, file_tokens long, block long",
    )


def _exclusive_prefix_scan(summaries: DataFrame) -> DataFrame:
    """Compute each block's preceding document count (``documents_before``) and first offset (``first_start``)."""

    def preceding_window(order_col: str, *partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    section_window = preceding_window("block", "path", "section")
    file_window = preceding_window("section", "path")
    blocks = summaries.withColumn("section", F.expr(f"block div {_SECTION_BLOCKS}"))
    sections = (
        blocks.groupBy("path", "section")
        .agg(F.sum("found").alias("found"), F.max("last_end").alias("last_end"))
        .withColumns(
            {
                "n": F.sum("found").over(file_window),
                "end": F.max("last_end").over(file_window),
            }
        )
        .drop("found", "last_end")
    )
    return blocks.join(sections, ["path", "section"]).select(
        "path",
        "block",
        (F.zeroifnull("n") + F.zeroifnull(F.sum("found").over(section_window))).alias(
            "documents_before"
        ),
        (
            F.coalesce(F.max("last_end").over(section_window), "end", F.lit(-1)) + 1
        ).alias("first_start"),
    )


def scan_documents(
    token_files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files listed by ``path`` and ``n_bytes``, read as NumPy dtype ``id_type``.

    ``doc_index`` is zero-based within each file, ``start`` is the offset of the first token, and ``n_tokens`` excludes
    the separator. Consecutive separators produce an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false. Empty files and rows with a null path or size are skipped, duplicate
    paths are read once, and other columns are ignored. A file that ends partway through an id raises an error.
    """
    configure_session(token_files.sparkSession)
    dtype = np.dtype(id_type)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"ids of type {id_type} can't be {separator}")
    spans = materialize(
        _scan_blocks(
            _split_into_blocks(token_files, dtype.itemsize, block_tokens),
            separator,
            dtype,
            block_tokens,
        )
    )
    summaries = spans.groupBy("path", "block").agg(
        F.count("*").alias("found"), F.max("end").alias("last_end")
    )
    return (
        spans.join(_exclusive_prefix_scan(summaries), ["path", "block"])
        .withColumn("start", F.coalesce("start", "first_start"))
        .selectExpr(
            "path",
            "documents_before + place AS doc_index",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )


def file_totals(documents: DataFrame) -> DataFrame:
    """Aggregate scanned documents by ``path`` into ``n_documents``, total ``n_tokens`` and the ``longest`` length."""
    return documents.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
