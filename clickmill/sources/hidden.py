"""Stage hidden files, which Spark's readers skip because the file or folder name marks them as incomplete.

Interrupted uploads leave such files behind. Executors find them and copy them to paths that Spark will read.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, copy_files
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickmill.sources import files
from clickmill.sources.scratch import new_scratch_path
from clickmill.sources.shipping import ship_library

_HIDDEN_PATH = re.compile(
    r"(^|/)(\.[^/]*|_(?!(common_)?metadata[^/]*/)[^/=]*|[^/]*\._COPYING_)(/|$)"
)
_CHECKSUM_NAME = re.compile(r"(^|/)\.([^/]+)\.crc$")


def _copy_hidden_files(src_uri: str, entry: str, dst_uri: str) -> int:
    """Copy the hidden files at or under ``entry``, wrapping each path segment in dashes, and return the file count."""
    (src_fs, src_dir), (dst_fs, dst_dir) = files.resolve_executor_path(
        src_uri
    ), files.resolve_executor_path(dst_uri)
    entry_info = src_fs.get_file_info(f"{src_dir}/{entry}")
    copied_count = 0
    for info in (
        [entry_info]
        if entry_info.is_file
        else src_fs.get_file_info(FileSelector(entry_info.path, recursive=True))
    ):
        relative_path = info.path[len(src_dir) + 1 :]
        # On the local filesystem, Hadoop writes a checksum file next to each data file.
        data_path = _CHECKSUM_NAME.sub(r"\1\2", info.path)
        is_checksum = data_path != info.path and src_fs.get_file_info(data_path).is_file
        if info.is_file and _HIDDEN_PATH.search(relative_path) and not is_checksum:
            dst_path = f"{dst_dir}/-{relative_path.replace('/', '-/-')}-"
            dst_fs.create_dir(dst_path.rpartition("/")[0])
            copy_files(info.path, dst_path, src_fs, dst_fs)
            copied_count += 1
    return copied_count


def stage_hidden_files(spark: SparkSession, root: str) -> str | None:
    """Return a scratch folder with visible copies of the hidden files under ``root``, or ``None`` if there are none."""
    entries = [path.rpartition("/")[2] for path in files.glob(spark, f"{root}/*")]
    if not entries:
        return None
    staging_dir = new_scratch_path(ship_library(spark), "revealed")
    root_uri = files.to_uri(spark, root).rstrip("/")
    staging_uri = files.to_uri(spark, staging_dir)

    def copy_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied_counts = [
                _copy_hidden_files(root_uri, entry, staging_uri)
                for entry in batch["entry"].to_pylist()
            ]
            yield pa.record_batch({"copied": copied_counts})

    entry_df = spark.createDataFrame(pa.table({"entry": entries})).repartition(
        spark.sparkContext.defaultParallelism
    )
    return (
        staging_dir
        if entry_df.mapInArrow(copy_entries, "copied long")
        .agg(F.sum("copied"))
        .first()[0]
        else None
    )


def original_path(staged_path_col: str) -> Column:
    """Return the original relative path of a hidden file, given the column holding its staged path."""
    return F.regexp_replace(staged_path_col, r"\A-|-(/)-|-\z", "$1")
