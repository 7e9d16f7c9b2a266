"""Restore log files from an archive table that holds one row per line."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from clickmill.session import get_shuffle_partitions
from clickmill.sources import files
from clickmill.sources.scratch import new_scratch_path


def restore_files(lines: DataFrame) -> str:
    """Write each ``line_text`` to its ``file_path`` in ``line_id`` order and return the new scratch folder.

    Executors write the files and the driver only renames them. Each file is written by a single task, from a sort
    that can spill to disk. File size is therefore not limited by memory, but the largest file determines the runtime.
    """
    spark = lines.sparkSession
    staging = new_scratch_path(spark, "parts")
    root = new_scratch_path(spark, "log")
    ordered = lines.repartition(
        get_shuffle_partitions(spark), "file_path"
    ).sortWithinPartitions("file_path", "line_id")
    ordered.select("file_path", "line_text").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("file_path").text(staging)

    files.make_folder(spark, root)
    for part_file in files.glob(spark, f"{staging}/file_path=*/part-*"):
        relative_path = unquote(
            part_file.rpartition("/")[0].rpartition("/file_path=")[2]
        )
        if ".." in relative_path.split("/"):
            raise ValueError(
                f"archived path leads out of the log folder: {relative_path}"
            )
        files.move(spark, part_file, f"{root}/{relative_path}")
    return root
