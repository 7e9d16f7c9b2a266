"""Intermediate tables on the shared storage configured by ``spark.checkpoint.dir``.

DataFrames that are reused or have a long lineage are materialized there as Parquet. The data then
survives executor loss, and readers benefit from column pruning.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import tune_shuffle_partitions, is_local
from clickmill.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmill-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return the shared folder for files needed for the lifetime of the application, creating it on first use."""
    with _lock:
        root = _get_shared_root(spark).rstrip("/")
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = files.create_application_temp_folder(
                spark, root
            )
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. DataFrames that read them are unusable afterwards."""
    with files.temporary_folder(spark, get_application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage as Parquet and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression="zstd")
    tune_shuffle_partitions(spark, files.size(spark, path))
    return spark.read.schema(rows.schema).parquet(path)
