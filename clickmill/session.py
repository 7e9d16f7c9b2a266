"""Spark session settings."""

from math import ceil

from pyspark.sql import SparkSession

# Required for correctness: dates are UTC, timestamps are stored as microseconds, and a duplicate key in a JSON
# object resolves to its last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# The remaining settings only affect performance and don't override values already set on the session.
_STREAMING = "org.apache.spark.sql.execution.streaming"
PREFERRED_SETTINGS = {
    # With isolation on, each streaming query run gets its own class loader and recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Events take about ten times their stored size in memory, and a task should sort its input without spilling.
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming deduplication state holds every event id, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Local mode: parallelize even small stages across cores, and skip extra checkpoint file operations.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16MB",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Static settings that can't be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and streams rerun the same stages, and one pass generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

ROWS_PER_TASK = 500_000
STORED_BYTES_PER_PARTITION = 24 * 2**20
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and keeps the number of rows per task bounded."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def tune_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Raise the initial AQE shuffle partition count, if needed, for a Parquet table of the given size.

    Spark coalesces small partitions, but never splits those of a sort or an aggregation.
    """
    num_partitions = ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    ):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, num_partitions)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        deployment_settings = {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": str(cores),
        }
    else:
        deployment_settings = {"spark.sql.shuffle.partitions": str(max(200, 4 * cores))}
    for name, value in {**PREFERRED_SETTINGS, **deployment_settings}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("clickmill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())
