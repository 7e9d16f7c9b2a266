"""Input table readers for the built-in queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from clickmill.operators import cleaning
from clickmill.operators.calendar import Period
from clickmill.session import configure, tune_shuffle_partitions
from clickmill.sources import files
from clickmill.sources.archive import restore_files
from clickmill.sources.scratch import materialize, new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory), tuning shuffle partitions to its size."""
    path = f"{data_dir}/{name}.parquet"
    tune_shuffle_partitions(configure(spark), files.size(spark, path))
    return spark.read.parquet(path)


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return read_table(spark, data_dir, "raw_events")


def read_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental delivery that follows the raw log."""
    return read_table(spark, data_dir, "delta_events")


def prepare_log_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived JSON Lines files and return their directory."""
    return restore_files(read_table(spark, data_dir, "raw_event_lines"))


def get_log_period(spark: SparkSession, data_dir: str) -> Period:
    """Return the date range from the log's first daily partition to its last."""
    return Period.of(read_raw_log(spark, data_dir))


def events(spark: SparkSession, data_dir: str, *payload_columns: str) -> DataFrame:
    """Return valid events with the given payload columns, for operators that read them once."""
    return cleaning.get_valid_events(read_raw_log(spark, data_dir), payload_columns)


def materialize_events(
    spark: SparkSession, data_dir: str, *columns: str, only: Column | str = "true"
) -> DataFrame:
    """Materialize the given columns of valid events matching ``only``, so repeated reads don't rerun cleaning."""
    return materialize(events(spark, data_dir, *columns).where(only).select(*columns))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in scratch storage."""
    return output_dir or new_scratch_path(spark, "output")
