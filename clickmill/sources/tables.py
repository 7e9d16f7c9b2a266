"""Parquet tables partitioned as ``TABLE/date=yyyy-MM-dd/``."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickmill.session import get_shuffle_partitions
from clickmill.sources import files

PARQUET_OPTIONS = {"compression": "snappy", "parquet.block.row.count.limit": 64_000}
BATCH = "batch"

# Enough partitions to make hash collisions between dates rare, so Spark can coalesce them into balanced tasks.
_MIN_DATE_PARTITIONS = 256

BATCHES_PER_SPAN = 32


def get_partition_dates(rows: DataFrame) -> list[str]:
    """Return the sorted distinct dates in ``rows``. Safe to collect, as their number is independent of data volume."""
    return sorted(
        row[0]
        for row in rows.select("date").distinct().selectExpr("string(date)").collect()
    )


def date_filter(dates: Collection[str]) -> Column:
    """Build a ``date IN (...)`` predicate that lets Parquet scans prune partitions and row groups."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"date IN ({literals})" if dates else "false")


@dataclass(frozen=True)
class Layout:
    """The file layout within a date partition.

    ``order`` sorts each file, nulls last. A ``compact`` table has few rows per date regardless of input volume and
    gets one file per date. ``arranged`` means the input already has few dates per task, so the shuffle is skipped.
    Otherwise Spark splits large date partitions into evenly sized files.
    """

    order: tuple[str, ...] = ()
    compact: bool = False
    arranged: bool = False

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` for writing, as required by this layout."""
        spark = rows.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        if self.arranged:
            return rows
        if self.compact:
            return rows.repartitionById(num_partitions, F.unix_date("date"))
        # The rebalance hint requires AQE, which is disabled in the micro-batches of a stateful stream.
        if spark.conf.get("spark.sql.adaptive.enabled") == "true":
            return rows.hint(
                "rebalance", max(num_partitions, _MIN_DATE_PARTITIONS), "date"
            )
        return rows.repartitionByRange(
            num_partitions, "date", F.xxhash64(*rows.columns)
        )

    def write(
        self, rows: DataFrame, path: str, partition_cols: list[str], overwrite_mode: str
    ) -> None:
        """Write ``rows`` to ``path``, partitioned by ``partition_cols``."""
        _write_sorted(
            self.spread(rows), path, partition_cols, self.order, overwrite_mode
        )


def _write_sorted(
    rows: DataFrame,
    path: str,
    partition_cols: list[str],
    sort_cols: Iterable[str],
    overwrite_mode: str,
    **options: str,
) -> None:
    (
        rows.sortWithinPartitions(*partition_cols, *map(F.asc_nulls_last, sort_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .options(**PARQUET_OPTIONS | options)
        .parquet(path, partitionBy=partition_cols)
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def _read_folders(
    spark: SparkSession, path: str, schema: StructType, pattern: str
) -> DataFrame:
    """Read the partitions matching a glob without listing the others. Return an empty DataFrame if none match."""
    if not files.exists(spark, f"{path}/{pattern}"):
        return _empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(f"{path}/{pattern}")
        .selectExpr(*schema.names)
    )


def _partition_glob(column: str, values: Iterable[str]) -> str:
    return f"{column}={{{','.join(values)}}}"


@dataclass(frozen=True)
class Table:
    """An output table. The declared schema keeps it readable even when it is empty."""

    name: str
    ddl: str
    layout: Layout = Layout()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, including the ``date`` partition column."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The declared column names. Unlike ``schema``, this does not require an active SparkSession."""
        return [column.split()[0] for column in self.ddl.split(",")]

    def path(self, root: str) -> str:
        """Return the table's directory under ``root``."""
        return f"{root}/{self.name}"

    def read(
        self, spark: SparkSession, root: str, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given date partitions."""
        pattern = "date=*" if dates is None else _partition_glob("date", dates)
        return _read_folders(spark, self.path(root), self.schema, pattern)

    def replace(self, rows: DataFrame, root: str) -> DataFrame:
        """Overwrite the whole table, dropping partitions absent from ``rows``, and read the result back.

        Columns outside the declared schema are also written.
        """
        self.layout.write(rows, self.path(root), ["date"], "static")
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(self.path(root))
            .select(*rows.columns)
        )

    def replace_dates(self, rows: DataFrame, root: str) -> None:
        """Overwrite only the date partitions present in ``rows``."""
        self.layout.write(
            rows.select(*self.schema.names), self.path(root), ["date"], "dynamic"
        )


def _with_batch_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH, LongType())])


@dataclass(frozen=True)
class BatchLog:
    """An output table written incrementally and partitioned as ``date=.../batch=N/``.

    Each batch overwrites only its own partitions, so retries are idempotent.
    """

    path: str
    schema: StructType
    layout: Layout = Layout()

    def put(self, rows: DataFrame, batch_id: int, start_anew: bool = False) -> None:
        """Write ``rows`` as batch ``batch_id``. If ``start_anew`` is set, overwrite all existing batches."""
        batch_df = rows.selectExpr(*self.schema.names, f"{batch_id} AS {BATCH}")
        self.layout.write(
            batch_df, self.path, ["date", BATCH], "static" if start_anew else "dynamic"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches, including the ``batch`` column."""
        return _read_folders(spark, self.path, _with_batch_field(self.schema), "date=*")


@dataclass(frozen=True)
class StateLog:
    """A job's intermediate state for each batch, partitioned as ``month=yyyy-MM/span=S/part=N/``.

    Late events spread each batch over many dates. Partitioning by month limits the file count without a shuffle, and
    files are sorted by date so readers can still skip other dates. Each batch overwrites only its own ``part``, so
    retries are idempotent. Once a span of batches is complete, its parts are compacted into a few large files.
    """

    path: str
    schema: StructType
    batches_per_span: int = BATCHES_PER_SPAN

    def put(self, rows: DataFrame, batch_id: int, start_anew: bool = False) -> None:
        """Write ``rows`` as batch ``batch_id``, finalizing earlier batches. ``start_anew`` overwrites the whole log."""
        span, offset = divmod(batch_id, self.batches_per_span)
        batch_df = rows.selectExpr(
            *self.schema.names, f"{batch_id}L AS {BATCH}", f"{batch_id} AS part"
        )
        self._write(batch_df, span, ["part"], "static" if start_anew else "dynamic")
        if span and not offset:
            previous_span_df = self._read(
                rows.sparkSession, f"month=*/span={span - 1}/part=*"
            )
            self._write(Layout().spread(previous_span_df), span - 1, [], "dynamic")

    def _write(
        self,
        rows: DataFrame,
        span: int,
        subpartition_cols: list[str],
        overwrite_mode: str,
    ) -> None:
        df = rows.selectExpr(
            "*",
            "left(string(date), length(string(date)) - 3) AS month",
            f"{span} AS span",
        )
        _write_sorted(
            df,
            self.path,
            ["month", "span", *subpartition_cols],
            ["date"],
            overwrite_mode,
            compression="zstd",
        )

    def read(
        self, spark: SparkSession, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read all batches, including the ``batch`` column, optionally filtered to the given dates."""
        if dates is None:
            return self._read(spark, "month=*")
        return self._read(
            spark, _partition_glob("month", {date[:-3] for date in dates})
        ).where(date_filter(dates))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read batch ``batch_id``, which must be the latest, as earlier batches may have been compacted."""
        return self._read(
            spark, f"month=*/span={batch_id // self.batches_per_span}/part={batch_id}"
        )

    def _read(self, spark: SparkSession, pattern: str) -> DataFrame:
        schema = _with_batch_field(self.schema)
        source = f"{self.path}/{pattern}"
        if not files.exists(spark, source):
            return _empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(source, recursiveFileLookup=True)
