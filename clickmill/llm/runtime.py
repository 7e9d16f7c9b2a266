"""Spark session configuration, UDF and column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.sources.scratch import materialize
from clickmill.sources.shipping import ship_library

# Each row is a whole document, while Spark's defaults suit rows 100x smaller. These settings only affect memory usage
# and never override values already set on the session.
PREFERRED_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Tune batch sizes for documents, and ship the library to executors that may not have it installed."""
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return ship_library(spark)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame and have Spark clean up its shuffle files before the next step."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD so the column can be decoded. Spark allows arbitrary bytes in strings."""
    return F.make_valid_utf8(name).alias(name)


def make_batch_udf(
    spark: SparkSession, schema_ddl: str, func: Callable[[pa.Array], Iterable]
) -> Callable[..., Column]:
    """Create an Arrow UDF returning a ``schema_ddl`` struct. ``func`` maps a batch to one array per field."""
    configure_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batch(values: pa.Array) -> pa.Array:
        arrays = [
            pa.array(array, field.type)
            for array, field in zip(func(values), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batch, schema)


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns with the same names.

    The struct is passed through ``explode`` so that a downstream filter on one field can't make Spark evaluate it twice.
    """
    name = temp_column_name()
    df = df.select("*", F.explode(F.array(struct_col)).alias(name))
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
