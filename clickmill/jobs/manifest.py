"""Read and write the manifest, the JSON audit record of a batch run."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.schema import DROP_RULES
from clickmill.sources import files
from clickmill.sources.catalog import OUTPUT_TABLES

MANIFEST_NAME = "pipeline_manifest.json"
ROWS_DROPPED_KEY = "rows_dropped_per_qc_rule"
ROWS_WRITTEN_KEY = "rows_written_per_output_table"

RULE_COUNTS = (*DROP_RULES, "null_country_code_flagged")
_SCHEMA = f"""
    run_timestamp string, status string, input_file_count bigint, rows_ingested bigint,
    {ROWS_DROPPED_KEY} struct<{", ".join(f"{rule} bigint" for rule in RULE_COUNTS)}>,
    {ROWS_WRITTEN_KEY} map<string, bigint>, wall_clock_duration_seconds double
"""


def default_path(output_dir: str) -> str:
    """Return the default manifest path, alongside the output tables."""
    return f"{output_dir}/{MANIFEST_NAME}"


def write(spark: SparkSession, path: str, manifest: dict) -> None:
    """Write a manifest to ``path``, overwriting any existing one."""
    files.write_text(spark, path, json.dumps(manifest, indent=2, sort_keys=True) + "\n")


def read_flat_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Return one flattened row per manifest matching a path or glob."""
    return spark.read.json(
        path, schema=_SCHEMA, multiLine=True, mode="FAILFAST"
    ).select(
        "run_timestamp",
        "status",
        "input_file_count",
        "rows_ingested",
        f"{ROWS_DROPPED_KEY}.*",
        *(
            F.col(ROWS_WRITTEN_KEY)[table.name].alias(f"{table.name}_rows")
            for table in OUTPUT_TABLES
        ),
        "wall_clock_duration_seconds",
    )


def read_table_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the run ``status`` and written row count (``manifest_rows``) for each ``table_name`` in a manifest."""
    table_names = [table.name for table in OUTPUT_TABLES]
    manifest_df = read_flat_manifests(spark, path).withColumnsRenamed(
        {f"{name}_rows": name for name in table_names}
    )
    return manifest_df.unpivot("status", table_names, "table_name", "manifest_rows")
