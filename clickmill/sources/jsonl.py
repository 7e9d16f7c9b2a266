"""Read and write event logs as JSON Lines files in ``date=yyyy-MM-dd`` partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.json_text import (
    is_blank,
    is_truthy,
    member_as_json,
    member_as_text,
    with_json_object,
    with_json_value,
)
from clickmill.schema import EVENT_FIELDS
from clickmill.session import configure, get_shuffle_partitions
from clickmill.sources import files, hidden
from clickmill.sources.scratch import materialize
from clickmill.sources.tables import get_partition_dates

DAILY_FILE = "events.jsonl"
INPUT_PATTERN = f"date=*/{DAILY_FILE}"
PARTS_PATTERN = "date=*/part-*.txt"

# Sort key for ingestion order: file, input split offset, then row position within the reading task.
FILE_ORDER = ("file_path", "split_start", "task_row")


def is_input_file(file_path: Column) -> Column:
    """Return whether a path relative to the log's root matches ``INPUT_PATTERN``."""
    return file_path.rlike(r"\Adate=[^/]*/events\.jsonl\z")


def _file_path(spark: SparkSession, root: str) -> Column:
    """Return a ``file_path`` column with each line's source path relative to ``root``."""
    encoded = F.substr(
        "_metadata.file_path", F.lit(len(files.to_uri(spark, root).rstrip("/")) + 2)
    )
    # Escape plus signs, which url_decode would convert to spaces.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_path")


def read_lines(
    spark: SparkSession, root: str, pattern: str = INPUT_PATTERN
) -> DataFrame:
    """Read all lines of the files under ``root`` that match a glob. Matching folders are skipped.

    Returns ``line_text`` and the ``FILE_ORDER`` columns. Large files are split across tasks.
    """
    paths = files.list_escaped_files(configure(spark), f"{root}/{pattern}")
    if not paths:
        raise FileNotFoundError(f"nothing matches {root}/{pattern}")
    return spark.read.text(paths, lineSep="\n").select(
        _file_path(spark, root),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("task_row"),
        F.col("value").alias("line_text"),
    )


def read_visible_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all non-hidden files under ``root`` into ``file_path`` and ``line_text`` columns."""
    lines = configure(spark).read.text(root, lineSep="\n", recursiveFileLookup=True)
    return lines.select(_file_path(spark, root), F.col("value").alias("line_text"))


def read_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root``, including hidden ones, into ``file_path`` and ``line_text`` columns."""
    lines = read_visible_lines(spark, root)
    if staging := hidden.stage_hidden_files(spark, root):
        return lines.union(
            read_visible_lines(spark, staging).withColumn(
                "file_path", hidden.original_path("file_path")
            )
        )
    return lines


def stream_lines(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    """Stream ``file_path`` and ``line_text`` from the daily files. Files must be delivered atomically."""
    reader = files.file_stream_reader(configure(spark)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    lines = reader.text(
        f"{root}/{INPUT_PATTERN}", lineSep="\n", pathGlobFilter=DAILY_FILE
    )
    lines_with_path = lines.select(
        _file_path(spark, root), F.col("value").alias("line_text")
    )
    return lines_with_path.where(is_input_file(F.col("file_path")))


def with_parsed_record(
    lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add a ``record`` column with ``fields`` parsed as strings; null unless the line is exactly one JSON object."""
    return with_json_object(lines, "record", "line_text", fields)


def record_field(name: str) -> Column:
    """Extract a field of ``record`` as its raw log type; null if it is missing or a JSON null."""
    if name not in ("is_bot", "payload"):
        return member_as_text("line_text", name, f"record.`{name}`")
    json_text = member_as_json("line_text", name, f"record.{name}")
    return is_truthy(json_text) if name == "is_bot" else json_text


def parse_events(lines: DataFrame) -> DataFrame:
    """Add the event fields parsed from ``line_text``. Blank lines are skipped; a malformed line fails the job."""
    parse_error = F.raise_error(
        F.concat(F.lit("a line is not a JSON object in "), "file_path")
    )
    return (
        with_parsed_record(lines.where(~is_blank(F.col("line_text"))))
        .withColumn("record", F.coalesce("record", parse_error))
        .select(
            *lines.columns, *(record_field(name).alias(name) for name in EVENT_FIELDS)
        )
    )


def with_extra_fields(
    records: DataFrame, declared_fields: Sequence[str] = ()
) -> DataFrame:
    """Replace the ``line_text`` of parsed records with the fields it contains outside the event schema.

    Each key in ``declared_fields`` becomes a string column. ``extra_keys`` lists all extra keys in sorted order, and
    ``extra_fields`` holds them with their values as a JSON object.
    """
    reserved_names = {
        name.lower()
        for name in (*records.columns, "record", "_end", "extra_keys", "extra_fields")
    }
    if invalid := [
        name
        for name in declared_fields
        if name.lower() in reserved_names or set(name) & set("`'\\")
    ]:
        raise ValueError(
            f"these extra fields can't be columns, but are in extra_fields: {', '.join(invalid)}"
        )
    extras_sql = f"map_filter(parse_json(line_text)::map<string, variant>, (key, value) -> key NOT IN {EVENT_FIELDS})"
    return with_parsed_record(records, declared_fields).select(
        *records.drop("line_text").columns,
        *(record_field(name).alias(name) for name in declared_fields),
        F.expr(f"array_join(sort_array(map_keys({extras_sql})), ',') AS extra_keys"),
        F.expr(f"to_json({extras_sql}) AS extra_fields"),
    )


def get_present_fields(lines: DataFrame) -> set[str]:
    """Return the event fields that appear as a key in at least one line, even with a null value."""
    keys = F.array_intersect(F.json_object_keys("line_text"), F.lit(list(EVENT_FIELDS)))
    return {row[0] for row in lines.select(F.explode(keys)).distinct().collect()}


def read_numbered_events(
    spark: SparkSession,
    root: str,
    pattern: str = INPUT_PATTERN,
    line_if: Column | None = None,
) -> DataFrame:
    """Read events from the matching files, each with its ``file_path`` and its ``record_no`` within that file.

    If ``line_if`` is given, events that satisfy the predicate retain their ``line_text``.

    Records are numbered locally within each input split. Only per-split counts are shuffled to compute
    the split offsets, so a file is never sorted or moved into a single task.
    """
    split_keys = ["file_path", "split_start"]
    line_columns = (
        {} if line_if is None else {"line_text": F.when(line_if, F.col("line_text"))}
    )
    records = materialize(
        parse_events(read_lines(spark, root, pattern))
        .withColumns({"task_row": F.monotonically_increasing_id(), **line_columns})
        .select(*FILE_ORDER, *EVENT_FIELDS, *line_columns)
    )
    cumulative_count = F.sum("records").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        records.groupBy(*split_keys)
        .agg(F.count("*").alias("records"), F.max("task_row").alias("last_row"))
        .select(*split_keys, (cumulative_count - F.col("last_row")).alias("offset"))
    )
    record_no = F.col("task_row") + F.col("offset")
    return records.join(offsets, split_keys).select(
        "file_path", record_no.alias("record_no"), *EVENT_FIELDS, *line_columns
    )


def _to_json_lines(raw_df: DataFrame) -> DataFrame:
    """Serialize each row to ``line_text``. Valid payloads are embedded as is to preserve number formatting."""

    def serialize_fields(names: list[str]) -> Column:
        return F.btrim(
            F.to_json(F.struct(*names), {"ignoreNullFields": "false"}), F.lit("{}")
        )

    keys = sorted(EVENT_FIELDS)
    before = keys[: keys.index("payload")]
    after = keys[keys.index("payload") + 1 :]
    nested_payload = F.concat(F.lit('"payload":'), F.translate("payload", "\r\n", "  "))
    payload = F.when(F.isnotnull("parsed"), nested_payload).otherwise(
        serialize_fields(["payload"])
    )
    line = F.concat(
        F.lit("{"),
        F.concat_ws(",", serialize_fields(before), payload, serialize_fields(after)),
        F.lit("}"),
    )
    parsed_df = with_json_value(raw_df, "parsed", "payload")
    return parsed_df.select(
        F.col("source_date").alias("date"), "ingest_seq", line.alias("line_text")
    )


def write_events(
    raw_df: DataFrame,
    root: str,
    clear_other_dates: bool = False,
    in_parts: bool = False,
) -> None:
    """Write events to ``date=SOURCE_DATE/events.jsonl`` in ``ingest_seq`` order, overwriting the affected partitions.

    Keys are sorted, nulls are explicit, and the payload is nested, or quoted if it is not valid JSON. Each file is
    written by a single task. For large partitions, ``in_parts`` instead writes files matching ``PARTS_PATTERN`` in
    parallel. These are range-partitioned by ``ingest_seq``, so reading them in name order restores ingestion order.
    """
    spark = configure(raw_df.sparkSession)
    dates = (
        []
        if in_parts
        else get_partition_dates(raw_df.selectExpr("source_date AS date"))
    )
    if in_parts:
        repartitioned_df = raw_df.repartitionByRange("source_date", "ingest_seq")
    else:
        # Partition by date so that a task doesn't have to sort several dates at once.
        repartitioned_df = raw_df.repartitionById(
            max(len(dates), get_shuffle_partitions(spark)), F.unix_date("source_date")
        )
    (
        _to_json_lines(repartitioned_df)
        .sortWithinPartitions("date", "ingest_seq")
        .drop("ingest_seq")
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="static" if clear_other_dates else "dynamic",
            maxRecordsPerFile=0,
        )
        .partitionBy("date")
        .text(root)
    )
    for date in dates:
        (part_file,) = files.glob(spark, f"{root}/date={date}/part-*")
        files.move(spark, part_file, f"{root}/date={date}/{DAILY_FILE}")
