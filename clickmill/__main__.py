"""Command-line entry point. Run ``python -m clickmill`` or pass this file to ``spark-submit``."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickmill.jobs import erasure, maintenance, refresh
from clickmill.jobs.deliveries import Warehouse
from clickmill.operators.cleaning import with_missing_fields
from clickmill.plans.index import queries
from clickmill.session import build_session
from clickmill.sources import jsonl
from clickmill.streaming import ingest, live_tables, matching
from clickmill.streaming.screening import read_log_stream

STREAM_JOBS = {
    job.name: job
    for job in (ingest.CLEAN_EVENTS, *live_tables.JOBS, matching.CLICK_PURCHASE_PAIRS)
}


def _run_land(spark: SparkSession, args: Namespace) -> None:
    delivery_df = with_missing_fields(spark.read.parquet(args.delivery))
    jsonl.write_events(delivery_df, args.output_dir, args.clear, args.in_parts)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    run_id = args.run_id or refresh.new_run_id()
    job = refresh.RefreshJob(
        args.output_dir, args.manifest, run_id, keep_journal=args.journal
    )
    manifest = job.from_files(spark, args.input_dir, args.pattern, args.extra_field)
    print(json.dumps(manifest, indent=2, sort_keys=True))


def _run_deliver(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.output_dir)
    delivery_df = spark.read.parquet(args.delivery)
    if args.number == 0:
        warehouse.load(delivery_df)
    else:
        warehouse.apply(delivery_df, args.number)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    writer = STREAM_JOBS[args.job].writer(
        read_log_stream(spark, args.inbox), args.output_dir, args.every
    )
    writer.start().awaitTermination()


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    print(json.dumps(maintenance.compact(spark, args.table_dir)))


def _compare(spark: SparkSession, args: Namespace) -> None:
    diff_df = maintenance.compare_runs(spark, args.old_dir, args.new_dir)
    changed_df = diff_df.where("added_rows + removed_rows + changed_rows > 0")
    for row in changed_df.orderBy("table_name", "date").collect():
        print(json.dumps(row.asDict(), default=str))


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    print(
        json.dumps(erasure.erase_users(spark.read.parquet(args.users), args.output_dir))
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df = queries()[args.name](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="clickmill", description="Event-log cleaning and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    land = subparsers.add_parser(
        "land", help="write a Parquet delivery as daily JSON Lines files"
    )
    land.add_argument("delivery")
    land.add_argument("output_dir")
    land.add_argument(
        "--clear", action="store_true", help="also drop the dates that are not written"
    )
    land.add_argument(
        "--in-parts",
        action="store_true",
        help=f"write {jsonl.PARTS_PATTERN} with all tasks",
    )
    land.set_defaults(command=_run_land)

    job = subparsers.add_parser(
        "refresh",
        help="turn a folder of JSON Lines files into six tables and a manifest",
    )
    job.add_argument("input_dir")
    job.add_argument("output_dir")
    job.add_argument(
        "--manifest", help="where the manifest goes; by default beside the tables"
    )
    job.add_argument(
        "--pattern",
        default=jsonl.INPUT_PATTERN,
        help="the files to read (default: %(default)s)",
    )
    job.add_argument(
        "--run-id", help="repeat the id of a stopped run to keep the tables it finished"
    )
    job.add_argument(
        "--extra-field",
        action="append",
        default=[],
        help="a further field to quarantine as a column",
    )
    job.add_argument(
        "--journal", action="store_true", help="let deliveries follow this run"
    )
    job.set_defaults(command=_run_refresh)

    deliver = subparsers.add_parser(
        "deliver", help="bring the six tables up to date with a Parquet delivery"
    )
    deliver.add_argument(
        "number",
        type=int,
        help="0 starts the tables anew; later deliveries count up from 1",
    )
    deliver.add_argument("delivery")
    deliver.add_argument("output_dir")
    deliver.set_defaults(command=_run_deliver)

    stream = subparsers.add_parser(
        "stream", help="start or resume a streaming job over arriving Parquet files"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("inbox")
    stream.add_argument("output_dir")
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it the job stops once caught up",
    )
    stream.set_defaults(command=_run_stream)

    compact = subparsers.add_parser(
        "compact", help="make each date folder of an event table one sorted file"
    )
    compact.add_argument("table_dir")
    compact.set_defaults(command=_run_compact)

    compare = subparsers.add_parser(
        "compare", help="list the tables and dates in which two runs differ"
    )
    compare.add_argument("old_dir")
    compare.add_argument("new_dir")
    compare.set_defaults(command=_compare)

    erase = subparsers.add_parser(
        "erase", help="take users out of the six tables and restate their figures"
    )
    erase.add_argument("users", help="a Parquet table with the column user_id")
    erase.add_argument("output_dir")
    erase.set_defaults(command=_run_erase)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of Parquet input tables"
    )
    query.add_argument(
        "name", choices=sorted(queries()), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--save",
        help="a new folder for the result; without it the first rows are shown",
    )
    query.set_defaults(command=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(build_session(), args)


if __name__ == "__main__":
    main()
