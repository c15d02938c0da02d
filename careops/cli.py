"""Command line: build, refresh, check and query a warehouse, or run one job or stream."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from careops.jobs import discover_jobs
from careops.jobs.quality import published_table_checks
from careops.operators.quality import ChecksFailedError, raise_on_failed_checks
from careops.plans.build import BuildFailed, build
from careops.plans.catalog import BASIC, DATASETS, MAIN, with_inputs
from careops.plans.checks import CheckRun, declared_checks
from careops.plans.clock import advance_clock
from careops.plans.warehouse import Warehouse
from careops.session import create_session
from careops.settings import Settings
from careops.sources.raw import FeedSchemaError
from careops.streaming.runner import start
from careops.streaming.sinks import SINKS

log = logging.getLogger("careops")


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.raw_dir, _build_settings(args))


def _build_settings(args: argparse.Namespace) -> Settings:
    load_options = {
        "keep_versions": not args.current_only,
        "take_late_rows": args.take_late_rows,
    }
    return Settings(warehouse_dir=args.warehouse_dir, as_of=args.as_of, **load_options)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    names = args.datasets or (BASIC if args.basic else MAIN)
    if args.with_inputs:
        names = with_inputs(names)
    build(
        _warehouse(spark, args),
        names,
        incremental=args.command == "refresh",
        resume=not args.start_over,
    )


def _advance(spark: SparkSession, args: argparse.Namespace) -> None:
    advance_clock(_warehouse(spark, args), args.since or args.as_of - timedelta(days=1))


def _run_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    checks = [
        check
        for check in declared_checks()
        if not args.datasets or check.dataset in args.datasets
    ]
    if checks:
        raise_on_failed_checks(CheckRun(_warehouse(spark, args), checks).report())
    log.info("All %d checks passed", len(checks))


def _show_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(_warehouse(spark, args).read(args.dataset), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, args)
    table_names = DATASETS.keys() | warehouse.folder.glob("*")
    warehouse.register_views(
        *table_names.intersection(re.findall(r"\w+", args.statement.lower()))
    )
    _output_result(spark.sql(args.statement), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    result = job(spark, args.raw_dir, _build_settings(args))
    _output_result(result, args)
    if job is published_table_checks:
        raise_on_failed_checks(result)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, args)
    sink = SINKS[args.stream](warehouse)
    start(
        warehouse, sink, interval=args.every, max_files_per_batch=args.max_files
    ).awaitTermination()


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    _warehouse(spark, args).table(args.table).compact()


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in _warehouse(spark, args).tables():
        for folder in table.superseded_folders():
            print(folder)


def _print_catalog() -> None:
    print("Datasets:")
    for name, dataset in DATASETS.items():
        print(
            f"  {name} ({type(dataset).__name__} from {', '.join(dataset.inputs.split())})\n      {dataset.summary}"
        )
    print("Jobs:")
    for name, job in discover_jobs().items():
        print(f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--raw-dir", required=True, help="folder of the raw tables")
    common.add_argument(
        "--warehouse-dir", required=True, help="folder of the stored tables"
    )
    common.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.combine(datetime.now(UTC).date(), time.min),
        help="the moment that rules take as now (default: today at 00:00 UTC)",
    )
    common.add_argument(
        "--current-only",
        action="store_true",
        help="let incremental loads replace older versions",
    )
    common.add_argument(
        "--take-late-rows",
        action="store_true",
        help="load by unseen files, not by load stamps",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = argparse.ArgumentParser(prog="careops", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all datasets and jobs")

    def add_command(
        name: str, action, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, parents=[common, *parents])
        subparser.set_defaults(action=action)
        return subparser

    for name, summary in (
        ("build", "write all tables anew"),
        ("refresh", "load new rows and update all tables"),
    ):
        build_cmd = add_command(name, _run_build, summary)
        build_cmd.add_argument(
            "datasets",
            nargs="*",
            choices=DATASETS,
            metavar="DATASET",
            help="only these tables",
        )
        build_cmd.add_argument(
            "--with-inputs",
            action="store_true",
            help="also the tables that those are made from",
        )
        build_cmd.add_argument(
            "--basic",
            action="store_true",
            help="the first-generation tables, not the main ones",
        )
        build_cmd.add_argument(
            "--start-over", action="store_true", help="do not resume an unfinished run"
        )

    advance_cmd = add_command(
        "advance",
        _advance,
        "bring the day-dependent tables to --as-of and log what changed state",
    )
    advance_cmd.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="log changes since then (default: a day before)",
    )

    check_cmd = add_command(
        "check", _run_checks, "run the declared checks; exit status 1 if any fails"
    )
    check_cmd.add_argument(
        "datasets",
        nargs="*",
        choices=DATASETS,
        metavar="DATASET",
        help="only these datasets",
    )

    add_command(
        "show", _show_dataset, "read one dataset or stored table", output
    ).add_argument("dataset")
    add_command(
        "sql", _run_sql, "query datasets and stored tables by name", output
    ).add_argument("statement")
    add_command("run", _run_job, "run one job", output).add_argument(
        "job", choices=discover_jobs(), metavar="JOB"
    )

    stream_cmd = add_command(
        "stream", _run_stream, "keep a table current from arriving files"
    )
    stream_cmd.add_argument("stream", choices=SINKS)
    stream_cmd.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream_cmd.add_argument("--max-files", type=int, help="most files per micro-batch")

    add_command(
        "compact", _compact_table, "rewrite one table into well-sized files"
    ).add_argument("table")
    add_command(
        "superseded",
        _superseded,
        "print the data folders that no table uses any longer",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(spark or create_session(), args)
    except (
        BuildFailed,
        ChecksFailedError,
        FeedSchemaError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
