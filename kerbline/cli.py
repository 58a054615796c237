"""Command-line interface. See ``python -m kerbline --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.errors import KerblineError, TargetBusyError
from kerbline.loading.batches import BATCH_KEYS
from kerbline.loading.csv_import import import_exports
from kerbline.loading.end_to_end import build_warehouse
from kerbline.loading.loader import load_staging, load_until_error
from kerbline.loading.warehouse import Progress, open_seeded_target
from kerbline.plans.catalog import named_queries
from kerbline.quality.audits import table_counts
from kerbline.runtime.scratch import released_afterwards
from kerbline.session import build_session
from kerbline.sources.housekeeping import list_unreferenced_folders
from kerbline.sources.store import TableStore, open_target
from kerbline.sources.tables import read_staging, register_views
from kerbline.streaming.csv_staging import start_csv_staging
from kerbline.streaming.feed import FEED_JOBS, read_feed
from kerbline.streaming.monitors import LIVE_TABLES

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        with released_afterwards():
            options.run(options)
    except KerblineError as error:
        print(f"kerbline: {error}", file=sys.stderr)
        return 1
    return 0


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:34}{inspect.getdoc(query_fn).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query over a data folder or a target."""
    query_fn = named_queries()[options.name]
    if options.target and "target" not in inspect.signature(query_fn).parameters:
        raise KerblineError(
            f"{options.name} writes no tables; use --output to keep its result"
        )
    kwargs = {"target": options.target} if options.target else {}
    _output_result(
        query_fn(_create_session(options), options.data, **kwargs), options.output
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the tables of a data folder or a target."""
    spark = _create_session(options)
    views = register_views(spark, options.data)
    for table in LIVE_TABLES:
        if table.name in views:
            table.read(TableStore(spark, options.data)).createOrReplaceTempView(
                table.name
            )
    _output_result(spark.sql(options.statement), options.output)


def _output_result(result_df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_import(options: argparse.Namespace) -> None:
    """Stage the CSV exports of a folder that the target has not imported yet."""
    store = open_target(_create_session(options), options.target)
    import_exports(options.exports, store)
    _output_result(store.read("import_report").orderBy("file_name"), options.output)


def _run_build(options: argparse.Namespace) -> None:
    """Build audited relational tables and `workload_report` from a folder of CSV exports."""
    report_df = build_warehouse(
        _create_session(options), options.exports, options.target
    )
    _output_result(report_df.orderBy("total_requests", ascending=False), options.output)


def _run_load(options: argparse.Namespace) -> None:
    """Load staging from the checkpointed key onward, quarantining rows that fail validation."""
    store = _open_target_store(options)
    staging_df = read_staging(store.spark, options.data)
    print(load_staging(staging_df, store, options.batch_keys))


def _run_strict_load(options: argparse.Namespace) -> None:
    """Load staging in batches, stopping at the first batch that fails validation."""
    store = _open_target_store(options)
    staging_df = read_staging(store.spark, options.data)
    result = load_until_error(
        staging_df, store, options.max_batches, options.batch_keys
    )
    print(result)
    if result.failed_guards:
        raise KerblineError(f"Stopped by {', '.join(result.failed_guards)}")


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    store = _open_target_store(options)
    if options.job == "csv_staging":
        query = start_csv_staging(options.inbox, store, options.interval)
    else:
        feed_df = read_feed(store.spark, options.inbox)
        query = FEED_JOBS[options.job](feed_df, store, options.interval)
    query.awaitTermination()


def _show_status(options: argparse.Namespace) -> None:
    """Show a target's load checkpoint, table row counts and unreferenced folders."""
    store = TableStore(_create_session(options), options.target)
    if not store.version:
        raise KerblineError(f"Nothing has been committed to {options.target}")
    print(Progress.from_store(store))
    _output_result(table_counts({table: store.read(table) for table in store.tables()}))
    try:
        print(
            *(f"Unused: {folder}" for folder in list_unreferenced_folders(store)),
            sep="\n",
        )
    except TargetBusyError:
        print("A writer is at work.")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _open_target_store(options: argparse.Namespace) -> TableStore:
    spark = _create_session(options)
    if options.start_from:
        return open_seeded_target(spark, options.start_from, options.target)
    return open_target(spark, options.target)


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must be NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline")
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "data": "a folder of NAME.parquet tables, or a target",
        "exports": "a folder of CSV files",
        "inbox": "the folder that files arrive in",
        "target": "the folder that holds the written tables",
    }

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=path_help[path_arg]
            )
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument("--target", help=path_help["target"])
    sql_parser = add_command("sql", _run_sql, "data")
    sql_parser.add_argument("statement")
    import_parser = add_command("import", _run_import, "exports", "target")
    build_parser = add_command("build", _run_build, "exports", "target")
    for reader_parser in (query_parser, sql_parser, import_parser, build_parser):
        reader_parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    add_command("status", _show_status, "target")
    load_parser = add_command("load", _run_load, "data", "target")
    load_parser.add_argument(
        "--batch-keys", type=_parse_count, help="keys per commit; by default all"
    )
    strict_parser = add_command("load-strict", _run_strict_load, "data", "target")
    strict_parser.add_argument(
        "--batch-keys", type=_parse_count, default=BATCH_KEYS, help="keys per batch"
    )
    strict_parser.add_argument(
        "--max-batches", type=_parse_count, help="the most batches to commit"
    )
    stream_parser = add_command("stream", _run_stream, "inbox", "target")
    stream_parser.add_argument("job", choices=["csv_staging", *FEED_JOBS])
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often: '5 minutes'"
    )
    for writer_parser in (load_parser, strict_parser, stream_parser):
        writer_parser.add_argument(
            "--start-from", help="a data folder whose tables a new target extends"
        )
    return parser
