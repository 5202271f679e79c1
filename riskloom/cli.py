"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero code."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import utc_now
from riskloom.functions.rules import DEFAULT_RULES, RiskRules
from riskloom.jobs import discover_queries, get_query_description
from riskloom.learning.scoring import SCORERS
from riskloom.plans.build import SourceTestsFailed
from riskloom.plans.cleaning import clean_raw_zone
from riskloom.plans.daily import DailyPipeline
from riskloom.plans.loading import WAREHOUSE_FORMAT, LoadFailed, load_datasets
from riskloom.plans.run_log import (
    LOCK_TTL,
    RunInProgress,
    RunOptionsChanged,
    RunSuperseded,
    run_lock,
)
from riskloom.session import build_session
from riskloom.sources.cleaned_zone import CleanedZone
from riskloom.sources.data_folder import DataFolder
from riskloom.sources.raw_zone import RawZone, UnreadableFiles
from riskloom.sources.schemas import TRANSACTIONS
from riskloom.storage.folders import list_stale_paths
from riskloom.storage.warehouse import Warehouse
from riskloom.streaming.ingest import ingest_transactions
from riskloom.streaming.live import LIVE_TABLES, LiveTables
from riskloom.streaming.replay import run_available_now

# Errors that an operator can act on without a stack trace.
EXPECTED_FAILURES = (
    LoadFailed,
    RunInProgress,
    RunOptionsChanged,
    RunSuperseded,
    SourceTestsFailed,
    UnreadableFiles,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        return options.run(options)
    except EXPECTED_FAILURES as error:
        print(f"{options.command} failed: {error}", file=sys.stderr)
        return 1


def _cmd_daily(options: argparse.Namespace) -> int:
    """Clean, load, test and build. Repeating a run id resumes at its first unfinished stage."""
    for record in _build_daily_chain(options).run(options.run_id):
        print(f"{record.stage}: {record.status}, {record.row_count} rows")
    return 0


def _cmd_clean(options: argparse.Namespace) -> int:
    """Clean the CSV files under ROOT/raw into Parquet datasets under ROOT/cleaned."""
    counts = clean_raw_zone(
        _get_session(options), options.root, options.environment, options.rules
    )
    for dataset, row_count in counts.items():
        print(f"{dataset}: {row_count} rows")
    return 0


def _load(options: argparse.Namespace) -> int:
    """Load Parquet folders into tables, continuing if an individual load fails."""
    if options.format == WAREHOUSE_FORMAT and "path" not in options.options:
        print("load failed: this format needs --options with a path", file=sys.stderr)
        return 1
    results = load_datasets(
        _get_session(options),
        options.datasets,
        options.format,
        options.options,
        options.strict,
    )
    for result in results:
        print(f"{result.table}: {result.status}")
    return int(any(result.error for result in results))


def _build(options: argparse.Namespace) -> int:
    """Test the source tables, loaded under ROOT or elsewhere, and build the models from them."""
    print(
        f"risk_fact: {_build_daily_chain(options).rebuild(options.source_schema)} rows"
    )
    return 0


def _cmd_ingest(options: argparse.Namespace) -> int:
    """Clean the transaction files that have landed under ROOT/raw since the last call."""
    spark = _get_session(options)
    raw_df = RawZone(spark, options.root).stream(TRANSACTIONS)
    run_available_now(
        spark,
        ingest_transactions(raw_df, CleanedZone(spark, options.to), options.rules),
    )
    return 0


def _cmd_stream(options: argparse.Namespace) -> int:
    """Update live tables under ROOT from the files that have arrived in a data folder."""
    spark = _get_session(options)
    data = DataFolder(spark, options.data)
    warehouse = Warehouse.under(spark, options.root)
    live_tables = LiveTables(data, warehouse, options.rules)
    run_available_now(
        spark, *[job for name in set(options.tables) for job in live_tables.jobs(name)]
    )
    return 0


def _cmd_superseded(options: argparse.Namespace) -> int:
    """List the folders under ROOT that hold only earlier versions and may be expired."""
    spark = _get_session(options)
    with run_lock(spark, options.root):
        stale_paths = list_stale_paths(spark, f"{options.root}/cleaned")
        for path in (
            stale_paths + Warehouse.under(spark, options.root).superseded_folders()
        ):
            print(path)
    return 0


def _cmd_query(options: argparse.Namespace) -> int:
    """Run a named query over a data folder, and store its result or show the first rows."""
    return _output_result(
        discover_queries()[options.name](_get_session(options), options.data), options
    )


def _cmd_score(options: argparse.Namespace) -> int:
    """Score a data folder with a model trained and saved by the named query."""
    data = DataFolder(_get_session(options), options.data)
    return _output_result(SCORERS[options.name](data, options.model), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    """List the named queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:28} {get_query_description(query)}")
    return 0


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"riskloom {options.command}"
    )


def _build_daily_chain(options: argparse.Namespace) -> DailyPipeline:
    return DailyPipeline(
        _get_session(options),
        options.root,
        strict=options.strict,
        full_refresh=options.full_refresh,
        schema_prefix=options.schema_prefix,
        lock_lifetime=options.lock_hours,
        rules=options.rules,
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_rules_file(path: str) -> RiskRules:
    try:
        return RiskRules.from_settings(_load_json_file(path))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_folder_and_table(text: str) -> tuple[str, str]:
    table, _, folder = text.partition("=")
    if not table or not folder:
        raise argparse.ArgumentTypeError(f"expected TABLE=FOLDER, not {text!r}")
    return folder, table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Member risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily = add_command("daily", _cmd_daily)
    clean = add_command("clean", _cmd_clean)
    load = add_command("load", _load)
    build = add_command("build", _build)
    ingest = add_command("ingest", _cmd_ingest)
    stream = add_command("stream", _cmd_stream)
    query = add_command("query", _cmd_query)
    score = add_command("score", _cmd_score)
    add_command("superseded", _cmd_superseded).add_argument(
        "root", metavar="ROOT", help="the storage root"
    )
    add_command("list", _cmd_list)

    for command in (daily, clean, build, ingest, stream):
        command.add_argument("root", metavar="ROOT", help="the storage root")
        command.add_argument(
            "--rules",
            type=_load_rules_file,
            default=DEFAULT_RULES,
            help="a JSON file of other rules",
        )
    for command in (daily, build):
        command.add_argument(
            "--strict", action="store_true", help="fail on a failed source test"
        )
        command.add_argument(
            "--full-refresh", action="store_true", help="rebuild instead of merging"
        )
        command.add_argument(
            "--schema-prefix", default="", help="goes before each schema's name"
        )
        command.add_argument(
            "--lock-hours",
            type=_parse_hours,
            default=LOCK_TTL,
            help="when an idle lock expires",
        )
    daily.add_argument(
        "--run-id", default=utc_now().date().isoformat(), help="default: today"
    )
    build.add_argument(
        "--source-schema", help="the catalog schema that holds the three sources"
    )
    clean.add_argument(
        "--environment", default="dev", help="the name to log this run under"
    )
    ingest.add_argument(
        "--to", required=True, help="the root of the stream's own cleaned zone"
    )
    stream.add_argument("--tables", nargs="+", choices=LIVE_TABLES, default=LIVE_TABLES)

    load.add_argument(
        "datasets", nargs="+", type=_parse_folder_and_table, metavar="TABLE=FOLDER"
    )
    load.add_argument(
        "--format", default=WAREHOUSE_FORMAT, help="or catalog, or a data source"
    )
    load.add_argument(
        "--options",
        type=_load_json_file,
        default={},
        help="a JSON file of the target's options",
    )
    load.add_argument(
        "--strict", action="store_true", help="change no stored table if one fails"
    )

    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see `list`"
    )
    score.add_argument("name", choices=SCORERS)
    score.add_argument("--model", required=True, help="the folder of the stored model")
    for command in (stream, query, score):
        command.add_argument("data", metavar="DATA", help="the folder of input tables")
    for command in (query, score):
        command.add_argument("--output", help="a new Parquet folder for the result")
    return parser
