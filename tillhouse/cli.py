"""The command line: one command per job, for a scheduler or a person to call."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.operators.checks import DataCheckError
from tillhouse.plans.daily_build import TimeLimits, new_run_id
from tillhouse.plans.intake import SOURCE_FORMATS
from tillhouse.plans.retries import Retry
from tillhouse.plans.upkeep import TARGET_FILE_BYTES
from tillhouse.queries.index import get_all_queries
from tillhouse.session import build_session, cleanup_scratch
from tillhouse.sources.feeds import FEED_BY_ENTITY, MASTER_FEEDS
from tillhouse.sources.tables import ForeignCheckpointError
from tillhouse.streaming.inbox import INBOX_FORMATS

EXIT_CHECKS_FAILED = 3
EXIT_INPUT_MISSING = 4
EXIT_WRONG_CHECKPOINT = 5

_EXIT_STATUS_BY_ERROR = {
    DataCheckError: EXIT_CHECKS_FAILED,
    FileNotFoundError: EXIT_INPUT_MISSING,
    ForeignCheckpointError: EXIT_WRONG_CHECKPOINT,
}

_BRAND_MAPPING_HELP = (
    "the lookup from brand_alias to canonical_brand, as .csv or Parquet"
)


def _common(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument("--save-to", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--catalog", help="the Spark catalog in which the tables are named"
    )
    parser.add_argument(
        "--schema-prefix", default="", help="put before bronze, silver and gold"
    )


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-path",
        required=True,
        help="a folder with a subfolder per feed, or a pattern such as 'data/{entity}_*.csv'",
    )
    parser.add_argument("--source-format", choices=SOURCE_FORMATS, default="csv")


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; default today",
    )


def _days(parser: ArgumentParser) -> None:
    for end in ("first", "last"):
        parser.add_argument(
            f"--{end}-day", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
        )


def _retries(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retries", type=int, default=Retry.retries, help="per failed step"
    )
    parser.add_argument(
        "--retry-wait", type=float, default=Retry.wait_seconds, metavar="SECONDS"
    )


def _stop_on_error(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-on-error",
        action="store_true",
        help=f"exit with status {EXIT_CHECKS_FAILED} if a check of error severity fails",
    )


def _file_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target-file-mb", type=int, default=TARGET_FILE_BYTES // 2**20
    )


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillhouse", description="A retail sales warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        added = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        for add_options in (*option_groups, _common):
            add_options(added)
        return added

    build = add(commands.build, _source, _warehouse, _as_of, _stop_on_error, _retries)
    build.add_argument("--brand-mapping", required=True, help=_BRAND_MAPPING_HELP)
    build.add_argument(
        "--run-id", default=new_run_id(), help="repeat it to resume a stopped run"
    )
    build.add_argument(
        "--changes", action="store_true", help="report what changed in each table"
    )
    for step, minutes in asdict(TimeLimits()).items():
        build.add_argument(
            f"--{step}-minutes", type=float, default=minutes, help="time limit"
        )

    add(commands.check, _warehouse, _as_of, _stop_on_error)
    add(commands.reconcile, _source, _warehouse)
    add(commands.repair, _source, _warehouse)
    add(commands.stale_storage, _warehouse).add_argument(
        "--locations", action="store_true", help="list each stale folder instead"
    )
    add(commands.document, _warehouse)
    add(commands.optimize, _warehouse, _file_size, _retries).add_argument(
        "--streamed",
        action="store_true",
        help="the appended tables instead; stop their streams",
    )
    add(commands.partition, _warehouse, _file_size)
    add(commands.sales, _warehouse, _days)
    add(commands.year_over_year, _warehouse, _days)
    add(commands.compare_layouts, _warehouse, _as_of)
    add(commands.benchmark, _warehouse).add_argument(
        "--timed-runs", type=int, default=3
    )

    legacy = add(commands.legacy, _source, _as_of, _retries)
    legacy.add_argument(
        "--output-path", required=True, help="gets silver/ and gold/ subfolders"
    )
    legacy.add_argument("--skip-silver", action="store_true")
    legacy.add_argument("--skip-gold", action="store_true")
    add(commands.compare_legacy, _warehouse, _as_of)

    load = add(commands.load, _source, _warehouse)
    load.add_argument("entity", choices=FEED_BY_ENTITY)
    load.add_argument("--brand-mapping", help=f"for products: {_BRAND_MAPPING_HELP}")

    merge_master = add(commands.merge_master, _source, _warehouse)
    merge_master.add_argument("entity", choices=[feed.entity for feed in MASTER_FEEDS])
    merge_master.add_argument(
        "--merge-id", required=True, help="an id is applied only once"
    )
    merge_master.add_argument(
        "--brand-mapping", help=f"for products: {_BRAND_MAPPING_HELP}"
    )

    merge_sales = add(commands.merge_sales, _source, _warehouse)
    merge_sales.add_argument(
        "--load", type=int, required=True, help="a load is applied only once"
    )

    stream = add(commands.stream, _warehouse)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which sales files arrive"
    )
    stream.add_argument("--format", choices=INBOX_FORMATS, default="csv")
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, stop once drained"
    )
    add(commands.standings, _warehouse, _as_of)

    add(commands.train, _warehouse, _as_of).add_argument(
        "model", choices=commands.MODELS
    )
    add(commands.predict, _warehouse, _as_of).add_argument(
        "model", choices=commands.MODELS
    )
    add(commands.sql, _warehouse).add_argument("statement")

    query = add(commands.query)
    queries = get_all_queries()
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    query.add_argument(
        "--data-dir", required=True, help="holds raw_transactions.parquet and so on"
    )
    query.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(run)}" for name, run in queries.items()
    )
    return parser


def run(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command, save or print its result, and give the exit status."""
    try:
        result = options.command(spark, options)
    except tuple(_EXIT_STATUS_BY_ERROR) as failure:
        print(f"tillhouse: {failure}", file=sys.stderr)
        return _EXIT_STATUS_BY_ERROR[type(failure)]
    if result is not None and options.save_to:
        result.write.parquet(options.save_to)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in options.conf)
    spark = build_session(
        f"tillhouse {options.command.__name__}", options.master, settings
    )
    try:
        return run(spark, options)
    finally:
        cleanup_scratch(spark)
