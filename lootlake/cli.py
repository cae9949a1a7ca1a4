"""CLI entry point: run `python -m lootlake`, or pass `lootlake/__main__.py` to `spark-submit`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lootlake.functions.times import utc, utc_now
from lootlake.index import all_queries
from lootlake.plans.logs.dead_letters import requeue_dead_letters
from lootlake.plans.warehouse.refresh import refresh_warehouse
from lootlake.plans.warehouse.runs import RUN_FAILED, log_event
from lootlake.session import build_session, summarize_error
from lootlake.sources.extract import Source, extract_sources, source_from_settings
from lootlake.sources.landing import Landing
from lootlake.storage import Store

DEFAULT_INTERVAL = timedelta(seconds=300)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or the literal 'now'."""
    return utc_now() if text == "now" else utc(text)


def _get_option_types(func: Callable) -> dict[str, type]:
    hints = get_type_hints(func)
    return {
        name: hints[name]
        for name in hints
        if name not in ("spark", "data_dir", "return")
    }


def _add_query_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add a CLI option for each query parameter, expanding dataclasses into their fields."""
    for name, hint in _get_option_types(func).items():
        flag = f"--{name.replace('_', '-')}"
        option_type = (get_args(hint) or [hint])[0]
        if dataclasses.is_dataclass(option_type):
            _add_query_options(parser, option_type)
        elif name == "every":
            _add_interval_option(parser)
        elif option_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            convert = {datetime: instant, timedelta: seconds}.get(
                option_type, option_type
            )
            nargs = "*" if get_origin(hint) is Sequence else None
            parser.add_argument(
                flag, type=convert, nargs=nargs, metavar=convert.__name__.upper()
            )


def _get_provided_options(arguments: argparse.Namespace, func: Callable) -> dict:
    options = {}
    for name, hint in _get_option_types(func).items():
        if dataclasses.is_dataclass(hint):
            options[name] = hint(**_get_provided_options(arguments, hint))
        elif getattr(arguments, name) is not None:
            options[name] = getattr(arguments, name)
    return options


def _add_interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=seconds,
        nargs="?",
        const=DEFAULT_INTERVAL,
        metavar="SECONDS",
        help="keep running at this interval (300 if none is named) instead of once",
    )


def _output_results(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.out:
        df.write.parquet(arguments.out)
    else:
        df.show(arguments.show, truncate=80)
    return 0


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    options = _get_provided_options(arguments, arguments.function)
    return _output_results(
        arguments.function(spark, arguments.data_dir, **options), arguments
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    Store(spark, arguments.store_dir).register_views()
    return _output_results(spark.sql(arguments.statement), arguments)


def _load_sources(path: Path | None) -> list[Source]:
    return list(map(source_from_settings, json.loads(path.read_text()))) if path else []


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> int:
    landing = Landing(spark, arguments.data_dir)
    report_df = extract_sources(landing, _load_sources(arguments.sources), utc_now())
    _output_results(report_df, arguments)
    return 0 if report_df.filter("error IS NOT NULL").isEmpty() else 1


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    while True:
        try:
            refresh_warehouse(
                Store(spark, arguments.store_dir),
                Landing(spark, arguments.data_dir),
                all_or_nothing=not arguments.set_rejects_aside,
                incremental=not arguments.full,
                sources=_load_sources(arguments.sources),
            )
            exit_code = 0
        except Exception as error:
            log_event("error", RUN_FAILED, error=summarize_error(error))
            exit_code = 1
        if arguments.every is None:
            return exit_code
        time.sleep(arguments.every.total_seconds())


def _redeliver(spark: SparkSession, arguments: argparse.Namespace) -> int:
    filters = (arguments.topic, arguments.subscriber, arguments.message_id)
    return _output_results(
        requeue_dead_letters(Store(spark, arguments.store_dir), *filters), arguments
    )


def _stale(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for path in Store(spark, arguments.store_dir).snapshot().stale_paths():
        print(path)
    return 0


def build_parser() -> argparse.ArgumentParser:
    data, store, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    data.add_argument(
        "--data-dir", required=True, help="the folder of the landing tables"
    )
    store.add_argument(
        "--store-dir", required=True, help="the folder of the stored tables"
    )
    output.add_argument("--out", help="write the result to this new folder as Parquet")
    output.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )

    parser = argparse.ArgumentParser(prog="lootlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    extract = add_command(
        "extract", _extract, "land the services' tables", data, output
    )
    extract.add_argument(
        "sources", type=Path, help="a JSON file that lists the sources"
    )

    refresh = add_command(
        "refresh", _refresh, "load the warehouse from what has landed", data, store
    )
    _add_interval_option(refresh)
    refresh.add_argument(
        "--set-rejects-aside",
        action="store_true",
        help="load the valid rows of a table that has invalid ones, instead of skipping it",
    )
    refresh.add_argument(
        "--full",
        action="store_true",
        help="read all landed files again, not just the new ones",
    )
    refresh.add_argument(
        "--sources",
        type=Path,
        help="first extract the sources in this JSON file, in the same run",
    )

    redeliver = add_command(
        "redeliver", _redeliver, "queue dead letters again", store, output
    )
    for option in ("--topic", "--subscriber", "--message-id"):
        redeliver.add_argument(option, help="only the dead letters with this value")

    add_command("sql", _sql, "run SQL on stored tables", store, output).add_argument(
        "statement"
    )
    add_command("stale", _stale, "list the paths that a store no longer uses", store)

    query = add_command("query", _query, "run a ready-made report, load or stream")
    query_subparsers = query.add_subparsers(required=True, metavar="NAME")
    for name, func in sorted(all_queries().items()):
        docstring = inspect.getdoc(func)
        query_subparser = query_subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            parents=[data, output],
        )
        query_subparser.set_defaults(function=func)
        _add_query_options(query_subparser, func)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("lootlake").setLevel(logging.INFO)
    return arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
