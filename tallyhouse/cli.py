"""Command-line interface: one subcommand per query, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from tallyhouse.jobs.views import run_sql
from tallyhouse.queries import QUERIES, Query
from tallyhouse.session import build_session
from tallyhouse.sources.delimited import write_delimited

COMMANDS = {**QUERIES, "sql": run_sql}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="folder with one <table>.parquet per raw table"
    )
    common.add_argument(
        "--where", help="SQL condition that rows of the result must meet"
    )
    common.add_argument("--order-by", nargs="+", help="columns to sort the result by")
    common.add_argument(
        "--output", help="new folder for the whole result; otherwise show 20 rows"
    )
    common.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Run a report, a load or a stream over a folder of tables.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        _add_query_options(subparser, query)
    return parser


def _keyword_defaults(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_query_options(subparser: argparse.ArgumentParser, query: Query) -> None:
    hints = get_type_hints(query)
    for name, default in _keyword_defaults(query).items():
        item_type = (get_args(hints[name]) or [hints[name]])[0]
        is_list = get_origin(hints[name]) is Sequence
        is_required = default is inspect.Parameter.empty
        default_display = " ".join(map(str, default)) if is_list else default
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat if item_type is date else item_type,
            nargs="*" if is_list else None,
            default=default,
            required=is_required,
            help=None if is_required else f"default: {default_display}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and write or display its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    query = COMMANDS[args.command]
    query_kwargs = {name: getattr(args, name) for name in _keyword_defaults(query)}
    result = query(build_session(), args.data_dir, **query_kwargs)
    if args.where:
        result = result.filter(args.where)
    if args.order_by:
        result = result.orderBy(*args.order_by)

    if args.output is None:
        result.show(truncate=40)
    elif args.format == "csv":
        write_delimited(result, args.output)
    else:
        result.write.parquet(args.output)
