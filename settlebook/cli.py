"""Command-line interface: ``python -m settlebook <query> <input folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from settlebook.catalog import discover_queries
from settlebook.session import build_session

Queries = Mapping[str, Callable[..., DataFrame]]

_PARSERS = {"date": date.fromisoformat, "int": int, "float": float}


def build_parser(queries: Queries) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="settlebook",
        description="Reconcile sales documents with marketplace payouts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="the folder of input tables")
        subparser.add_argument(
            "--save", help="write the result to this new folder, as Parquet"
        )
        for param in list(inspect.signature(query).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_PARSERS.get(param.annotation.removesuffix(" | None"), str),
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Run a query (from the catalog by default) and save the result or show its first rows."""
    options = vars(build_parser(queries or discover_queries()).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
