"""Command-line interface: ``python -m footfall QUERY DATA_DIR [options]``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from footfall.queries.registry import QUERIES, Query
from footfall.sources.warehouse import Warehouse


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = QUERIES
) -> None:
    """Run one query, and show or save its result."""
    options = vars(build_parser(queries).parse_args(argv))
    name = options.pop("query")
    save_to = options.pop("save_to")
    as_json = options.pop("json")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"footfall {name}").getOrCreate()

    result = queries[name](spark, **options)
    if save_to is None:
        result.show()
    elif as_json:
        Warehouse(spark, save_to).replace_json(f"{name}_result", result)
    else:
        Warehouse(spark, save_to).replace(f"{name}_result", result)


def build_parser(queries: Mapping[str, Query] = QUERIES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per keyword argument."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        summary = query.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save-to", metavar="DIR", help=f"write to DIR/{name}_result"
        )
        subparser.add_argument(
            "--json", action="store_true", help="save JSON Lines, not Parquet"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if parameter.name == "output_dir":
                subparser.add_argument(
                    flag, required=True, help="folder for the job's tables"
                )
            else:
                converter = _get_arg_converter(default)
                subparser.add_argument(
                    flag, type=converter, default=default, help="[%(default)s]"
                )
    return parser


def _get_arg_converter(default: object) -> Callable[[str], object]:
    """Choose a string, ISO date or Python literal converter based on the default's type."""
    if default is None or isinstance(default, str):
        return str
    return date.fromisoformat if isinstance(default, date) else ast.literal_eval
