"""Command-line interface: `python -m feedrank <job> --data-dir ...`.

Each job in `feedrank.plans` is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from pathlib import Path
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from feedrank.plans import (
    datasets,
    estimates,
    evaluation,
    exploration,
    features,
    incremental,
    ingestion,
    rebuild,
    recommendations,
    serving,
    streams,
    training,
)
from feedrank.session import build_session
from feedrank.sources.database import Database
from feedrank.sources.folders import Folder
from feedrank.sources.publishing import Catalog, Target, Warehouse
from feedrank.sources.tables import save_table

PLANS = (
    ingestion,
    exploration,
    estimates,
    datasets,
    features,
    training,
    evaluation,
    serving,
    incremental,
    recommendations,
    rebuild,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `PLANS` that take a SparkSession and return a DataFrame, keyed by name."""
    jobs = {}
    for plan in PLANS:
        for name, function in vars(plan).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == plan.__name__
                and name[0] != "_"
            ):
                hints = typing.get_type_hints(function)
                if hints.get("spark") is SparkSession and hints["return"] is DataFrame:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, save_dir, num_rows, jdbc_file = (
        options.pop(name) for name in ("job", "save", "show", "jdbc_options")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedrank").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    jdbc_options = json.loads(jdbc_file.read_text()) if jdbc_file else {}
    for name in options.keys() & {"database", "target"}:
        options[name] = _connect(spark, options[name], jdbc_options)
    result = job(spark, **options)
    if save_dir:
        result = save_table(result, Folder(spark, save_dir))
    result.show(num_rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedrank", description="Run one job of the post recommender."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            kwargs = _argparse_kwargs(
                hints[parameter.name], None if required else parameter.default
            )
            command.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **kwargs
            )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result as a table in this folder",
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--jdbc-options",
            metavar="FILE",
            type=Path,
            help="JSON, such as user and password",
        )
    return parser


def _argparse_kwargs(type_hint: object, default: object) -> dict:
    """Return the `add_argument` keyword arguments for a parameter annotated with `type_hint`."""
    if typing.get_origin(type_hint) in (UnionType, typing.Union):
        (type_hint,) = set(typing.get_args(type_hint)) - {NoneType}
    origin = typing.get_origin(type_hint)
    help_text = None if default is None else f"default: {default}"
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction, "help": help_text}
    if type_hint is Database:
        return {"metavar": "JDBC_URL"}
    if type_hint is Target:
        return {"help": "a JDBC URL, catalog:<namespace> or a folder"}
    if type_hint is serving.TableNames:
        return {"nargs": 3, "metavar": ("USERS", "POSTS", "LIKES")}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    if origin in (tuple, Sequence):
        return {"nargs": "*", "type": typing.get_args(type_hint)[0], "help": help_text}
    return {"type": type_hint, "help": help_text}


def _connect(spark: SparkSession, address: str, jdbc_options: dict[str, str]) -> Target:
    if address.startswith("jdbc:"):
        return Database(spark, address, jdbc_options)
    if address.startswith("catalog:"):
        return Catalog(spark, address.removeprefix("catalog:"))
    return Warehouse(Folder(spark, address))
