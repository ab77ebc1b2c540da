"""Command-line interface: ``python -m modelyard <job> --data <folder> [options]``.

Each job in ``plans`` is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.video import VideoDecoder
from modelyard.plans import (
    benchmarks,
    datasets,
    embeddings,
    evaluation,
    exports,
    grading,
    runs,
    search,
    serving,
    training,
    versions,
    video,
    workspaces,
)
from modelyard.session import build_session
from modelyard.sources.outputs import Outputs
from modelyard.sources.stored import StoredTable
from modelyard.sources.tables import table_path
from modelyard.training.config import TrainConfig

Job = Callable[..., DataFrame]

_MODULES = (
    datasets,
    embeddings,
    search,
    benchmarks,
    training,
    grading,
    evaluation,
    runs,
    serving,
    exports,
    versions,
    video,
    workspaces,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` that take ``(spark, data)``, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data"]
    }


class _TableLocations(dict):
    """Maps table names to ``--input`` paths, falling back to the ``--data`` folder."""

    def __init__(self, folder: str | None, overrides: Sequence[str]):
        super().__init__(item.split("=", 1) for item in overrides)
        self.folder = folder

    def __missing__(self, table: str) -> str:
        if self.folder is None:
            raise SystemExit(f"give --data, or --input {table}=PATH")
        return table_path(self.folder, table)


class _Named(argparse.Action):
    """Parses ``NAME=VALUE`` arguments into a dict, converting each value with ``const``."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        pairs = (item.rsplit("=", 1) for item in values)
        setattr(
            namespace, self.dest, {name: self.const(value) for name, value in pairs}
        )


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: object, default: object
) -> None:
    if type(None) in typing.get_args(hint):
        hint = typing.get_args(hint)[0]
    kwargs = {"type": hint, "help": f"default: {default}"}
    if typing.get_origin(hint) is Sequence:
        kwargs |= {"type": typing.get_args(hint)[0], "nargs": "+"}
    elif typing.get_origin(hint) is Mapping:
        value_type = typing.get_args(hint)[1]
        parse = TrainConfig().updated_from if value_type is TrainConfig else value_type
        kwargs = {
            "action": _Named,
            "const": parse,
            "nargs": "+",
            "metavar": "NAME=VALUE",
        }
    elif hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif hint is TrainConfig:
        kwargs = {
            "type": default.updated_from,
            "help": f"TOML or JSON file that amends {default}",
        }
    elif hint is VideoDecoder:
        kwargs = {
            "type": lambda name: pkgutil.resolve_name(name)(),
            "help": "as module:Class",
        }
    parser.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", help="folder that holds <table>.parquet for each input table"
    )
    common.add_argument(
        "--input",
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="one table's location",
    )
    common.add_argument("--result", help="store the returned rows in this table")
    common.add_argument(
        "--master", help="Spark master, when not started through spark-submit"
    )

    parser = argparse.ArgumentParser(prog="modelyard")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        hints = typing.get_type_hints(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=doc.splitlines()[0],
            description=doc,
            allow_abbrev=False,
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                subparser, parameter.name, hints[parameter.name], parameter.default
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> int:
    """Run one job and return the exit code: 1 if it reports a ``fail`` verdict, otherwise 0."""
    options = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_table = options.pop("result")
    master = options.pop("master")
    data = _TableLocations(options.pop("data"), options.pop("input"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        f"modelyard {job.__name__}", master
    )
    outputs = Outputs(spark, options.get("out"), job.__name__)
    if "out" in options:
        options["out"] = outputs.path
    result_df = job(spark, data, **options)
    if result_table:
        StoredTable(spark, result_table).replace(result_df)
    else:
        result_df.show()
    return int(outputs.last_report().get("verdict") == "fail")
