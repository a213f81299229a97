"""Command-line interface: ``riskloom JOB DATA_DIR [options]``.

A job's options are generated from its function parameters. Each field of a settings dataclass
becomes a separate option, such as ``--settings-rounds`` or ``--grid-max-depth``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    audits,
    behaviour,
    estimates,
    evaluation,
    features,
    incremental,
    ingest,
    lifecycle,
    modelling,
    network,
    preparation,
    recipes,
    refinement,
    selection,
    streams,
)
from riskloom.session import build_session
from riskloom.sources.folders import Folder

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    audits,
    features,
    incremental,
    behaviour,
    network,
    estimates,
    preparation,
    modelling,
    recipes,
    refinement,
    lifecycle,
    evaluation,
    selection,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the modules' public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option for a job parameter if its value can be parsed from the command line."""
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": argparse.SUPPRESS, "help": f"default: {default}"}
    if dataclasses.is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, f"{name}_{field}", value)
    elif name.endswith("_dir"):
        parser.add_argument(flag, metavar="FOLDER", default=argparse.SUPPRESS)
    elif name.endswith("_file") and default is None:
        parser.add_argument(flag, metavar="FILE", default=argparse.SUPPRESS)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif isinstance(default, (int, float, str)):
        parser.add_argument(flag, type=type(default), metavar="VALUE", **common_kwargs)
    elif isinstance(default, tuple) and all(isinstance(item, int) for item in default):
        parser.add_argument(flag, type=int, nargs="+", metavar="N", **common_kwargs)


def _resolve_option_value(
    name: str, default: object, overrides: dict[str, object]
) -> object:
    if dataclasses.is_dataclass(default):
        fields = {
            key: _resolve_option_value(f"{name}_{key}", value, overrides)
            for key, value in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    return overrides.get(name, default)


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run a feature or scoring job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--result-dir",
            metavar="FOLDER",
            help="store the job's result there as JOB.parquet instead of showing its first rows",
        )
        for parameter, default in _get_parameter_defaults(job).items():
            _add_option(job_parser, parameter, default)
    return parser


def resolve_job_options(
    args: argparse.Namespace, modules: Sequence[ModuleType] = _JOB_MODULES
) -> dict[str, object]:
    """Return the selected job's keyword arguments, with CLI options overriding its defaults."""
    defaults = _get_parameter_defaults(discover_jobs(modules)[args.job])
    return {
        name: _resolve_option_value(name, default, vars(args))
        for name, default in defaults.items()
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    options = resolve_job_options(args, modules)
    spark = build_session()
    result_df = discover_jobs(modules)[args.job](spark, args.data_dir, **options)
    if args.result_dir:
        Folder(spark, args.result_dir).write(f"{args.job}.parquet", result_df)
    else:
        result_df.show()
