"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

import tillbook
from tillbook.session import build_session
from tillbook.streaming.runner import Pace

JOB_PACKAGES = ("analytics", "learning", "plans", "quality", "sources", "streaming")


def find_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return a module's jobs by name: its public functions that take ``(spark, source, ...)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def discover_jobs() -> dict[str, Callable]:
    """Collect the jobs from all modules in :data:`JOB_PACKAGES`."""
    jobs = {}
    for package in (
        importlib.import_module(f"tillbook.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= find_module_jobs(importlib.import_module(module.name))
    return jobs


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = {
        "default": parameter.default,
        "help": f"default: {parameter.default}"[:60],
    }
    if param_type is Pace:
        for trigger_param in inspect.signature(Pace).parameters.values():
            _add_option(subparser, trigger_param)
    elif param_type is bool:
        subparser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        subparser.add_argument(
            flag,
            type=date.fromisoformat if param_type is date else param_type,
            **kwargs,
        )


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered`` (default: :func:`discover_jobs`)."""
    parser = argparse.ArgumentParser(prog="tillbook", description=tillbook.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a folder of extracts, a loaded store or a JDBC URL"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, which is else shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and either write its result as Parquet or print it."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig()
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=40)
