"""Command-line interface. Run any job in ``tickframe.plans`` with ``python -m tickframe JOB ...``.

Required job parameters become positional arguments, and parameters with defaults become options of the same name.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from tickframe import plans
from tickframe.session import build_session

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

Jobs = dict[str, Callable[..., DataFrame]]


def find_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs defined in ``modules``, keyed by name. Defaults to all modules in ``tickframe.plans``."""
    jobs = {}
    module_names = (
        f"{plans.__name__}.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    )
    for module in modules or map(importlib.import_module, module_names):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :1
            ] == ["spark"]:
                jobs[name] = function
    return jobs


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tickframe", description="Market-data and trading analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its top",
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job selected by the command-line arguments and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    kwargs = {}
    if isinstance(hint, UnionType):
        hint = typing.get_args(hint)[0]
    if typing.get_origin(hint) is Sequence:
        (hint,), kwargs["nargs"] = typing.get_args(hint), "+"
    if typing.get_origin(hint) is typing.Literal:
        hint, kwargs["choices"] = str, typing.get_args(hint)
    kwargs |= (
        {"action": argparse.BooleanOptionalAction}
        if hint is bool
        else {"type": _ARGUMENT_PARSERS.get(hint, hint)}
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )
