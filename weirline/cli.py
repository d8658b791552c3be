"""Command-line interface: ``python -m weirline <job> <source> [<output>] [--option value ...]``.

Each job is a subcommand, and its keyword parameters are the options.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame

from weirline import plans
from weirline.session import build_session
from weirline.sinks.console import show
from weirline.sinks.files import save
from weirline.storage import Folder
from weirline.streaming.job import RunOptions

Job = Callable[..., DataFrame]

_PLAIN_TYPES = (str, int, float)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to the output folder, or print it if no folder is given."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    source = args.pop("source")
    output = args.pop("output")
    show_limit = args.pop("show") or (0 if output else 20)
    job = getattr(plans, job_name)
    parameters = inspect.signature(job).parameters
    if "options" in parameters:
        field_names = (field.name for field in dataclasses.fields(RunOptions))
        args["options"] = RunOptions(**{name: args.pop(name) for name in field_names})

    spark = build_session(f"weirline {job_name}")
    if "output" in parameters:
        result = job(spark, source, output, **args)
    else:
        result = job(spark, source, **args)
        if output:
            result = save(result, Folder(spark, output) / "result")
    if show_limit:
        show(result, job_name, show_limit)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="weirline", description="Run an event analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name in plans.__all__:
        job = getattr(plans, job_name)
        job_doc = inspect.getdoc(job)
        module_doc = inspect.getdoc(inspect.getmodule(job))
        subparser = subparsers.add_parser(
            job_name,
            help=job_doc.splitlines()[0],
            description=job_doc,
            epilog=module_doc,
        )
        subparser.add_argument(
            "source", help="a data set, plain files or kafka://servers/topic"
        )
        subparser.add_argument("output", nargs="?", help="the folder to write to")
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print rows of the result"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Job | type) -> None:
    """Add an option for every parameter that has a default and can be parsed from a string."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if hints[name] is RunOptions:
            _add_options(parser, RunOptions)
        elif name != "output" and parameter.default is not inspect.Parameter.empty:
            if kwargs := _argparse_kwargs(hints[name]):
                flag = "--" + name.replace("_", "-")
                parser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )


def _argparse_kwargs(hint: Any) -> dict[str, Any] | None:
    type_args = typing.get_args(hint) or (hint,)
    if hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(hint) is Literal:
        return {"choices": type_args}
    if typing.get_origin(hint) is tuple:
        return {"type": type_args[0], "nargs": "+"}
    matching_types = [
        plain_type for plain_type in _PLAIN_TYPES if plain_type in type_args
    ]
    return {"type": matching_types[0]} if matching_types else None
