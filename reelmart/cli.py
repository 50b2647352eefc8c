"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from reelmart.streaming.runner import StreamJob

_JOB_PACKAGES = ("reelmart.plans", "reelmart.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages that take ``(spark, data_dir)`` first."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public = job.__module__ == module.name and not name.startswith("_")
                if is_public and list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Video engagement analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="the number of rows to show; 0 for none",
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    result = job(
        SparkSession.builder.appName(f"reelmart {job.__name__}").getOrCreate(),
        **options,
    )
    if output_path:
        result.write.mode("errorifexists").parquet(output_path)
    elif num_rows:
        result.show(num_rows)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    if parameters and parameters[-1].kind is inspect.Parameter.VAR_KEYWORD:
        stream_params = inspect.signature(StreamJob).parameters.values()
        parameters[-1:] = [
            param for param in stream_params if param.kind is param.KEYWORD_ONLY
        ]
    return parameters


def _number_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = date.fromisoformat if option_type is date else option_type
        is_optional_int = option_type is int and type(None) in get_args(
            parameter.annotation
        )
        parser.add_argument(
            flag,
            type=_number_or_none if is_optional_int else converter,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )
