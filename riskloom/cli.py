"""Command-line interface: ``python -m riskloom JOB``, with options derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    categories,
    extracts,
    features,
    ingest,
    modelling,
    profiles,
    quality,
    risk,
    screening,
    streams,
    summaries,
    updates,
)
from riskloom.session import build_session
from riskloom.sources.store import StoredTable

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    modelling,
    features,
    updates,
    categories,
    profiles,
    quality,
    screening,
    risk,
    ingest,
    streams,
    summaries,
    extracts,
)

_ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "*"},
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
    }


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter, or one per field if its default is a dataclass."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if is_dataclass(default):
        for field in _get_job_parameters(type(default)):
            _add_option(parser, field.replace(default=getattr(default, field.name)))
        return
    type_kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(
        parameter.annotation.split(" | ")[0], {}
    )
    if default is parameter.empty:
        parser.add_argument(flag, required=True, **type_kwargs)
    else:
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **type_kwargs
        )


def build_job_arguments(
    job: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    """Convert parsed options to the job's keyword arguments, rebuilding settings dataclasses."""

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if not is_dataclass(parameter.default):
            return options[parameter.name]
        settings_cls = type(parameter.default)
        return settings_cls(**build_job_arguments(settings_cls, options))

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="store the whole result here instead of showing its top"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job and show or save the resulting DataFrame."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **build_job_arguments(job, options))
    if save_path:
        StoredTable(spark, save_path).replace(result_df)
    else:
        result_df.show()
