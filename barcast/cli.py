"""The command line: one subcommand per job, with an option for each of its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from barcast.plans import (
    diagnostics,
    experiments,
    features,
    fitting,
    ingest,
    monitoring,
    profiling,
    scheduled,
    serving,
    streams,
    tuning,
)
from barcast.session import build_session

JOB_MODULES = (
    ingest,
    features,
    profiling,
    fitting,
    tuning,
    diagnostics,
    serving,
    scheduled,
    monitoring,
    experiments,
    streams,
)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Every public function of the modules that turns a data folder into a DataFrame, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """A parser whose options follow from the jobs' signatures, so they cannot fall behind."""
    parser = argparse.ArgumentParser(
        "barcast", description="Run one job over a folder of tables."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        about = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=about.splitlines()[0],
            description=about,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in _job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        command, field.name, getattr(parameter.default, field.name)
                    )
            else:
                _add_option(command, parameter.name, parameter.default)
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job that the arguments name, and print or save its result."""
    options = build_parser(modules).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barcast").setLevel(logging.INFO)
    job = discover_jobs(modules)[options.job]
    given = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _job_parameters(job)
    }
    result = job(build_session(), options.data_dir, **given)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    """The parameters after the session and the data folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        command.add_argument(flag, required=True)
    elif default is False:
        command.add_argument(flag, action="store_true")
    elif default is None:
        command.add_argument(flag, nargs="+" if name == "tickers" else None)
    else:
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        command.add_argument(
            flag, type=parse, default=default, help=f"default: {default}"
        )


def _resolve_argument(
    parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    if not is_dataclass(parameter.default):
        return getattr(options, parameter.name)
    parts = {
        field.name: getattr(options, field.name) for field in fields(parameter.default)
    }
    return replace(parameter.default, **parts)
