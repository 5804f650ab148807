"""Run a cohortcast job and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cohortcast.plans import (
    contrasts,
    costs,
    deployment,
    evaluation,
    events,
    ingest,
    maintenance,
    model_inputs,
    models,
    panel,
    records,
    segments,
    study,
)
from cohortcast.session import build_session
from cohortcast.streaming import archives, monitors, persons

DATA_MODULES = (study, ingest, records, events, panel, costs, contrasts, segments)
MODEL_MODULES = (model_inputs, models, deployment, evaluation)
UPDATING_MODULES = (maintenance, archives, persons, monitors)
JOB_MODULES = (*DATA_MODULES, *MODEL_MODULES, *UPDATING_MODULES)
ARGUMENT_TYPES = {str: str, str | None: str, int: int, int | None: int}


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions that require only a Spark session and string arguments (paths), keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                first_param, *other_params = inspect.signature(
                    function
                ).parameters.values()
                required = [
                    parameter
                    for parameter in other_params
                    if parameter.default is parameter.empty
                ]
                if first_param.name == "spark" and all(
                    parameter.annotation is str for parameter in required
                ):
                    jobs[name] = function
    return jobs


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; optional ones are flags."""
    parser = argparse.ArgumentParser(prog="cohortcast", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            elif parameter.annotation is bool:
                command.add_argument(
                    flag,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif arg_type := ARGUMENT_TYPES.get(parameter.annotation):
                command.add_argument(flag, type=arg_type, default=parameter.default)
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet table",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = find_jobs(modules)
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)

    result = job(build_session(), **arguments)
    if not isinstance(result, DataFrame):
        print(result)
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(50, truncate=False)
