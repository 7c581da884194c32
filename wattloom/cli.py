"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans import (
    correlations,
    end_to_end,
    ensembles,
    evaluation,
    examples,
    exploration,
    feature_tables,
    ingest,
    preparation,
    profiles,
    quality,
    regressors,
    sequences,
    serving,
    studies,
)
from wattloom.session import build_session
from wattloom.streaming import forecasts, landing, loads

_JOB_MODULES = (
    *(
        ingest,
        quality,
        feature_tables,
        preparation,
        exploration,
        profiles,
        correlations,
        examples,
    ),
    *(
        regressors,
        sequences,
        ensembles,
        serving,
        studies,
        end_to_end,
        evaluation,
        landing,
        loads,
        forecasts,
    ),
)


class _Pairs(argparse.Action):
    """Parse ``KEY=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes {self.metavar}")
        setattr(
            namespace,
            self.dest,
            getattr(namespace, self.dest, {})
            | dict(value.split("=", 1) for value in values),
        )


_OPTIONS = {
    "output": {"required": True, "help": "folder that the job publishes to"},
    "archive": {"help": "partitioned Parquet table to read instead of load_history"},
    "regions": {
        "nargs": "+",
        "metavar": "REGION",
        "help": "regions to work on; all by default",
    },
    "load_csv": {
        "nargs": "+",
        "action": _Pairs,
        "metavar": "REGION=PATH",
        "help": "one load file per region",
    },
    "holiday_csv": {"help": "calendar file to read instead of holidays"},
    "weather_csv": {
        "help": "folder of temperature.csv, humidity.csv and wind_speed.csv"
    },
    "exports": {"help": "folder of CSV exports to read instead of load_files"},
    "models": {"required": True, "help": "folder of saved models"},
    "horizon": {"type": int, "help": "how many rows after its window a target lies"},
    "epochs": {"type": int, "help": "most epochs to train"},
    "max_change": {
        "type": float,
        "help": "share of load at which a model winsorises hourly changes; inf for none",
    },
    "max_weather_step": {
        "type": float,
        "help": "size at which a model winsorises steps of the weather; inf for none",
    },
    "recent_rows": {
        "type": int,
        "help": "how many of each region's latest rows to use",
    },
}


class Program(NamedTuple):
    """A CLI definition: its name, description, job modules and argparse settings for each job parameter."""

    name: str
    about: str
    modules: Sequence[ModuleType]
    options: Mapping[str, dict]


LOAD_PROGRAM = Program(
    "wattloom",
    "Electric load features, profiles and forecasts.",
    _JOB_MODULES,
    _OPTIONS,
)


def discover_jobs(
    program: Program = LOAD_PROGRAM,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in program.modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(program: Program = LOAD_PROGRAM) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program.name, description=program.about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(program).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--input", dest="data_dir", default=".", help="folder of the input tables"
        )
        for param_name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                f"--{param_name.replace('_', '-')}", **program.options[param_name]
            )
        subparser.add_argument(
            "--result",
            default=None,
            help="write the returned table here instead of showing its head",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    program: Program = LOAD_PROGRAM,
) -> None:
    options = vars(build_parser(program).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    result_df = discover_jobs(program)[job_name](
        spark or build_session(f"{program.name} {job_name}"), **options
    )
    if result_path:
        result_df.write.mode("overwrite").parquet(result_path)
    else:
        result_df.show()
