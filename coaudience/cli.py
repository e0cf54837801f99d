"""Command-line interface: one subcommand per job, with the job's parameters as arguments."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from coaudience.plans import JOBS
from coaudience.plans.inputs import DEFAULT_LIMIT


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif parameter.name == "output_path":
            # Required because the default is scratch space, which is deleted on exit.
            parser.add_argument(
                "--output-path", required=True, help="where to keep the output"
            )
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                default=parameter.default,
                help=f"default: {parameter.default}",
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser("coaudience", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        help_text = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. The master and all other settings come from Spark's own configuration."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    spark = SparkSession.builder.appName(f"coaudience {job_name}").getOrCreate()
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(DEFAULT_LIMIT, truncate=40)
