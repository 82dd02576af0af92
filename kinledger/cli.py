"""Command-line interface: one subcommand per job, with an option for each of its scalar parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from kinledger.operators.changes.settings import StartupMode
from kinledger.plans import get_all_jobs
from kinledger.session import build_session

# Option converters by parameter type. Settings objects can be passed only from Python.
_CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    StartupMode: StartupMode,
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="kinledger", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if converter := _CONVERTERS.get(parameter.annotation):
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv``, looking it up in ``jobs`` (default: the jobs in ``kinledger.plans``)."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinledger").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
