"""Command-line interface for the corpus jobs, with one subcommand per job and one option per parameter."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pairsignal.errors import MissingInputError
from pairsignal.llm.jobs import JOBS
from pairsignal.session import build_session
from pairsignal.sources import files
from pairsignal.sources.scratch import short_lived_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures."""
    parser = argparse.ArgumentParser(
        "pairsignal.llm", description="From crawled pages to training sequences."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
            kwargs = (
                {"required": True} if param.default is param.empty else optional_kwargs
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", type=param.annotation, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Print an error and return exit status 1 if an input is missing or the output already exists."""
    options = vars(build_parser().parse_args(argv))
    job, spark = options.pop("job"), build_session()
    try:
        if files.exists(spark, options["out"]):
            raise FileExistsError(
                f"{options['out']} exists already. Name a new folder."
            )
        with short_lived_scratch():
            job(spark, **options)
    except (MissingInputError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
