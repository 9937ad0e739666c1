"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pairsignal.cli.commands import COMMANDS
from pairsignal.cli.options import add_options
from pairsignal.errors import MissingInputError
from pairsignal.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands and their options."""
    parser = argparse.ArgumentParser(
        "pairsignal", description="Early warning for two-party event data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        add_options(subparser, option_groups)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report as JSON. Return exit code 1 for a missing input or unusable output."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        result = args.run(build_session(), args)
    except (MissingInputError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result.report, default=str))
    return 0
