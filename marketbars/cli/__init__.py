"""Command-line interface with one subcommand per job. Paths and dates are passed as options."""

import argparse
from collections.abc import Sequence

from marketbars.cli import batch, live
from marketbars.cli.options import add_commands
from marketbars.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="marketbars", description="Market-data jobs on Spark."
    )
    add_commands(parser, batch, live)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.run(build_session(f"marketbars {args.command}"), args)
