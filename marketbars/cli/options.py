"""Shared CLI options and the decorator for declaring subcommands."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from types import ModuleType

from pyspark.sql import SparkSession

from marketbars.feeds import FEEDS
from marketbars.functions.epoch import utc_today
from marketbars.plans.loads import COMPACTION_INTERVAL, NUM_DATE_RANGES
from marketbars.streaming.runtime import POLL_SECONDS

Handler = Callable[[SparkSession, argparse.Namespace], None]


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _path_option(help_text: str) -> dict:
    return {"metavar": "PATH", "required": True, "help": help_text}


def _count_option(help_text: str, default: int | None = None) -> dict:
    return {"metavar": "N", "type": _positive, "default": default, "help": help_text}


def _date_option(help_text: str, default: date | None = None) -> dict:
    return {
        "metavar": "DATE",
        "type": date.fromisoformat,
        "default": default,
        "help": help_text,
    }


OPTIONS = {
    "listing": _path_option("the pipe-separated listing file"),
    "details": _path_option("the vendor's detail responses"),
    "bars": _path_option("the vendor's minute bars"),
    "responses": _path_option(
        "the vendor's responses to requests for bars, as a table"
    ),
    "response-files": _path_option(
        "files of one response each, as SYMBOL.json or SYMBOL/*, instead of --responses"
    ),
    "splits": _path_option("the vendor's split records"),
    "frames": _path_option("the frames of the live feeds"),
    "load-log": _path_option(
        "the fetcher's log of attempts, which says where to resume or what to retry"
    ),
    "companies": _path_option("the company table"),
    "history": _path_option("the minute history"),
    "audit": _path_option("where outcomes and quarantined rows are kept"),
    "queues": _path_option("the folder of the queues"),
    "messages": _path_option(
        "one folder of queue_name and body rows, instead of --queues"
    ),
    "data": _path_option("a folder that holds tables under their names"),
    "table": _path_option("a stored table"),
    "output": _path_option("where to write the result"),
    "quarantine": _path_option("where to write what is rejected"),
    "late": _path_option("where to write rows that came too late"),
    "checkpoints": _path_option(
        "where streams keep their progress; reuse it to restart"
    ),
    "start": _date_option(
        "the first date of bars to load (default: %(default)s)", date(2005, 1, 1)
    ),
    "as-of": _date_option(
        "the last date of bars and splits (default: today, UTC)", utc_today()
    ),
    "since": _date_option("the first date of splits to act on (default: --as-of)"),
    "buckets": _count_option("symbol buckets of a history that is created or reloaded"),
    "yearly": {
        "action": "store_true",
        "help": "with --buckets, also cut each bucket into years",
    },
    "compact-every": _count_option(
        "symbols between compactions (default: %(default)s)", COMPACTION_INTERVAL
    ),
    "ranges": _count_option(
        "date ranges to load in turn (default: %(default)s)", NUM_DATE_RANGES
    ),
    "keep": _count_option("versions to keep readable (default: %(default)s)", 2),
    "resume-at": {"metavar": "SYMBOL", "help": "skip the symbols before this one"},
    "load": {
        "metavar": "NAME",
        "help": "the name under which progress is kept; a new name loads everything again",
    },
    "feed": {
        "choices": [feed.name for feed in FEEDS],
        "required": True,
        "help": "the live feed",
    },
    "format": {
        "choices": ["json", "parquet"],
        "default": "json",
        "help": "of the input files (default: %(default)s)",
    },
    "shares": _count_option(
        "tasks that a key of the trade join or dedup is dealt over; keep it for a checkpoint's life"
    ),
    "symbols": {
        "metavar": "SYMBOL",
        "nargs": "+",
        "help": "the symbols to load, if active, instead of failed ones",
    },
    "once": {"action": "store_true", "help": "read what has arrived, then stop"},
    "poll-seconds": {
        "metavar": "S",
        "type": float,
        "default": POLL_SECONDS,
        "help": "(default: %(default)s)",
    },
    "max-files": _count_option("the most input files per batch"),
}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Handler
    shared: list[str]
    own: dict[str, dict]


def command(
    shared_options: str, **extra_arguments: dict
) -> Callable[[Handler], Command]:
    """Declare a subcommand with shared options and command-specific arguments.

    ``shared_options`` is a space-separated list of ``OPTIONS`` keys. A ``?`` suffix makes an option optional.
    """
    return lambda handler: Command(handler, shared_options.split(), extra_arguments)


def require_one(args: argparse.Namespace, *options: str) -> None:
    """Exit unless exactly one of the options was given."""
    if sum(bool(getattr(args, option.replace("-", "_"))) for option in options) != 1:
        raise SystemExit(
            f"{args.command} takes exactly one of --{', --'.join(options)}"
        )


def add_commands(parser: argparse.ArgumentParser, *modules: ModuleType) -> None:
    """Register the subcommands declared in ``modules`` with the parser."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for subcommand in (
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Command)
    ):
        name = subcommand.run.__name__.replace("_", "-")
        summary = subcommand.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=subcommand.run)
        for argument, settings in subcommand.own.items():
            subparser.add_argument(argument, **settings)
        for option in subcommand.shared:
            settings = OPTIONS[option.rstrip("?")] | (
                {"required": False} if option.endswith("?") else {}
            )
            subparser.add_argument(f"--{option.rstrip('?')}", **settings)
