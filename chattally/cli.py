"""Command-line interface. Run with ``python -m chattally <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from chattally.commands import COMMANDS, MONITORS, Call
from chattally.plans.catalog import all_queries
from chattally.sources.store import KEYED_FORMATS


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGUMENTS = {
    "--exports": {"required": True, "help": "CSV export file, or folder of them"},
    "--charset": {"default": "UTF-8", "help": "charset of the exports"},
    "--escape": {
        "default": '"',
        "help": "character that escapes a quote in the exports",
    },
    "--crlf": {
        "action": "store_true",
        "help": "only CR LF ends a record; a lone LF is text",
    },
    "--mixed-escapes": {
        "action": "store_true",
        "help": "take doubled quotes besides --escape",
    },
    "--again": {
        "action": "store_true",
        "help": "publish even if these very files were published",
    },
    "--log": {
        "required": True,
        "help": "message log: a folder, or kafka://host:port/topic",
    },
    "--tables": {"required": True, "help": "folder of the stored tables"},
    "--table-format": {"choices": sorted(KEYED_FORMATS), "default": "parquet"},
    "--progress": {
        "required": True,
        "help": "folder in which streams save their progress",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '10 seconds'"
    },
    "--independent": {
        "action": "store_true",
        "help": "run each count as a query of its own",
    },
    "--stop-words": {"required": True, "help": "stop list, one entry per line"},
    "--members": {
        "required": True,
        "help": "semicolon-separated member file, or folder of them",
    },
    "--former-members": {
        "required": True,
        "help": "the member files as they were before",
    },
    "--max-entries": {
        "required": True,
        "type": int,
        "help": "most log entries in one batch",
    },
    "--cutover": {
        "required": True,
        "type": instant,
        "help": "ISO time from which the log counts",
    },
    "--year": {"type": int, "help": "year to show, by default the latest"},
    "--every": {
        "type": float,
        "help": "show the dashboard again after this many seconds",
    },
    "--data": {
        "required": True,
        "help": "dataset folder, or the folder of the stored tables",
    },
    "--out": {
        "help": "new folder for the whole result as Parquet, in place of showing its start"
    },
    "statement": {"help": "a Spark SQL query"},
    "monitor": {"choices": sorted(MONITORS)},
    "rule": {
        "choices": ["deduplicated", "readded"],
        "help": "count identical payloads once, or add each running total to the stored one",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "as listed by 'queries'",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chattally").setLevel(logging.INFO)
    args.command(Call(args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chattally", description="Chat analytics on Spark."
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    parser.set_defaults(interval=None, out=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
