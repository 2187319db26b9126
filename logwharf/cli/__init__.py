"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from logwharf.cli import batch, streams, tables
from logwharf.session import build_session
from logwharf.sinks.hudi import HUDI_SETTINGS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logwharf", description="Land partitioned event logs in analytics tables."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS, *tables.COMMANDS):
        command.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    # Always apply the Hudi settings: several commands can write to Hudi, and its serializer is safe for the rest.
    args.run(build_session(f"logwharf {args.command}", HUDI_SETTINGS), args)
