"""Command-line interface with one subcommand per job and stream. Each prints its report as one line of JSON."""

import argparse
import json
from collections.abc import Sequence

from fleetcells.cli import jobs, streams, tools
from fleetcells.operators.parse import MalformedLineError
from fleetcells.session import get_or_create_session
from fleetcells.sources.manifest import ConflictError
from fleetcells.sources.store import MissingFamilyError


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetcells", description="Order, store and index city-bus GPS readings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (jobs, streams, tools):
        module.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        report = args.run(get_or_create_session(f"fleetcells {args.command}"), args)
    except (
        MalformedLineError,
        MissingFamilyError,
        ConflictError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"fleetcells {args.command}: {error}") from error
    print(json.dumps(report, ensure_ascii=False))
