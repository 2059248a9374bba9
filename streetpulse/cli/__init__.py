"""Command-line interface: ``python -m streetpulse <command>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from streetpulse.cli import batch, models, streams
from streetpulse.cli.options import get_option_specs
from streetpulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(f"streetpulse {args.command}"), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="streetpulse",
        description="Traffic graphs and travel times from location pings.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    option_specs = get_option_specs()
    for command in (*streams.COMMANDS, *batch.COMMANDS, *models.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in command.options.split():
            subparser.add_argument(option, **option_specs[option])
        subparser.set_defaults(run=command.run)
    return parser
