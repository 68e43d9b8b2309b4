"""Command-line interface: ``python -m delaycast <command> ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from delaycast.catalog import get_query_registry
from delaycast.commands import COMMANDS
from delaycast.reporting import LOGGER
from delaycast.session import build_session
from delaycast.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its reports as JSON lines. Return exit code 1 on failure."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command", None)
    if command is None:
        for name, query in get_query_registry().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0

    stdout_handler = logging.StreamHandler(sys.stdout)
    LOGGER.addHandler(stdout_handler)
    LOGGER.setLevel(logging.INFO)
    try:
        _run(command, **args)
    except (PySparkException, OSError, RuntimeError, ValueError) as error:
        print(f"delaycast: {error}", file=sys.stderr)
        return 1
    finally:
        LOGGER.removeHandler(stdout_handler)
    return 0


def _run(
    command: Callable,
    output: str | None = None,
    every: str | None = None,
    **kwargs: object,
) -> None:
    result = command(SparkSession.getActiveSession() or build_session(), **kwargs)
    if isinstance(result, StreamJob):
        result.run(every)
    elif output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="delaycast", description="Flight-delay jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        _register_command(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _register_command(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, metavar=name.upper())
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=parameter.annotation, default=parameter.default
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    if signature.return_annotation is StreamJob:
        parser.add_argument(
            "--every", help="keep running, with a batch at this interval: '5 seconds'"
        )
    parser.set_defaults(command=command)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
