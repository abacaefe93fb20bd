"""CLI for ``pitchlake <command> <lake> ...`` and ``pitchlake query <name> <folder>``.

Arguments are generated from the ``Commands`` and query signatures to avoid defining them twice.
"""

import dataclasses
import inspect
import json
import logging
import typing
from argparse import ArgumentParser
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from pitchlake.catalog import QUERIES
from pitchlake.commands import Commands
from pitchlake.session import build_session

_ARGUMENT_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report. Structured reports are printed as JSON."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"pitchlake {args['command']}"
    )

    if args["command"] == "query":
        df = _call_with_args(args["action"], spark, args)
        if args["output"]:
            df.write.parquet(args["output"])
        else:
            df.show(truncate=60)
        return

    report = _call_with_args(
        args["action"], _call_with_args(Commands, spark, args), args
    )
    if isinstance(report, Iterator):
        for line in report:
            print(line)
    elif report is not None:
        print(json.dumps(report, default=dataclasses.asdict))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "pitchlake", description="Football fixture tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            _add_command(
                subparsers.add_parser, name.replace("_", "-"), method, Commands
            )

    query_parser = subparsers.add_parser(
        "query", help="Run a report, audit, model or trial job by name."
    )
    query_subparsers = query_parser.add_subparsers(metavar="name", required=True)
    for name, func in QUERIES.items():
        subparser = _add_command(query_subparsers.add_parser, name, func)
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _add_command(
    add_parser: Callable[..., ArgumentParser],
    name: str,
    action: Callable,
    *parents: Callable,
) -> ArgumentParser:
    summary = inspect.getdoc(action).splitlines()[0]
    epilog = "\n".join(map(inspect.getdoc, parents))
    parser = add_parser(name, help=summary, description=summary, epilog=epilog)
    parser.set_defaults(action=action)
    for func in (*parents, action):
        for param in _get_cli_parameters(func):
            _add_argument(parser, param)
    return parser


def _add_argument(parser: ArgumentParser, param: inspect.Parameter) -> None:
    type_args = typing.get_args(param.annotation) or [param.annotation]
    is_choice = typing.get_origin(param.annotation) is typing.Literal
    kwargs = (
        {"choices": type_args}
        if is_choice
        else {"type": _ARGUMENT_CONVERTERS[type_args[0]]}
    )
    if param.default is param.empty:
        parser.add_argument(param.name, **kwargs)
    else:
        help_text = None if param.default is None else "default: %(default)s"
        option = f"--{param.name.replace('_', '-')}"
        parser.add_argument(option, default=param.default, help=help_text, **kwargs)


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first (the SparkSession or ``Commands`` instance)."""
    return list(inspect.signature(func).parameters.values())[1:]


def _call_with_args(
    func: Callable, first_arg: object, args: dict[str, object]
) -> object:
    return func(
        first_arg,
        **{param.name: args[param.name] for param in _get_cli_parameters(func)},
    )
