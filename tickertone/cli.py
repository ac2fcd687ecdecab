"""CLI that exposes each function in ``commands`` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tickertone.commands import COMMANDS
from tickertone.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tickertone")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_option_kwargs(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    command = options.pop("command")
    command(build_session(options.pop("master")), **options)


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"required": True}
    option_type = int if parameter.annotation is int else str
    return {
        "type": option_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
