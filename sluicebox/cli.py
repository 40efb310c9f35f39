"""Command-line interface: ``python -m sluicebox <workload> <command> ...``.

Each command is a function. The session is injected into its ``spark`` parameter. Other parameters become
positional arguments, or options if they have a default.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from sluicebox.session import build_session
from sluicebox.sources.tables import Table, save_table

WORKLOADS = ("logons", "messages", "playbooks", "water")


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name."""
    members = vars(module).items()
    defined = {
        name: obj
        for name, obj in members
        if inspect.isfunction(obj) and obj.__module__ == module.__name__
    }
    return {
        name: function for name, function in defined.items() if not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable]:
    modules = [
        import_module(f"sluicebox.plans.{workload}.queries") for workload in WORKLOADS
    ]
    return {
        name: function
        for module in modules
        for name, function in get_public_functions(module).items()
    }


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a query on a directory of input tables, and save the result or show its first rows."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; see the command list-queries")
    result_df = queries[name](spark, tables)
    if output:
        save_table(result_df, output)
    else:
        result_df.show()


def list_queries() -> None:
    """List the available queries with a one-line summary of each."""
    for name, function in get_all_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def compact(spark: SparkSession, table: str) -> None:
    """Compact the commits of a table written by a stream. Stop the stream first."""
    Table.open(spark, table).compact()


def main(argv: Sequence[str] | None = None) -> None:
    _parse_and_run(_build_parser(), argv)


def run_module(module: ModuleType, argv: Sequence[str] | None = None) -> None:
    """Run one of a module's public functions as a subcommand."""
    parser = argparse.ArgumentParser(module.__package__, description=module.__doc__)
    _add_commands(parser, module)
    _parse_and_run(parser, argv)


def run_command(command: Callable, argv: Sequence[str] | None = None) -> None:
    """Run a single function as a command-line program."""
    parser = argparse.ArgumentParser(description=inspect.getdoc(command))
    _add_arguments(parser, command)
    _parse_and_run(parser, argv)


def _parse_and_run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("sluicebox").setLevel(logging.INFO)
    command = options.pop("_command")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    command(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sluicebox", description=import_module("sluicebox").__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for workload in WORKLOADS:
        summary = import_module(f"sluicebox.plans.{workload}").__doc__
        commands_module = import_module(f"sluicebox.plans.{workload}.commands")
        _add_commands(
            subparsers.add_parser(workload, help=summary, description=summary),
            commands_module,
        )
    for command in (query, list_queries, compact):
        _add_command(subparsers, command)
    return parser


def _add_commands(parser: argparse.ArgumentParser, module: ModuleType) -> None:
    subparsers = parser.add_subparsers(required=True)
    for command in get_public_functions(module).values():
        _add_command(subparsers, command)


def _add_command(subparsers, command: Callable) -> None:
    doc = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    _add_arguments(parser, command)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(_command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "spark":
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, **_argparse_type_options(parameter.annotation))
        else:
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            parser.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **_argparse_type_options(parameter.annotation),
            )


def _argparse_type_options(annotation) -> dict:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return {"type": (get_args(annotation) or [annotation])[0]}
