"""Command registration and shared CLI options."""

import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from shortlist.functions.dates import DateSpan, as_day
from shortlist.schemas import LIST_SIZE
from shortlist.sources.database import SqlDatabase
from shortlist.sources.inputs import Inputs
from shortlist.sources.store import RecommendationStore, Store

CommandHandler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict[str, Any]]


class UsageError(ValueError):
    """Raised when options conflict or refer to a resource that does not exist."""


class CommandRegistry:
    """Registry of subcommands, each using its handler's name and its docstring as help text."""

    def __init__(self) -> None:
        self.options: dict[CommandHandler, tuple[Option, ...]] = {}

    def add(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a command handler with the given options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.options[handler] = options
            return handler

        return register


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an option. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return flag, {"help": help_text, **kwargs}


def folder(flag: str, help_text: str) -> Option:
    """Define a required directory URI option."""
    return option(flag, help_text, required=True, metavar="URI")


def date_option(flag: str, help_text: str) -> Option:
    """Define a required date option that also accepts a timestamp."""
    return option(flag, help_text, required=True, type=as_day, metavar="DAY")


def positive(text: str) -> int:
    """Parse a positive integer, for use as an argparse ``type``."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


INPUT_OPTIONS = [
    folder("--inputs", "folder of the input tables"),
    option(
        "--format", "default: the one that each table has", choices=["parquet", "csv"]
    ),
    option(
        "--multiline",
        "CSV values span lines, so files cannot be split",
        action="store_true",
    ),
]
STORE_OPTIONS = [
    folder("--store", "folder of the store, or a JDBC URL"),
    option("--connection", "JSON file of JDBC connection properties", type=Path),
]
TOP_K_OPTION = option("-k", "products per list", type=positive, default=LIST_SIZE)


def get_date_range(args: Namespace) -> DateSpan:
    """Return the inclusive date range from ``--first`` to ``--last``."""
    if args.first > args.last:
        raise UsageError("--first lies after --last")
    return DateSpan(args.first, args.last)


def open_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    """Open the input tables specified by ``INPUT_OPTIONS``."""
    return Inputs(spark, args.inputs, args.format, args.multiline)


def open_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the Parquet or JDBC store specified by ``STORE_OPTIONS``."""
    if not args.store.startswith("jdbc:"):
        return RecommendationStore(spark, args.store)
    properties = json.loads(args.connection.read_text()) if args.connection else {}
    return SqlDatabase(spark, args.store, properties)


def open_existing_parquet_store(spark: SparkSession, path: str) -> RecommendationStore:
    """Open the Parquet store at ``path``. Fail if missing, so a mistyped path is not read as empty."""
    store = RecommendationStore(spark, path)
    if not store.table.exists():
        raise UsageError(f"there is no store at {path}")
    return store


def open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Open an existing store for reading. For JDBC, the database itself reports a missing table."""
    if args.store.startswith("jdbc:"):
        return open_store(spark, args)
    return open_existing_parquet_store(spark, args.store)
