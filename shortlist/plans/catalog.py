"""Discovery of named queries and parsing of their parameters from strings."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shortlist.functions.dates import DateSpan, as_day
from shortlist.plans import (
    deliveries,
    estimates,
    logs,
    publishing,
    rankings,
    runs,
    serving,
    store_health,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    runs,
    rankings,
    logs,
    deliveries,
    publishing,
    serving,
    store_health,
    streams,
    estimates,
]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict[str, Any]:
    """Parse a query's optional parameters from strings into the types of their defaults.

    Date ranges use the format ``first..last`` and sequences are comma-separated. Raises
    ``ValueError`` for an unknown name or an invalid value.
    """
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default not in (parameter.empty, None)
    }
    if unknown := sorted(raw_params.keys() - defaults.keys()):
        raise ValueError(f"{query.__name__} takes {list(defaults)}, not {unknown}")
    return {
        name: _parse_like(defaults[name], raw_value)
        for name, raw_value in raw_params.items()
    }


def _parse_like(default: Any, raw_value: str) -> Any:
    match default:
        case DateSpan():
            first, _, last = raw_value.partition("..")
            return DateSpan(as_day(first), as_day(last))
        case date():
            return as_day(raw_value)
        case tuple():
            return tuple(_parse_like(default[0], part) for part in raw_value.split(","))
        case _:
            return type(default)(raw_value)
