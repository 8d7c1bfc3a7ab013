"""Generate command-line arguments from a function's signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from tallyloom.dashboards.slicing import Selection
from tallyloom.functions.dates import Period

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
    Selection: Selection.parse,
    Mapping: json.loads,
}


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a function's docstring with double backticks removed."""
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add a CLI argument for each parameter after the SparkSession: positional if required, otherwise an option."""
    _, *parameters = inspect.signature(func, eval_str=True).parameters.values()
    for parameter in parameters:
        argument_options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **argument_options)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **argument_options
            )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation. Mappings are parsed from JSON."""
    base_type = get_origin(annotation) or annotation
    if base_type is UnionType:
        return _get_argument_options(get_args(annotation)[0])
    if base_type is bool:
        return {"action": "store_true"}
    if base_type is Literal:
        return {"choices": get_args(annotation)}
    if base_type in (Collection, Sequence):
        return {"nargs": "*"}
    return {"type": _CONVERTERS.get(base_type, base_type)}
