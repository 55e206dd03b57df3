"""Parse `name=value` strings into a function's keyword arguments using its type hints."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from tapelake.errors import ConfigurationError, UnknownNameError


def parse_date(text: str) -> date:
    """Parse an ISO date or the literal `today`."""
    return date.today() if text == "today" else date.fromisoformat(text)


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: parse_date,
    bool: {"true": True, "false": False}.__getitem__,
}


def parse_keyword_arguments(
    function: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Parse values for parameters with defaults. Lists are comma-separated; `none` maps to None."""
    parameters = inspect.signature(function).parameters.values()
    optional_names = [
        param.name for param in parameters if param.default is not param.empty
    ]
    type_hints, kwargs = get_type_hints(function), {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in optional_names:
            raise UnknownNameError(
                f"{function.__name__} takes {optional_names}, not {name!r}."
            )
        try:
            kwargs[name] = _parse(type_hints[name], text)
        except (KeyError, ValueError) as error:
            raise ConfigurationError(f"{text!r} is no value for {name}.") from error
    return kwargs


def _parse(type_hint: type, text: str) -> object:
    type_args = get_args(type_hint)
    if get_origin(type_hint) is UnionType:
        return (
            None
            if text == "none" and NoneType in type_args
            else _parse(type_args[0], text)
        )
    if get_origin(type_hint) is Sequence:
        return [_parse(type_args[0], item) for item in text.split(",")]
    return _PARSERS[type_hint](text)
