"""Strict casts from strings to typed values. Invalid input becomes null."""

from __future__ import annotations

from rillwork.functions.sql import literal
from rillwork.functions.times import from_epoch_millis

_INTEGER = literal(r"\A-?[0-9]++\z")
_DECIMAL = literal(r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")

_PATTERNS = {
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _DECIMAL,
    "double": _DECIMAL,
}


def strict_cast(text: str, type_name: str) -> str:
    """Cast `text` to the given Spark type, parsing timestamps from epoch milliseconds.

    Unlike `CAST`, this rejects surrounding whitespace, a leading plus sign, `NaN` and `yes`.
    """
    if type_name == "string":
        return text
    if type_name == "boolean":
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if type_name == "timestamp":
        return from_epoch_millis(strict_cast(text, "bigint"))
    if type_name not in _PATTERNS:
        raise ValueError(f"text cannot be read as {type_name}")
    return f"IF({text} RLIKE {_PATTERNS[type_name]}, try_cast({text} AS {type_name}), NULL)"
