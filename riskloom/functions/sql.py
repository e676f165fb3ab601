"""Safe quoting of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence

Scalar = str | int | float | bool | None

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ,./:()+-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal.

    Strings that could be parsed as an escape, a closing quote or a ``${variable}`` are
    hex-encoded to prevent SQL injection from data values.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[Scalar]) -> str:
    """Build an array of literals from the given values."""
    return array(map(literal, values))


def packed_array(numbers: Sequence, array_type: str) -> str:
    """Encode finite numbers, or lists of them, as one JSON literal, not one expression each."""
    return f"from_json('{json.dumps(list(numbers))}', '{array_type}')"


def typed_array(names: Iterable[str], element_type: str) -> str:
    """Build an array of the named columns cast to ``element_type``; empty if there are none."""
    elements = [f"CAST({quote(name)} AS {element_type})" for name in names]
    return array(elements) if elements else f"CAST(array() AS ARRAY<{element_type}>)"


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate that tests the expression against literal values."""
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Build aliased SELECT expressions from a mapping of output name to expression."""
    return [f"{expression} AS {quote(name)}" for name, expression in columns.items()]
