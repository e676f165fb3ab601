"""Expressions that split a CSV line according to RFC 4180 and parse its fields as numbers.

Spark's ``from_csv`` repairs malformed quoting and accepts numbers such as ``" 1d"``. Reporting
why a line is invalid requires the stricter rules below. The patterns use possessive quantifiers,
so they run in linear time and constant stack space on lines of any length.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, IntegralType, NumericType

from riskloom.functions.scalar import first_match
from riskloom.functions.sql import is_in, literal

# Tokens treated as missing values, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Inferred types, from narrowest to widest.
TYPE_NAMES = ("bigint", "double", "string")

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_FIELD_AND_COMMA = literal(rf"({_FIELD}),")
_INTEGER = literal(r"\A[+-]?+[0-9]++\z")
_DECIMAL = literal(r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z")


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted, untrimmed fields; NULL if quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    is_quoted = """startswith(field, '"')"""
    unquoted = f"transform({raw_fields}, field -> if({is_quoted}, {unescaped}, field))"
    return first_match(
        [
            (f"""NOT contains({line}, '"')""", f"split({line}, ',')"),
            (f"{line} RLIKE {_LINE}", unquoted),
        ]
    )


def missing_to_null(field: str) -> str:
    """Replace missing-value tokens with NULL."""
    return f"if({is_in(field, MISSING_TOKENS)}, NULL, {field})"


def parse_field(field: str, data_type: DataType) -> str:
    """Parse the field as ``data_type``; NULL if it is missing or invalid for that type."""
    value = f"try_cast({field} AS {data_type.simpleString()})"
    if not isinstance(data_type, NumericType):
        return value
    pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
    return f"if({field} RLIKE {pattern}, {value}, NULL)"


def type_rank(field: str) -> str:
    """Return the index in ``TYPE_NAMES`` of the narrowest type that can hold the field.

    Missing values rank as double, so only columns with no missing values are inferred as integers.
    """
    return first_match(
        [
            (
                f"{field} RLIKE {_INTEGER} AND try_cast({field} AS BIGINT) IS NOT NULL",
                "0",
            ),
            (f"{field} IS NULL OR {field} RLIKE {_DECIMAL}", "1"),
        ],
        otherwise="2",
    )
