"""Row-level arithmetic that represents missing or undefined numbers as NULL, never NaN.

Spark sorts NaN above every number and propagates it through ``max``, ``sum`` and ``avg``, so none
of these expressions returns it. Infinity is a valid value. Operands are SQL expressions, and
the results are the same with ANSI mode on or off.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from riskloom.functions.sql import Scalar, is_in, literal

INFINITY = literal(math.inf)

# Doubles of this magnitude or greater have no fractional part.
_LARGEST_FRACTIONAL = 2.0**52


def number(expression: str) -> str:
    """Cast to double, replacing NaN with NULL."""
    return f"nanvl(double({expression}), NULL)"


def finite(expression: str) -> str:
    """Cast to double, replacing NaN and infinities with NULL."""
    return f"if(abs(double({expression})) < {INFINITY}, double({expression}), NULL)"


def negate(expression: str) -> str:
    """Negate the value."""
    return number(f"-double({expression})")


def difference(left: str, right: str) -> str:
    """Compute ``left - right`` in double precision."""
    return number(f"double({left}) - double({right})")


def product(*factors: str) -> str:
    """Multiply the factors from left to right in double precision."""
    return number(" * ".join(f"double({factor})" for factor in factors))


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Compute the weighted sum of the expressions; NULL if any of them is missing."""
    return number(
        " + ".join(f"{literal(w)} * double({term})" for term, w in weights.items())
    )


def ratio(dividend: str, divisor: str) -> str:
    """Divide, returning infinity with the sign of ``x`` for ``x / 0`` and NULL for ``0 / 0``."""
    numer = f"double({dividend})"
    denom = f"double({divisor})"
    return number(
        f"if({denom} = 0, {numer} * {INFINITY}, try_divide({numer}, {denom}))"
    )


def round_half_even(expression: str) -> str:
    """Round to the nearest integer, with ties to even, and return a double."""
    return f"rint({number(expression)})"


def round_decimals(expression: str, decimals: int) -> str:
    """Round to ``decimals`` places, with ties away from zero.

    Uses double arithmetic because Spark's ``round`` allocates a decimal object for every value.
    """
    scale = literal(10.0**decimals)
    scaled = f"abs({expression}) * {scale}"
    rounded = f"sign({expression}) * floor({scaled} + 0.5D) / {scale}"
    return f"if({scaled} < {literal(_LARGEST_FRACTIONAL)}, {rounded}, {expression})"


def exceeds(left: str, right: str) -> str:
    """Return 1 if ``left > right`` and 0 otherwise, including when either is missing."""
    return f"if({number(left)} > {number(right)}, 1, 0)"


def clip_at_zero(expression: str) -> str:
    """Replace negative and missing values with 0."""
    return f"greatest({number(expression)}, 0D)"


def row_sum(expressions: Iterable[str]) -> str:
    """Sum across columns as a double, skipping missing values; 0 if all are missing."""
    terms = [f"coalesce({number(expression)}, 0D)" for expression in expressions]
    return number(" + ".join(terms) or "0D")


def sentinel_to_null(expression: str, sentinel: Scalar) -> str:
    """Replace the sentinel value with NULL."""
    return f"if({expression} = {literal(sentinel)}, NULL, {expression})"


def recode(expression: str, values: Iterable[Scalar], replacement: Scalar) -> str:
    """Replace any of ``values`` with ``replacement``, leaving other values unchanged."""
    return f"if({is_in(expression, values)}, {literal(replacement)}, {expression})"


def first_match(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def bucketize(expression: str, upper_bounds: Sequence[float]) -> str:
    """Return the 1-based index of the first bound above the value; 0 if none or if missing."""
    cases = [
        (f"{expression} < {literal(bound)}", str(bucket))
        for bucket, bound in enumerate(upper_bounds, start=1)
    ]
    return first_match(cases, otherwise="0")
