"""Test scalar expressions and CSV parsing."""

from __future__ import annotations

import csv
import io
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, IntegerType

from riskloom.functions import scalar
from riskloom.functions.aggregates import aggregate
from riskloom.functions.csv_text import missing_to_null, parse_field, split_fields
from riskloom.functions.sql import literal, literal_array, quote
from riskloom.runtime import create_local_frame
from tests.support import INF, NAN


def evaluate(spark, expression: str, values, schema: str = "x double") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_frame(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "operation"),
    [
        (scalar.ratio, np.divide),
        (scalar.product, np.multiply),
        (scalar.difference, np.subtract),
    ],
)
def test_arithmetic_follows_ieee_with_null_for_nan(
    spark, setting, ansi, function, operation
):
    setting("spark.sql.ansi.enabled", ansi)
    pairs = list(itertools.product([None, NAN, -INF, -3.0, 0.0, 0.5, INF], repeat=2))
    with np.errstate(all="ignore"):
        expected = operation(*np.array(pairs, dtype=float).T)
    actual = evaluate(spark, function("a", "b"), pairs, "a double, b double")
    assert actual == [None if np.isnan(value) else value for value in expected]


def test_ratio_ignores_sign_of_zero_divisor(spark):
    assert evaluate(spark, scalar.ratio("5", "x"), [0.0, -0.0]) == [INF, INF]


def test_extreme_integers_do_not_overflow(spark):
    assert evaluate(spark, scalar.negate("x"), [-(2**63)], "x bigint") == [2.0**63]


@pytest.mark.parametrize(
    ("expression", "values", "expected"),
    [
        (scalar.round_half_even("x"), [0.5, 1.5, 2.5, -2.5, None], [0, 2, 2, -2, None]),
        (
            scalar.round_decimals("x", 8),
            [0.1 + 0.2, -1e-9, 1e300, -INF],
            [0.3, 0, 1e300, -INF],
        ),
        (scalar.finite("x"), [1.0, INF, -INF, NAN], [1, None, None, None]),
        (scalar.exceeds("x", "0"), [2.0, 0.0, None, NAN, INF], [1, 0, 0, 0, 1]),
        (scalar.clip_at_zero("x"), [5.0, -5.0, None, NAN], [5, 0, 0, 0]),
        (scalar.row_sum(["x", "NULL", "2"]), [1.0, None, NAN], [3, 2, 2]),
        (scalar.weighted_sum({"x": 3, "2": 4}), [1.0, None], [11, None]),
        (scalar.sentinel_to_null("x", 9), [9.0, 8.0, None], [None, 8, None]),
        (
            scalar.recode("x", range(2, 10), 1),
            [0.0, 2.0, 9.0, 10.0, None],
            [0, 1, 1, 10, None],
        ),
        (
            scalar.bucketize("x", [27, 40]),
            [26.9, 27.0, 40.0, None, NAN],
            [1, 2, 0, 0, 0],
        ),
        (
            scalar.first_match([("x > 1", "2"), ("x > 0", "1")]),
            [5.0, 1.0, 0.0],
            [2, 1, None],
        ),
    ],
)
def test_scalar_expressions(spark, expression, values, expected):
    assert evaluate(spark, expression, values) == expected


def test_unknown_aggregate_error_includes_name():
    with pytest.raises(ValueError, match="mode"):
        aggregate("mode", "x")


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.sampled_from(["${spark.master}", "\\'", "' OR 1 = 1 --"]),
        min_size=1,
    )
)
def test_string_literals_round_trip(spark, texts):
    assert spark.range(1).selectExpr(literal_array(texts)).first()[0] == texts


def test_numeric_literals_and_quoted_identifiers_round_trip(spark):
    values = [1e-300, -0.1, INF, -INF, 2**62, True, None]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"1 AS {quote('a.b` c')}")
        .first()
    )
    assert list(row)[:-1] == values
    assert row["a.b` c"] == 1


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é '), min_size=1, max_size=6), min_size=1, max_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate(spark, split_fields("x"), lines, "x string") == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic, deliberately malformed lines.
    lines = ['"open', 'a,b"c', '"a"b', ' "a"', '"a""', '"']
    assert evaluate(spark, split_fields("x"), lines, "x string") == [None] * len(lines)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7},
            ["2147483648", "1.0", " 1", "1\n", "١", "-"],
        ),
        (
            DoubleType(),
            {"1": 1, "-.5E-2": -0.005, "2.": 2},
            ["1d", "Infinity", "0x1p3", "1e", "."],
        ),
    ],
)
def test_numeric_parsing_is_strict(spark, kind, accepted, refused):
    actual = evaluate(spark, parse_field("x", kind), [*accepted, *refused], "x string")
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_missing_to_null_requires_exact_match(spark):
    texts = ["", "NA", "null", "XNA", " NA", "Null"]
    assert (
        evaluate(spark, missing_to_null("x"), texts, "x string")
        == [None] * 3 + texts[3:]
    )
