"""Test category vocabularies, one-hot encoding and label encoding."""

from __future__ import annotations

import pytest

from riskloom.features.encoding import Encoding, fit_encoding, load_vocabularies
from riskloom.features.settings import FeatureSettings
from riskloom.operators import encoding
from riskloom.operators.encoding import build_vocabulary, fit_vocabulary, one_hot_encode
from riskloom.plans.categories import category_vocabulary
from riskloom.plans.inputs import union_application_tables
from riskloom.runtime import create_local_frame
from riskloom.sources.tables import read_tables
from tests.support import assert_rows, rows_of


def test_one_hot_columns_are_appended_in_code_point_order(spark):
    df = create_local_frame(spark, [("b", 1), ("a", 2), ("Z", 3)], "c string, n int")
    encoded_df = one_hot_encode(
        df, ["c"], fit_vocabulary(df, ["c"], missing_level=True)
    )
    assert encoded_df.columns == ["n", "c_Z", "c_a", "c_b", "c_nan"]
    assert_rows(encoded_df, [(1, 0, 0, 1, 0), (2, 0, 1, 0, 0), (3, 1, 0, 0, 0)])


def test_similar_values_keep_distinct_columns_when_stored(spark, output):
    values = [
        "a b",
        "a,b",
        "A B",
        "a_b",
        "nan",
        None,
        "",
        " ",
        "İ",
        "i",
        "é",
        "é",
        "${x}",
        "n`",
    ]
    df = create_local_frame(spark, enumerate(values), "c_i int, c string")
    vocabulary = fit_vocabulary(df, ["c"], missing_level=True)
    stored_rows = rows_of(
        output["indicators"].replace(one_hot_encode(df, ["c"], vocabulary))
    )
    assert len(vocabulary) == len(stored_rows) == len(values)
    for index, *indicators in stored_rows:
        assert indicators == [
            int(level.category == values[index]) for level in vocabulary
        ]


def test_extending_vocabulary_preserves_existing_names():
    original = build_vocabulary({"c": {"x": 1}}, missing_level=True)
    extended = original.extended_by(
        build_vocabulary({"c": {"X": 1, "x": 5}}, missing_level=True)
    )
    assert extended.levels[:2] == original.levels
    assert [level.category for level in extended] == ["x", None, "X"]
    assert len({name.lower() for name in extended.names}) == 3


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    df = spark.range(11).selectExpr("string(id) AS c")
    with pytest.raises(ValueError, match="more than 10 category levels"):
        fit_vocabulary(df, ["c"], missing_level=False, max_levels=10)


def test_codebook_supports_high_cardinality(spark):
    df = spark.range(3000).selectExpr(
        "int(id < 1000) AS part", "id", "string(id % 1500) AS c"
    )
    codes = {
        row.category: row.code
        for row in encoding.build_codebook(df, ["c"], "part", "id").collect()
    }
    assert codes == {str(value % 1500): value - 1000 for value in range(1000, 2500)}


def test_unseen_and_missing_values(spark):
    df = create_local_frame(spark, [("M",), ("F",), ("new",), (None,)], "c string")
    actual = df.selectExpr(
        encoding.label_encode_expr("c", ["M", "F"]),
        encoding.unseen_count({"c": ["M", "F"]}),
        encoding.label_encode_expr("c", []),
        encoding.unseen_count({"c": []}),
    )
    assert_rows(actual, [(0, 0, -1, 1), (1, 0, -1, 1), (-1, 1, -1, 1), (-1, 0, -1, 0)])


def test_encoding_save_load_round_trip(spark, odd_dir, output):
    tables = read_tables(spark, odd_dir)
    fitted = fit_encoding(
        union_application_tables(tables), tables, FeatureSettings(true_age_bands=True)
    )
    fitted.save(output["vocabulary"])
    assert Encoding.load(output["vocabulary"]) == fitted


def test_loaded_vocabularies_match_fitted_vocabularies(
    spark, odd_dir, output, as_if_large
):
    category_vocabulary(spark, odd_dir, output.path)
    tables = read_tables(spark, odd_dir)
    loaded = load_vocabularies(output["vocabulary"])
    fitted = fit_encoding(union_application_tables(tables), tables).vocabularies
    assert loaded == {name: levels for name, levels in fitted.items() if levels}
