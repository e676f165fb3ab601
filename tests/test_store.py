"""Tests for atomic writes to stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskloom.runtime import create_local_frame
from riskloom.sources import store
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_frame(spark, pairs, "k int, v string")


def test_table_does_not_exist_before_first_write(output):
    assert not output["t"].exists()
    assert output["t"].notes() == {}
    with pytest.raises(FileNotFoundError):
        output["t"].read()


def test_replace_preserves_existing_files_and_open_snapshots(output, rows):
    table = output["t"]
    previous_df = table.replace(rows((1, "a")), {"run": 1})
    unrelated_file = Path(table.path, "readme.txt")
    unrelated_file.write_text("not the table's")
    assert_rows(table.replace(rows((2, "b")), {"run": 2}), [(2, "b")])
    assert_rows(previous_df, [(1, "a")])
    assert table.notes() == {"run": 2}
    assert unrelated_file.exists()
    assert [Path(version_dir).name for version_dir in table.unused_folders()] == [
        "v00001"
    ]


def test_failed_write_preserves_previous_version(spark, output, rows):
    table = output["t"]
    table.replace(rows((1, "a")), {"run": 1})
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(4).selectExpr(
                "int(id) AS k", "string(raise_error('stopped')) AS v"
            )
        )
    rows((9, "written, but never published")).write.parquet(f"{table.path}/v00007")
    assert_rows(table.read(), [(1, "a")])
    assert table.notes() == {"run": 1}
    assert_rows(table.replace(rows((2, "b"))), [(2, "b")])


def test_append_keeps_duplicates_and_rejects_schema_mismatch(spark, output, rows):
    table = output["t"]
    table.append(rows((1, "a")))
    table.append(rows((1, "a"), (2, "b")))
    assert_rows(table.read(), [(1, "a"), (1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1))


def test_small_appends_are_compacted_without_rewriting_large_base(
    spark, output, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_FOLDERS", 3)
    table = output["t"]
    table.append(spark.range(10_000).selectExpr("-1 AS k", "md5(string(id)) AS v"))
    (base_dir,) = table.folders()
    for batch_id in range(5):
        table.append(rows((batch_id, "a")), {"last": batch_id})
    assert table.folders()[0] == base_dir and len(table.folders()) <= 3
    assert table.notes() == {"last": 4}
    assert_rows(
        table.read().groupBy("k").count(), [(-1, 10_000), *((n, 1) for n in range(5))]
    )


@pytest.mark.parametrize("max_change_folders", [1, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    output, rows, monkeypatch, max_change_folders
):
    monkeypatch.setattr(store, "MAX_CHANGE_FOLDERS", max_change_folders)
    table = output["t"]
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), ["k"])
    table.upsert(
        rows((1, "f"), (4, "g"), (4, "h")),
        ["k"],
        deleted_keys=rows((2, None), (3, None)),
    )
    assert_rows(table.read(), [(1, "f"), (4, "g"), (4, "h"), (None, "e")])
    table.upsert(
        rows((2, "i"), (None, "j")),
        ["k"],
        deleted_keys=rows((1, None)),
        notes={"last": 3},
    )
    assert_rows(table.read(), [(2, "i"), (4, "g"), (4, "h"), (None, "j")])
    assert table.notes() == {"last": 3}
    assert len(table.folders()) <= 1 + max_change_folders


def test_keyed_table_rejects_key_change_and_append(output, rows):
    table = output["t"]
    table.replace(rows((1, "a")))
    table.upsert(rows((1, "b")), ["k"])
    with pytest.raises(ValueError, match="kept by"):
        table.upsert(rows((1, "c")), ["v"])
    with pytest.raises(ValueError, match="kept by"):
        table.append(rows((1, "c")))


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, output, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_FOLDERS", 1)
    table = output["t"]
    table.upsert(
        spark.range(10_000).selectExpr("int(id) AS k", "md5(string(id)) AS v"), ["k"]
    )
    (base_dir,) = table.folders()
    table.upsert(rows((1, "a"), (2, "b")), ["k"], deleted_keys=rows((3, None)))
    table.upsert(rows((1, "c")), ["k"])
    assert table.folders()[:-1] == [base_dir] and table.read().count() == 9999
    assert_rows(
        table.snapshot().rows_of(spark.range(1, 4).toDF("k")), [(1, "c"), (2, "b")]
    )
    assert_rows(table.snapshot().rows_of(spark.range(0).toDF("k")), [])


def test_partitioned_table_round_trips_and_rejects_append(spark, output):
    df = spark.range(9).selectExpr("id", "int(id % 3) AS third")
    output["thirds"].replace_in_parts(df, "third")
    assert_rows(output["thirds"].read(), df)
    with pytest.raises(ValueError, match="kept in parts"):
        output["thirds"].append(df)
