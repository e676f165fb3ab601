"""Tests for temporary directories, bounded collects and concurrent Spark jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from riskloom.runtime import (
    collect_bounded,
    new_temp_path,
    map_concurrently,
    get_shared_dir,
)


def session_without_shared_dir(
    master: str, checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_temp_path(spark, "job")
    second = new_temp_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_dir(master, []))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    shared_dir = get_shared_dir(session_without_shared_dir("local[4]", checkpoint_dirs))
    assert checkpoint_dirs == [shared_dir]
    assert shared_dir.startswith(str(tmp_path))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "risk")
    results = map_concurrently(
        spark,
        lambda n: (spark.range(n).count(), context.getLocalProperty("team")),
        [3, 1],
    )
    context.setLocalProperty("team", None)
    assert results == [(3, "risk"), (1, "risk")]
