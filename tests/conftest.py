"""Shared pytest fixtures, including a local SparkSession and the sample tables."""

from __future__ import annotations

import pytest

from riskloom.session import build_session
from riskloom.sources.store import OutputFolder
from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the smallest sample with NULLs, infinities, edge-case text, duplicates and key skew."""
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_folder("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample with enough labelled applications for training."""
    return data_folder("sf0.01")


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting, monkeypatch):
    """Disable partition coalescing and broadcast joins to exercise the large-table code paths."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("riskloom.operators.joins.BROADCAST_LIMIT_BYTES", -1)
