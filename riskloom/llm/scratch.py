"""Intermediate tables materialized to shared storage so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_temp_path
from riskloom.sources.files import join_path, get_fs_and_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, path: str, dictionaries: bool = True) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    spark = df.sparkSession
    with releasing_shuffles(spark):
        df.write.option("parquet.enable.dictionary", dictionaries).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_shared(df: DataFrame, label: str) -> DataFrame:
    """Materialize to shared storage, retaining the files so a returned DataFrame can read them."""
    return materialize(df, new_temp_path(df.sparkSession, label))


class ScratchDirectory:
    """A temporary directory for one operator run's tables, deleted when the ``with`` block exits.

    ``dictionaries`` enables Parquet dictionary encoding, which is pure overhead for mostly unique
    values.
    """

    def __init__(
        self, spark: SparkSession, label: str, dictionaries: bool = True
    ) -> None:
        self._spark = spark
        self._dictionaries = dictionaries
        self._folder = new_temp_path(spark, label)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, path = get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame in this directory, truncating its lineage."""
        return materialize(
            df, join_path(self._folder, uuid.uuid4().hex), self._dictionaries
        )
