"""Spark runtime helpers for checkpointing, caching, bounded collects and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/riskloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed.

    Spark's default cache does not compress arrays or vectors. ``compact`` uses serialized
    storage, which PySpark compresses unless ``spark.rdd.compress`` is disabled.
    """
    frame.persist(
        StorageLevel.MEMORY_AND_DISK if compact else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield frame
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int | None = None,
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so short stages leave no cores idle.

    Results preserve the order of ``items``. Jobs inherit the caller's job group and tags.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=parallelism or len(items) or 1) as pool:
        calls = [(inheritable_thread_target(spark)(action), item) for item in items]
        return list(pool.map(lambda call: call[0](call[1]), calls))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
