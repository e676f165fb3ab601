"""Run NumPy code inside Spark tasks on size-bounded slices of Arrow batches.

Rows are never split across slices, so task memory is proportional to the larger of the slice size
and the longest text, regardless of partition size.
"""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import riskloom
from riskloom.llm.ragged import counts_to_offsets
from riskloom.runtime import new_temp_path
from riskloom.sources.files import write_bytes

SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute riskloom to the executors so tasks can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(riskloom.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = new_temp_path(spark, "code") + ".zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each holding at most ``slice_bytes`` or a single text.

    A text may also be a list of token ids, in which case each id counts as one byte.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    offsets = counts_to_offsets(length_fn(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = (
            np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1
        )
        stop = int(np.clip(stop_by_size, start + 1, start + SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a list of output columns, to batches sliced by ``text`` size."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its arguments; the first must be text."""
    ship_package(spark)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(process_batches, return_type)
