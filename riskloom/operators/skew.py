"""Skew handling utilities: hot key detection, salting and repartitioning by key.

Sampling affects only how rows are partitioned, never which rows are processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    xxhash64,
)

from riskloom.operators.columns import project
from riskloom.runtime import checkpoint_frame, get_shuffle_partitions

SALT = "_salt"

_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000

# Estimate key spread across partitions from 1 in N keys, and skip inputs with few partitions.
_KEYS_PER_SAMPLED_KEY = 32
_FEW_SPLITS = 4


class HotKeys:
    """A table's most frequent keys (at most 1,000), salted to spread each across all tasks."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        num_salts = get_shuffle_partitions(rows.sparkSession)
        counts = (
            rows.select(*keys)
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(*keys)
            .count()
        )
        top_keys = counts.orderBy(desc("count")).limit(min(num_salts, _MAX_HOT_KEYS))
        self._hot = checkpoint_frame(
            top_keys.select(*keys, lit(num_salts).alias("_salts"))
        )

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a salt column derived from the input partition ID for hot keys, and 0 otherwise.

        Unlike a random salt, it is stable across task retries. Unlike a row hash, it also
        distributes duplicate rows.
        """
        return self._with_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1))")

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        return self._with_salt(df, "explode(sequence(0, coalesce(_salts, 1) - 1))")

    def _with_salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        hot_keys = self._hot.toDF(*(f"_hot_{key}" for key in self._keys), "_salts")
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self._keys]
        return project(
            df.join(broadcast(hot_keys), join_condition, "left"),
            df.columns,
            {SALT: salt_expr},
        )


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by key ahead of a wide aggregation, salting hot keys.

    When a large history table is stored in time order, each task sees about one row per key.
    Map-side aggregation would then widen the rows without reducing their number, multiplying the
    shuffle size. Hot keys, including NULL, stay distributed and are partially aggregated as usual.
    """
    return HotKeys(rows, [key]).salted(rows).repartition(key, SALT).drop(SALT)


def repartition_if_scattered(rows: DataFrame, key: str, widening: float) -> DataFrame:
    """Apply ``repartition_by_key`` only if it reduces an aggregation's estimated shuffle size.

    Each partition emits one partial aggregate per key, ``widening`` times the size of an input row.
    As a time-ordered table grows, each key spans more partitions, so the partial aggregates grow
    faster than the table. Repartitioning shuffles each row plus one aggregate per key, regardless
    of the partition count.
    """
    if rows.rdd.getNumPartitions() <= _FEW_SPLITS:
        return rows
    is_sampled = col(key).isNotNull() & (xxhash64(key) % _KEYS_PER_SAMPLED_KEY == 0)
    key_partitions = rows.filter(is_sampled).select(
        key, spark_partition_id().alias("_split")
    )
    partial_counts = key_partitions.groupBy(key, "_split").count()
    key_savings = partial_counts.groupBy(key).agg(
        ((count("*") - 1) * widening - F.sum("count")).alias("gain")
    )
    (savings,) = key_savings.agg(F.sum("gain")).first()
    return (
        repartition_by_key(rows, key) if savings is not None and savings > 0 else rows
    )
