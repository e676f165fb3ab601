"""Fixity checks for WARC file replicas using Merkle trees.

Level 0 of a file's tree holds the SHA-256 of each record. Level 1 hashes the records that start in
each 64 KB range of the file, along with their offsets, and each higher level hashes 32 ranges from
the level below. Ranges use fixed offsets, so trees stay aligned even if a replica is corrupted.

Each site hashes its own replica once. The audit reads only the trees: it compares all roots, then
descends only into nodes that differ between replicas.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    lit,
    struct,
    when,
)

from riskloom.llm.scratch import ScratchDirectory, materialize_shared
from riskloom.llm.tasks import ddl_to_arrow_schema, ship_package
from riskloom.llm.warc import iter_record_spans
from riskloom.operators.joins import LookupTable

# Right shift, per level, that converts a node id to its parent id.
_PARENT_SHIFTS = (16, 5, 5, 5, 0)
ROOT_LEVEL = len(_PARENT_SHIFTS) - 1

_NODES = (
    "archive string, level int, node long, parent long,"
    " digest binary, length long, record_id string"
)


class _MerkleNode(NamedTuple):
    level: int
    node: int
    parent: int
    digest: bytes
    length: int
    record_id: str | None = None


def write_merkle_trees(archives: DataFrame, path: str) -> None:
    """Write a Merkle tree of each row's ``content``, keyed by ``archive``, to a new directory.

    NULL content is treated as an empty file and a NULL name as an empty string. Other columns are
    ignored. Each task holds one entire file in memory at a time.
    """
    ship_package(archives.sparkSession)
    arrow_schema = ddl_to_arrow_schema(_NODES)

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            nodes = list(_build_merkle_tree(file["content"] or b""))
            archive_names = [file["archive"] or ""] * len(nodes)
            yield pa.record_batch(
                [archive_names, *map(list, zip(*nodes))], schema=arrow_schema
            )

    trees = archives.select("archive", "content").mapInArrow(hash_files, _NODES)
    trees.write.partitionBy("level").parquet(path)


def audit_replicas(spark: SparkSession, tree_paths: Mapping[str, str]) -> DataFrame:
    """Compare replicas and report records that differ from the majority.

    ``tree_paths`` maps each replica name to the path of its Merkle trees.

    Each row has an ``archive``, a ``replica``, a record's ``offset``, ``length`` and ``record_id``,
    and a ``verdict``: ``altered``, ``missing``, or ``unexpected`` if most replicas have no record
    starting at that offset. With no majority, the record is ``disputed`` in every replica. An
    archive that matches everywhere gets a single ``intact`` row with its length and a NULL replica.

    If a replica lacks a file, all of its records are reported missing, so a missing empty file
    produces no rows. Identical duplicates of a file count once; otherwise each mismatching version
    is reported.
    """
    trees = reduce(
        DataFrame.unionByName,
        (
            spark.read.schema(_NODES).parquet(path).withColumn("replica", lit(name))
            for name, path in tree_paths.items()
        ),
    )
    in_all_replicas = F.size(array_distinct("versions.replica")) == len(tree_paths)
    is_consistent = in_all_replicas & (
        array_min("versions.digest") == array_max("versions.digest")
    )
    with ScratchDirectory(spark, "fixity") as scratch:
        roots = scratch.table(_versions(trees.filter(col("level") == ROOT_LEVEL)))
        mismatched_nodes = roots.filter(~is_consistent)
        for level in reversed(range(ROOT_LEVEL)):
            parents = mismatched_nodes.selectExpr("archive", "node AS parent")
            children = LookupTable(parents, parents.columns).restrict(
                trees.filter(f"level = {level}")
            )
            mismatched_nodes = scratch.table(_versions(children).filter(~is_consistent))
        intact_df = roots.filter(is_consistent).selectExpr(
            "archive",
            "0L AS offset",
            "versions[0].length AS length",
            "'intact' AS verdict",
        )
        mismatches = _find_replica_mismatches(mismatched_nodes, list(tree_paths))
        return materialize_shared(
            mismatches.unionByName(intact_df, allowMissingColumns=True), "audit"
        )


def _build_merkle_tree(content: bytes) -> Iterator[_MerkleNode]:
    """Yield all nodes of a file's Merkle tree.

    Each hash includes the level for domain separation between leaves and internal nodes.
    """

    def make_node(
        level: int, node_id: int, parts: list, length: int, record_id: str | None = None
    ) -> _MerkleNode:
        hasher = sha256(bytes([level]))
        for part in parts:
            hasher.update(part)
        return _MerkleNode(
            level,
            node_id,
            node_id >> _PARENT_SHIFTS[level],
            hasher.digest(),
            length,
            record_id,
        )

    def make_parent(
        level: int, node_id: int, children: list[_MerkleNode]
    ) -> _MerkleNode:
        parts = [child.node.to_bytes(8, "big") + child.digest for child in children]
        return make_node(level, node_id, parts, sum(child.length for child in children))

    view = memoryview(content)
    nodes = [
        make_node(0, offset, [view[offset : offset + size]], size, record_id)
        for offset, size, record_id in iter_record_spans(content)
    ]
    for level in range(1, ROOT_LEVEL):
        yield from nodes
        nodes_by_parent = groupby(nodes, lambda child: child.parent)
        nodes = [
            make_parent(level, node_id, list(children))
            for node_id, children in nodes_by_parent
        ]
    yield from nodes
    yield make_parent(ROOT_LEVEL, 0, nodes)


def _versions(nodes: DataFrame) -> DataFrame:
    """Collect each node's versions from the replicas that contain it."""
    version = struct("replica", F.hex("digest").alias("digest"), "length", "record_id")
    return nodes.groupBy("archive", "node").agg(collect_set(version).alias("versions"))


def _find_replica_mismatches(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Return a row for each replica whose version of a record differs from the majority."""

    def has_majority(version: Column) -> Column:
        matching_versions = F.filter(
            "versions", lambda other: other.digest == version.digest
        )
        return 2 * F.size(matching_versions) > len(replicas)

    replica_versions = F.filter(
        "versions", lambda version: version.replica == col("replica")
    )
    absent_from_majority = 2 * F.size(array_distinct("versions.replica")) < len(
        replicas
    )
    verdict = (
        when(absent_from_majority, when(col("own").isNotNull(), "unexpected"))
        .when(col("expected").isNull(), "disputed")
        .when(col("own").isNull(), "missing")
        .when(col("own.digest") != col("expected.digest"), "altered")
    )
    record = coalesce("expected", "own")
    return (
        records.withColumn("expected", get(F.filter("versions", has_majority), 0))
        .withColumn("replica", explode(lit(replicas)))
        .withColumn("own", explode_outer(replica_versions))
        .select(
            *("archive", "replica", col("node").alias("offset")),
            *(record[name].alias(name) for name in ("length", "record_id")),
            verdict.alias("verdict"),
        )
        .filter("verdict IS NOT NULL")
    )
