"""Versioned output tables: every write adds a folder, and existing folders are never deleted.

Each write goes to the next version folder (``v00001``, ``v00002``, ...) under the table's path and
is committed once its ``_manifest.json`` exists. The latest manifest lists the table's folders, so
a failed job leaves the previous version readable and can safely be rerun. Concurrent writers are
not supported. Cleanup of unreferenced folders is left to the owner's retention policy;
``StoredTable.unused_folders`` lists them.

A keyed table is partitioned by a hash bucket of the key and sorted by the key, so key lookups read
only the matching buckets. The bucket count is the number of shuffle partitions in the session that
last wrote the full table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank
from pyspark.sql.types import StructField, StructType

from riskloom.operators.columns import project, string_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.rows import union_tagged
from riskloom.runtime import new_temp_path, get_shuffle_partitions
from riskloom.sources.csv_files import CSV_OPTIONS, write_csv
from riskloom.sources.files import (
    exists,
    join_path,
    list_names,
    read_text,
    total_bytes,
    write_text,
)

# An append or upsert writes only its own rows. Exceeding this many folders triggers compaction,
# which limits the number of folders that readers have to open.
MAX_CHANGE_FOLDERS = 16

_BUCKET = "_bucket"
_DICTIONARY = "parquet.enable.dictionary"
_MANIFEST = "_manifest.json"
_VERSION = re.compile(r"v[0-9]{5,}")


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version. Base ``folders`` and keyed ``changes`` are oldest first."""

    schema: dict
    folders: list[str]
    changes: list[str]
    keys: list[str]
    notes: dict
    file_format: str = "parquet"
    bucket_key: str | None = None
    buckets: int = 1
    part_column: str | None = None

    def bucket(self) -> Column:
        """Return the bucket ID expression, which matches Spark's hash partitioning on the key."""
        return pmod(F.hash(self.bucket_key), lit(self.buckets))


class Snapshot:
    """An immutable view of a stored table at one version, unaffected by later writes."""

    def __init__(self, spark: SparkSession, path: str, manifest: _Manifest) -> None:
        self._spark = spark
        self._path = path
        self._manifest = manifest

    def read(self) -> DataFrame:
        """Return all rows in the snapshot."""
        return self._rows(lit(True))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the single-column ``keys``, pruning buckets where possible."""
        (key,), bucket_filter = keys.columns, lit(True)
        if key == self._manifest.bucket_key:
            keys = keys.select(col(key).cast(self._schema()[key].dataType))
            bucket_rows = keys.select(self._manifest.bucket()).distinct().collect()
            bucket_filter = col(_BUCKET).isin([bucket for (bucket,) in bucket_rows])
        return LookupTable(keys, [key]).restrict(self._rows(bucket_filter))

    def newest_changes(self, bucket_filter: Column) -> DataFrame:
        """Return the change records from the latest upsert of each key in the selected buckets."""
        schema = self._schema().add("_deleted", "boolean")
        upserts = [
            self._load([folder], schema, bucket_filter)
            for folder in self._manifest.changes
        ]
        if len(upserts) == 1:
            return upserts[0]
        recency_rank = rank().over(
            Window.partitionBy(*self._manifest.keys).orderBy(desc("_upsert"))
        )
        changes = union_tagged(dict(enumerate(upserts)), "_upsert").withColumn(
            "_age", recency_rank
        )
        return project(changes.filter("_age = 1"), schema.names)

    def _rows(self, bucket_filter: Column) -> DataFrame:
        base_rows = self._load(self._manifest.folders, self._schema(), bucket_filter)
        if not self._manifest.changes:
            return base_rows
        changes = self.newest_changes(bucket_filter)
        join_condition = [
            base_rows[key].eqNullSafe(changes[key]) for key in self._manifest.keys
        ]
        unchanged_rows = base_rows.join(changes, join_condition, "left_anti")
        return unchanged_rows.union(
            project(changes.filter("NOT _deleted"), base_rows.columns)
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifest.schema)

    def _load(
        self, folders: Sequence[str], schema: StructType, bucket_filter: Column
    ) -> DataFrame:
        if self._manifest.bucket_key:
            schema = StructType([*schema]).add(_BUCKET, "integer")
        reader = self._spark.read.schema(schema).format(self._manifest.file_format)
        if self._manifest.file_format == "csv":
            reader = reader.options(**CSV_OPTIONS)
        rows = reader.load([join_path(self._path, folder) for folder in folders])
        return (
            rows.filter(bucket_filter).drop(_BUCKET)
            if self._manifest.bucket_key
            else rows
        )


class StoredTable:
    """A path-based table with atomic ``replace``, ``append`` and ``upsert``.

    Each write accepts ``notes``: small JSON metadata committed atomically with the rows.
    Jobs record their progress there, which makes reprocessing a delivery or batch idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest() is not None

    def notes(self) -> dict:
        """Return the notes from the latest commit, or an empty dict if there is none."""
        manifest = self._manifest()
        return manifest.notes if manifest else {}

    def folders(self) -> list[str]:
        """Return the paths of the folders referenced by the current version."""
        manifest = self._manifest()
        return self._paths(manifest.folders + manifest.changes) if manifest else []

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted folders, which no new reader needs."""
        return sorted(set(self._paths(self._versions())) - set(self.folders()))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return Snapshot(self.spark, self.path, manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.snapshot().read()

    def replace(
        self, rows: DataFrame, notes: Mapping | None = None, key: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``, bucketed by ``key`` if given, and read it back."""
        manifest = _Manifest(_nullable_schema(rows), [], [], [], dict(notes or {}))
        if key:
            manifest = replace(
                manifest, bucket_key=key, buckets=get_shuffle_partitions(self.spark)
            )
        version = self._write(rows, manifest)
        self._publish(version, replace(manifest, folders=[version]))
        return self.read()

    def replace_in_parts(
        self, rows: DataFrame, column: str, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table, partitioned by ``column`` so each partition can be read separately.

        The table is write-once, so it uses stronger compression and rejects appends and upserts.
        """
        manifest = _Manifest(
            _nullable_schema(rows), [], [], [], dict(notes or {}), part_column=column
        )
        version = self._write(rows, manifest)
        self._publish(version, replace(manifest, folders=[version]))

    def replace_as_csv(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table as CSV files with headers, for export to external systems."""
        version = self._next_version()
        write_csv(rows, join_path(self.path, version))
        self._publish(
            version, _Manifest(_nullable_schema(rows), [version], [], [], {}, "csv")
        )
        return self.read()

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Append rows to an unkeyed table."""
        manifest = self._manifest()
        if manifest and (manifest.changes or manifest.bucket_key):
            raise ValueError(f"{self.path} is kept by key; upsert into it instead")
        self._check_columns(manifest, rows)
        version = self._write(rows, manifest)
        folders = [*manifest.folders, version] if manifest else [version]
        manifest = _Manifest(_nullable_schema(rows), folders, [], [], dict(notes or {}))
        self._publish(version, manifest)
        if len(folders) > MAX_CHANGE_FOLDERS:
            self._merge_appends(manifest)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        deleted_keys: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows with matching keys, and delete ``deleted_keys``."""
        manifest = self._manifest()
        if manifest is None:
            self.replace(rows, notes, keys[0])
            return
        if manifest.changes and manifest.keys != list(keys):
            raise ValueError(
                f"{self.path} is kept by {manifest.keys}, not by {list(keys)}"
            )
        if manifest.bucket_key not in (None, *keys):
            raise ValueError(
                f"{self.path} is kept by {manifest.bucket_key}, not by {list(keys)}"
            )
        self._check_columns(manifest, rows)
        changes = rows.withColumn("_deleted", lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = self._write(changes, manifest)
        folders = [*manifest.changes, version]
        manifest = replace(
            manifest, changes=folders, keys=list(keys), notes=dict(notes or {})
        )
        self._publish(version, manifest)
        if len(folders) > MAX_CHANGE_FOLDERS:
            self._merge_changes(manifest)

    def _merge_appends(self, manifest: _Manifest) -> None:
        """Compact recent folders, skipping leading ones larger than all later folders combined."""
        sizes = self._sizes(manifest.folders)
        num_retained = 0
        while num_retained < len(sizes) - 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        compaction_manifest = replace(manifest, folders=manifest.folders[num_retained:])
        version = self._write(
            Snapshot(self.spark, self.path, compaction_manifest).read(), manifest
        )
        self._publish(
            version,
            replace(manifest, folders=[*manifest.folders[:num_retained], version]),
        )

    def _merge_changes(self, manifest: _Manifest) -> None:
        """Compact the change folders, or rewrite the table once they reach half the base size."""
        if 2 * sum(self._sizes(manifest.changes)) >= sum(self._sizes(manifest.folders)):
            self.replace(self.read(), manifest.notes, manifest.bucket_key)
        else:
            version = self._write(self.snapshot().newest_changes(lit(True)), manifest)
            self._publish(version, replace(manifest, changes=[version]))

    def _check_columns(self, manifest: _Manifest | None, rows: DataFrame) -> None:
        if manifest and manifest.part_column:
            raise ValueError(f"{self.path} is kept in parts and can only be replaced")
        if manifest and (manifest.schema, manifest.file_format) != (
            _nullable_schema(rows),
            "parquet",
        ):
            raise ValueError(
                f"the rows do not have the columns and format stored at {self.path}"
            )

    def _paths(self, versions: Sequence[str]) -> list[str]:
        return [join_path(self.path, version) for version in versions]

    def _sizes(self, versions: Sequence[str]) -> list[int]:
        return [total_bytes(self.spark, path) for path in self._paths(versions)]

    def _versions(self) -> list[str]:
        names = filter(_VERSION.fullmatch, list_names(self.spark, self.path))
        return sorted(names, key=lambda name: int(name[1:]))

    def _next_version(self) -> str:
        versions = self._versions()
        return f"v{int(versions[-1][1:]) + 1 if versions else 1:05d}"

    def _write(self, rows: DataFrame, manifest: _Manifest | None) -> str:
        version = self._next_version()
        # Dictionary encoding shrinks strings, but only slows writes of hundreds of numeric columns.
        options = {_DICTIONARY: "false"} | {
            f"{_DICTIONARY}#{name}": "true" for name in string_columns(rows)
        }
        writer = rows.write
        if manifest and (key := manifest.bucket_key):
            rows = rows.repartition(manifest.buckets, key).withColumn(
                _BUCKET, manifest.bucket()
            )
            writer = rows.sortWithinPartitions(_BUCKET, key).write.partitionBy(_BUCKET)
        if manifest and manifest.part_column:
            writer = writer.partitionBy(manifest.part_column).option(
                "compression", "zstd"
            )
        writer.options(**options).parquet(join_path(self.path, version))
        return version

    def _publish(self, version: str, manifest: _Manifest) -> None:
        write_text(
            self.spark,
            join_path(self.path, version, _MANIFEST),
            json.dumps(asdict(manifest)),
        )

    def _manifest(self) -> _Manifest | None:
        for version in reversed(self._versions()):
            path = join_path(self.path, version, _MANIFEST)
            if exists(self.spark, path):
                return _Manifest(**json.loads(read_text(self.spark, path)))
        return None


class OutputFolder:
    """A job's named tables; without a path, a fresh folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else new_temp_path(spark, "output")

    def __getitem__(self, name: str) -> StoredTable:
        return StoredTable(self.spark, join_path(self.path, name))


def _nullable_schema(rows: DataFrame) -> dict:
    """Return the schema as JSON with all columns nullable, as Spark reads it back from files."""
    fields = [StructField(field.name, field.dataType) for field in rows.schema]
    return StructType(fields).toNullable().jsonValue()
