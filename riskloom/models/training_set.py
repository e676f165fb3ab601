"""Persisted training data, built once and shared across all folds and candidate models."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from riskloom.features.table import FEATURES, FeatureTable
from riskloom.models.boosting import with_vector
from riskloom.operators.columns import with_columns
from riskloom.operators.folds import FOLD, assign_folds
from riskloom.operators.joins import star_join
from riskloom.operators.rows import split_by_label, union_all
from riskloom.runtime import Item, Result, cached, map_concurrently, get_shared_dir
from riskloom.sources.schemas import APPLICANT_KEY, LABEL
from riskloom.sources.store import StoredTable

log = logging.getLogger(__name__)

# Each task shuffles full histograms for every node, costing megabytes per tree regardless of its
# row count. Prefer a few tasks, and add more only when they reach the size limit.
_MIN_TASK_BYTES = 32 << 20
_MAX_TASK_BYTES = 1280 << 20
_PREFERRED_TASKS = 6

# A fit's tasks are active about a third of the time, so oversubscribe the cores to keep them busy.
_TASKS_PER_CORE = 3

# Each task's rows are range-partitioned by id into parts small enough to sort in memory.
_PART = "part"
_MAX_PART_BYTES = 256 << 20
_UNLABELLED_PART = -1


@dataclass(frozen=True)
class FoldSettings:
    """Settings for assigning labelled rows to cross-validation folds."""

    count: int = 10
    seed: int = 1001
    stratified: bool = False

    @property
    def numbers(self) -> range:
        """The 1-based fold numbers."""
        return range(1, self.count + 1)

    def assign(self, labelled_df: DataFrame) -> DataFrame:
        """Return the id, label and assigned ``fold`` of each labelled application."""
        labels_df = labelled_df.select(APPLICANT_KEY, LABEL)
        stratify_by = LABEL if self.stratified else None
        return assign_folds(
            labels_df, APPLICANT_KEY, self.count, self.seed, stratify_by
        )


class TrainingSet:
    """A persisted feature matrix with a fold assignment for every labelled row."""

    def __init__(self, stored_table: StoredTable) -> None:
        self.spark = stored_table.spark
        self._parts = stored_table.read()
        self.matrix = self._parts.drop(_PART)
        self.notes = stored_table.notes()
        self.feature_names: list[str] = self.notes["features"]
        self.folds = FoldSettings(**self.notes["folds"])

    @classmethod
    def create(
        cls,
        stored_table: StoredTable,
        feature_table: FeatureTable,
        folds: FoldSettings,
        **metadata: object,
    ) -> TrainingSet:
        """Compute and write the feature matrix and fold assignments, with any extra ``metadata``."""
        applications_df = feature_table.applications.frame
        feature_names = feature_table.feature_names
        counts = applications_df.selectExpr(
            f"count({LABEL}) AS labelled_rows",
            f"count_if({LABEL} IS NULL) AS unlabelled_rows",
        ).first()
        log.info(
            "%d labelled and %d unlabelled rows, %d features",
            *counts,
            len(feature_names),
        )
        if counts.labelled_rows < 2:
            raise ValueError("cross-validation needs at least 2 labelled applications")

        labelled_df, _unlabelled_df = split_by_label(applications_df, LABEL)
        matrix_df = star_join(
            feature_table.matrix(),
            [folds.assign(labelled_df).drop(LABEL)],
            APPLICANT_KEY,
        )
        # An unlabelled application may share an id with a labelled one but must not inherit its fold.
        matrix_df = with_columns(
            matrix_df, {FOLD: f"if({LABEL} IS NULL, NULL, {FOLD})"}
        )

        labelled_bytes, unlabelled_bytes = (
            8 * len(feature_names) * num_rows for num_rows in counts
        )
        num_tasks = _task_count(labelled_bytes)
        bounds = _compute_id_bounds(
            labelled_df, ranges=math.ceil(labelled_bytes / num_tasks / _MAX_PART_BYTES)
        )
        metadata |= counts.asDict() | {
            "id": uuid.uuid4().hex,
            "features": feature_names,
            "folds": asdict(folds),
            "tasks": num_tasks,
            "parts_per_task": len(bounds) + 1,
        }
        stored_table.replace_in_parts(
            _partition_matrix(matrix_df, num_tasks, bounds, unlabelled_bytes),
            _PART,
            metadata,
        )
        return cls(stored_table)

    def unlabelled_vectors(self) -> DataFrame:
        """Read the unlabelled feature vectors for scoring, with one task per input split."""
        return with_vector(self._rows(_UNLABELLED_PART), FEATURES)

    @contextmanager
    def vectors(self) -> Iterator[DataFrame]:
        """Yield the labelled rows with a ``vector`` column, cached for the duration of training.

        MLlib samples each partition to choose split points, so rows are partitioned and sorted by
        id, and the partition count depends only on data size. This makes models reproducible on any
        cluster and lets a lost partition be recomputed exactly from its stored parts.
        """
        # MLlib truncates the lineage of a long fit only if a checkpoint directory is set.
        get_shared_dir(self.spark)
        num_tasks = self.notes["tasks"]
        parts_per_task = self.notes["parts_per_task"]
        partitioned_df = union_all(
            map(
                self._task_vectors,
                batched(range(num_tasks * parts_per_task), parts_per_task),
            )
        )
        # Leave memory for each fit's binned copy, which is read at every tree level, whereas these
        # vectors are read only a few times.
        with cached(partitioned_df, compact=True) as vectors_df:
            vectors_df.count()
            yield vectors_df

    def map_fits(
        self, fit_fn: Callable[[DataFrame, Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Call ``fit_fn`` with the cached vectors for each item, such as a fold or candidate model.

        Each fit is a long sequence of stages and holds its own binned copy of the data. Fits run
        concurrently to use otherwise idle cores, provided their combined data size does not exceed
        ``_MAX_TASK_BYTES`` per core.
        """
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = 8 * len(self.feature_names) * self.notes["labelled_rows"]
        max_concurrency = _max_concurrent_fits(size_bytes, self.notes["tasks"], cores)
        with self.vectors() as vectors_df:
            return map_concurrently(
                self.spark,
                lambda item: fit_fn(vectors_df, item),
                items,
                max_concurrency,
            )

    def _task_vectors(self, parts: Sequence[int]) -> DataFrame:
        """Concatenate the given parts into a single partition sorted by id."""
        sorted_dfs = (
            self._rows(part).coalesce(1).sortWithinPartitions(APPLICANT_KEY)
            for part in parts
        )
        vectors_df = with_vector(union_all(sorted_dfs).coalesce(1), FEATURES)
        # A union merges inputs known to have a single partition. coalesce(2) only guarantees at
        # most two, which keeps them separate.
        return vectors_df.coalesce(2)

    def _rows(self, part: int) -> DataFrame:
        return self._parts.filter(col(_PART) == part).select(
            APPLICANT_KEY, LABEL, FOLD, FEATURES
        )


def _compute_id_bounds(labelled_df: DataFrame, ranges: int) -> list[float]:
    """Return id boundaries for roughly equal-sized ranges. Their values do not affect the models."""
    probabilities = [i / ranges for i in range(1, ranges)]
    return (
        labelled_df.approxQuantile(APPLICANT_KEY, probabilities, 0.01)
        if probabilities
        else []
    )


def _partition_matrix(
    matrix_df: DataFrame, num_tasks: int, bounds: Sequence[float], unlabelled_bytes: int
) -> DataFrame:
    """Add ``part`` and repartition: one partition per labelled part, plus more for unlabelled rows."""
    cores = matrix_df.sparkSession.sparkContext.defaultParallelism
    ranges = len(bounds) + 1
    unlabelled_partitions = max(cores, math.ceil(unlabelled_bytes / _MAX_PART_BYTES))
    range_index = sum(
        when(col(APPLICANT_KEY) > bound, 1).otherwise(0) for bound in bounds
    )
    part = when(
        col(LABEL).isNotNull(),
        pmod(F.hash(APPLICANT_KEY), num_tasks) * ranges + range_index,
    )
    partition_id = part.otherwise(
        num_tasks * ranges + pmod(F.hash(APPLICANT_KEY), unlabelled_partitions)
    )
    partitioned_df = matrix_df.repartitionById(
        num_tasks * ranges + unlabelled_partitions, partition_id
    )
    return partitioned_df.withColumn(_PART, part.otherwise(_UNLABELLED_PART))


def _task_count(size_bytes: int) -> int:
    return max(
        1,
        math.ceil(size_bytes / _MAX_TASK_BYTES),
        min(_PREFERRED_TASKS, size_bytes // _MIN_TASK_BYTES),
    )


def _max_concurrent_fits(size_bytes: int, num_tasks: int, cores: int) -> int:
    return max(
        1,
        min(
            math.ceil(_TASKS_PER_CORE * cores / num_tasks),
            cores * _MAX_TASK_BYTES // size_bytes,
        ),
    )
