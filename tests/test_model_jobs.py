"""Test model job outputs and that fitted models are independent of cluster configuration."""

from __future__ import annotations

import pytest
from riskloom.models.training_set import _max_concurrent_fits, _task_count
from tests.support import rows_of


def format_schema(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


@pytest.mark.parametrize(
    ("megabytes", "tasks", "fits"),
    [(7, 1, 36), (70, 2, 18), (7_000, 6, 2), (42_000, 33, 1)],
)
def test_limits_task_count_and_concurrent_fits_by_data_size(megabytes, tasks, fits):
    assert _task_count(megabytes << 20) == tasks
    assert _max_concurrent_fits(megabytes << 20, tasks, cores=12) == fits
