"""DuckDB reference queries for the application profile sections."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    CATEGORICAL,
    NUMERIC,
    clean,
    unpivot_sql,
    to_double,
    union_all_sql,
)
from riskloom.sources.schemas import APPLICATION_TRAIN

_TRAIN = clean("application_train")
_CATEGORIES = unpivot_sql(_TRAIN, CATEGORICAL, "VARCHAR", "target", "category")
_NUMBERS = unpivot_sql(_TRAIN, NUMERIC, "DOUBLE", "target")
_ROLES = dict.fromkeys(CATEGORICAL, "categorical") | dict.fromkeys(NUMERIC, "numeric")


def _histograms(keys: str, bins: str) -> str:
    return f"""
WITH finite AS (SELECT * FROM {_NUMBERS} WHERE isfinite(value)),
ranges AS (
    SELECT {keys}, count(*) AS n,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM finite GROUP BY ALL
), layouts AS (SELECT *, ({bins})::INT AS k, (hi - lo) / k AS w FROM ranges),
counts AS (
    SELECT {keys}, least(k, floor(k * (value - lo) / (hi - lo)) + 1)::INT AS bin, count(*) AS found
    FROM finite JOIN layouts USING ({keys}) GROUP BY ALL
)
SELECT {keys}, bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end,
       coalesce(found, 0) AS value_count, value_count / (n * w) AS density
FROM (SELECT *, unnest(generate_series(1, k))::INT AS bin FROM layouts)
LEFT JOIN counts USING ({keys}, bin)"""


def density_curves(rows: str, columns: Iterable[str], group_by: str = "") -> str:
    """Build SQL for exact Gaussian KDEs, evaluating each value's kernel at every grid point."""
    keys = f"column_name, {group_by}" if group_by else "column_name"
    return f"""
WITH finite AS (SELECT * FROM {unpivot_sql(rows, columns, "DOUBLE", group_by)} WHERE isfinite(value)),
curves AS (
    SELECT {keys}, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
           min(value) AS lo, max(value) AS hi
    FROM finite GROUP BY ALL HAVING count(DISTINCT value) > 1
), points AS (
    SELECT *, lo - 3 * h + (point - 1) * ((hi - lo + 6 * h) / 199) AS x
    FROM (SELECT *, unnest(generate_series(1, 200))::INT AS point FROM curves)
), sums AS (
    SELECT {keys}, point, x,
           sum(exp(-pow((x - value) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS total
    FROM points JOIN finite USING ({keys}) GROUP BY ALL
)
SELECT {keys}, point, x, if(total < 1e-30, 0, total) AS density FROM sums"""


def medians(relation: str, keys: str) -> str:
    """Build SQL for the non-null count and exact median of each group."""
    median_expr = to_double(
        "sorted[(value_count + 1) // 2] / 2 + sorted[value_count // 2 + 1] / 2"
    )
    return f"""
SELECT * EXCLUDE (sorted), {median_expr} AS median_value
FROM (SELECT {keys}, count(value) AS value_count, list(value ORDER BY value NULLS LAST) AS sorted
      FROM {relation} GROUP BY ALL)"""


APPLICATION_PROFILE_REPORT = union_all_sql(
    f"""SELECT '{name}' AS column_name, '{_ROLES.get(name, "none")}' AS role,
               count(*) AS total_rows,
               {len(APPLICATION_TRAIN)} AS total_columns, count(DISTINCT {name}) AS distinct_count,
               count(*) - count({name}) AS missing_count,
               100 * missing_count / total_rows AS missing_percent
        FROM {_TRAIN}""" for name in APPLICATION_TRAIN.names
)

APPLICATION_COLUMN_ROLES = f"""
SELECT column_name, role, distinct_count FROM ({APPLICATION_PROFILE_REPORT})"""

CATEGORY_FREQUENCIES = f"""
SELECT column_name, category, count(*) AS frequency,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC)::INT AS frequency_rank
FROM {_CATEGORIES} WHERE category IS NOT NULL GROUP BY column_name, category"""

TARGET_RATE_BY_CATEGORY = f"""
SELECT column_name, category, count(*) AS frequency, total_rows,
       if(category IS NULL, NULL, 100 * count(*) / total_rows) AS ratio,
       if(category IS NULL, NULL, avg(target)) AS target_mean
FROM {_CATEGORIES}, (SELECT count(*) AS total_rows FROM application_train)
GROUP BY column_name, category, total_rows"""

CATEGORY_BY_TARGET = f"""
SELECT column_name, category, target, count(*) AS frequency
FROM {_CATEGORIES} WHERE category IS NOT NULL GROUP BY ALL"""

TRAIN_TEST_CATEGORY_SHIFT = f"""
SELECT * EXCLUDE (train_rows, test_rows), train_count / nullif(train_rows, 0) AS train_share,
       test_count / nullif(test_rows, 0) AS test_share, test_share - train_share AS share_change
FROM (SELECT column_name, category, count(*) FILTER (source = 'train') AS train_count,
             count(*) FILTER (source = 'test') AS test_count
      FROM {unpivot_sql(APPLICATIONS, CATEGORICAL, "VARCHAR", "source", "category")} GROUP BY ALL),
     (SELECT count(*) AS train_rows FROM application_train),
     (SELECT count(*) AS test_rows FROM application_test)"""

NUMERIC_HISTOGRAMS = _histograms("column_name", "50")

HISTOGRAMS_BY_TARGET = _histograms(
    "column_name, target",
    "least(50, if(iqr = 0, floor(sqrt(n)), ceil((hi - lo) / (2 * iqr * pow(n, -1 / 3)) - 1e-9)))",
)

KERNEL_DENSITY = density_curves(_TRAIN, NUMERIC)

DENSITY_BY_TARGET = density_curves(_TRAIN, NUMERIC, "target")

NUMERIC_BY_TARGET = medians(_NUMBERS, "column_name, target")
