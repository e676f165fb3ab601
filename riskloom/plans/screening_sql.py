"""DuckDB reference queries for feature screening. AUC uses the Mann-Whitney rank-sum formula."""

from __future__ import annotations

from riskloom.plans.features_sql import FAMILIES, MEASURES, WIDE_TABLE, add_columns
from riskloom.plans.inputs_sql import IS_ELIGIBLE, clean, unpivot_sql, to_double
from riskloom.plans.profiles_sql import medians


def auc_by_rank_sum(
    relation: str, score_expr: str, group_col: str, group_alias: str
) -> str:
    """Build SQL for class counts and rank-sum AUC per group, using average ranks for ties."""
    return f"""
SELECT grp AS {group_alias}, count(score) FILTER (target = 1) AS positives,
       count(score) FILTER (target = 0) AS negatives,
       (sum(mean_rank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY grp ORDER BY score NULLS LAST)
                + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS mean_rank
      FROM (SELECT {group_col} AS grp, {score_expr} AS score, target FROM {relation}))
GROUP BY grp"""


_COMBINED_SCORES = {
    "product": to_double("ext_source_1 * ext_source_2 * ext_source_3"),
    "weighted": to_double("3 * ext_source_2 + 4 * ext_source_3"),
}
_SCORES = unpivot_sql(
    add_columns(clean("application_train"), _COMBINED_SCORES),
    ["ext_source_1", "ext_source_2", "ext_source_3", *_COMBINED_SCORES],
    "DOUBLE",
    "target",
)
_FEATURES = unpivot_sql(WIDE_TABLE, MEASURES, "DOUBLE", "target")

AUC_OVERALL = auc_by_rank_sum(_SCORES, "-value", "column_name", "score_name")

BASELINE_SCORE_FILE = f"""
SELECT sk_id_curr, 1 - {_COMBINED_SCORES["weighted"]} / 7 AS target
FROM application_test WHERE {IS_ELIGIBLE}"""

AUC_BY_SEGMENT = auc_by_rank_sum(
    f"""{clean("application_train")}
        WHERE organization_type IS NOT NULL AND ext_source_3 IS NOT NULL""",
    "-ext_source_3",
    "organization_type",
    "organization_type",
)

FEATURE_AUC_SCREEN = auc_by_rank_sum(
    f"{_FEATURES} WHERE target IS NOT NULL", "round(value, 8)", "column_name", "feature"
)

FEATURE_TABLE_PROFILE = f"""
SELECT column_name AS feature, count(*) AS total_rows, count(*) - count(value) AS missing_count,
       100 * missing_count / total_rows AS missing_percent,
       count(*) FILTER (isinf(value)) AS infinite_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM {_FEATURES} GROUP BY column_name"""

HISTORY_FEATURES_BY_TARGET = medians(
    f"""(SELECT column_name AS feature, target, if(isfinite(value), value, NULL) AS value
         FROM {_FEATURES} WHERE target IS NOT NULL AND column_name NOT IN {FAMILIES["app"]})""",
    "feature, target",
)
