"""DuckDB reference queries for results that depend on the category levels in the data."""

from __future__ import annotations

from riskloom.plans.features_sql import FAMILIES, MEASURES, WIDE_TABLE, recoded_credits
from riskloom.plans.inputs_sql import (
    APPLICATION_TEXTS,
    CODED,
    ELIGIBLE_APPLICATIONS,
    comma_join,
    unpivot_sql,
    union_all_sql,
)
from riskloom.sources.schemas import (
    CATEGORICAL_HISTORY_TABLES,
    SCHEMAS,
    declared_columns,
)

_ENCODED = [name for name in APPLICATION_TEXTS if name not in CODED]
_APPLICATION_VALUES = unpivot_sql(
    ELIGIBLE_APPLICATIONS, _ENCODED, "VARCHAR", "source, sk_id_curr", "category"
)


def _unpivot_history(table: str, id_columns: str = "") -> str:
    relation = recoded_credits(table) if table == "bureau" else table
    return unpivot_sql(
        relation,
        declared_columns(SCHEMAS[table], "string"),
        "VARCHAR",
        id_columns,
        "category",
    )


def _levels(table: str) -> str:
    """Build SQL that counts a history table's rows per level, with a NULL level for each column."""
    return f"""(SELECT column_name, category, sum(weight)::BIGINT AS row_count
        FROM (SELECT column_name, category, 1 AS weight FROM {_unpivot_history(table)}
              UNION ALL SELECT unnest({declared_columns(SCHEMAS[table], "string")}), NULL, 0)
        GROUP BY ALL)"""


def _indicators(table: str, key: str) -> str:
    """Build SQL that joins each history row to every level, with ``hit`` set to 1 on a match."""
    return f"""(SELECT {key}, column_name, l.category,
                       (v.category IS NOT DISTINCT FROM l.category)::INT AS hit
        FROM {_unpivot_history(table, key)} v JOIN {_levels(table)} l USING (column_name)
        WHERE {key} IS NOT NULL)"""


def _one_hot(
    column_order: list[str], vocabulary_filter: str = "true", row_filter: str = "true"
) -> str:
    return f"""(SELECT source, sk_id_curr,
               list((v.category IS NOT DISTINCT FROM l.category)::INT
                    ORDER BY list_position({column_order}, column_name), l.category) AS indicators
        FROM {_APPLICATION_VALUES} v
        JOIN (SELECT DISTINCT column_name, category FROM {_APPLICATION_VALUES}
              WHERE category IS NOT NULL AND {vocabulary_filter}) l USING (column_name)
        WHERE {row_filter} GROUP BY ALL)"""


_ALL_LEVELS = union_all_sql(
    [
        f"""SELECT 'application' AS table_name, column_name, category, count(*) AS row_count
            FROM {_APPLICATION_VALUES} WHERE category IS NOT NULL GROUP BY ALL""",
        *(
            f"SELECT '{table}', * FROM {_levels(table)}"
            for table in CATEGORICAL_HISTORY_TABLES
        ),
    ]
)

CATEGORY_VOCABULARY = f"""
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY category NULLS LAST)::INT
           AS ordinal,
       category, row_count
FROM ({_ALL_LEVELS})"""

_ROW_NUMBER = "row_number() OVER (ORDER BY source DESC, sk_id_curr) AS place"

FIRST_APPEARANCE_CODES = f"""
SELECT column_name,
       if(category IS NULL, -1, row_number() OVER (
           PARTITION BY column_name ORDER BY category IS NULL, min(place)) - 1)::INT AS code,
       category, count(*) AS row_count
FROM {unpivot_sql(ELIGIBLE_APPLICATIONS, APPLICATION_TEXTS, "VARCHAR", _ROW_NUMBER, "category")}
GROUP BY column_name, category"""

APPLICATION_ONE_HOT = f"SELECT * FROM {_one_hot(_ENCODED)}"

ONE_HOT_SAVED_VOCABULARY = f"""
SELECT sk_id_curr, indicators,
       (list_count([{comma_join(_ENCODED)}]) - list_sum(indicators))::INT AS unseen_count
FROM {_one_hot(_ENCODED, "source = 'train'", "source = 'test'")}
JOIN application_test USING (sk_id_curr)"""

HISTORY_CATEGORY_SHARES = union_all_sql(
    f"""SELECT '{table}' AS table_name, sk_id_curr, column_name, category, avg(hit) AS share
        FROM {_indicators(table, "sk_id_curr")} GROUP BY ALL"""
    for table in ("bureau", "previous_application", "pos_cash_balance")
)

BUREAU_STATUS_SHARES = f"""
SELECT sk_id_curr, l.category AS status, avg(s.share) AS share
FROM bureau b CROSS JOIN {_levels("bureau_balance")} l
LEFT JOIN (SELECT sk_id_bureau, category, avg(hit) AS share
           FROM {_indicators("bureau_balance", "sk_id_bureau")} GROUP BY ALL) s
       ON s.sk_id_bureau = b.sk_id_bureau AND s.category IS NOT DISTINCT FROM l.category
WHERE sk_id_curr IS NOT NULL GROUP BY ALL"""

CREDIT_CARD_STATUS_AGGREGATES = f"""
SELECT sk_id_curr, category AS status, min(hit) AS indicator_min, max(hit) AS indicator_max,
       avg(hit) AS indicator_mean, sum(hit)::BIGINT AS indicator_sum, var_samp(hit) AS indicator_var
FROM {_indicators("credit_card_balance", "sk_id_curr")} GROUP BY ALL"""

FEATURE_MATRIX = f"""
WITH found AS (
    SELECT table_name, sk_id_curr, column_name, category, [share] AS entries
    FROM ({HISTORY_CATEGORY_SHARES})
    UNION ALL SELECT 'bureau_balance', sk_id_curr, 'status', status, [share]
    FROM ({BUREAU_STATUS_SHARES})
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, 'status', status,
        [indicator_min, indicator_max, indicator_mean, indicator_sum, indicator_var]
    FROM ({CREDIT_CARD_STATUS_AGGREGATES})
), history_levels AS (
    SELECT source, a.sk_id_curr, flatten(list(
        coalesce(entries, list_resize([]::DOUBLE[], if(l.table_name = 'credit_card_balance', 5, 1)))
        ORDER BY l.table_name, l.column_name, ordinal)) AS entries
    FROM {ELIGIBLE_APPLICATIONS} a CROSS JOIN ({CATEGORY_VOCABULARY}) l
    LEFT JOIN found f ON f.sk_id_curr = a.sk_id_curr AND f.table_name = l.table_name
        AND f.column_name = l.column_name AND f.category IS NOT DISTINCT FROM l.category
    WHERE l.table_name <> 'application' GROUP BY ALL
)
SELECT source, sk_id_curr, target,
       list_concat([{comma_join(MEASURES)}]::DOUBLE[], indicators::DOUBLE[], entries) AS features
FROM {WIDE_TABLE}
JOIN {_one_hot(sorted(_ENCODED))} USING (source, sk_id_curr)
JOIN history_levels USING (source, sk_id_curr)"""


def _block_shape_sql(
    block: str, row_count_sql: str, families: str, table_pattern: str
) -> str:
    """Build SQL for a block's row count and feature count (family measures plus level features)."""
    measure_count = sum(len(FAMILIES[name]) for name in families.split())
    return f"""SELECT '{block}' AS block, ({row_count_sql}) AS row_count,
        ({measure_count} + coalesce(sum(if(table_name = 'credit_card_balance', 5, 1)), 0))::INT
            AS feature_count
        FROM levels WHERE table_name LIKE '{table_pattern}'"""


_APPLICANT_COUNT = "SELECT count(DISTINCT sk_id_curr) FROM"
_APPLICATION_COUNT = f"SELECT count(*) FROM {ELIGIBLE_APPLICATIONS}"
_SHAPES = [
    ("application_features", _APPLICATION_COUNT, "app", "application"),
    ("bureau_features", f"{_APPLICANT_COUNT} bureau", "buro active closed", "bureau%"),
    (
        "previous_application_features",
        f"{_APPLICANT_COUNT} previous_application",
        "prev approved refused",
        "prev%",
    ),
    ("pos_cash_features", f"{_APPLICANT_COUNT} pos_cash_balance", "pos", "pos%"),
    (
        "installment_features",
        f"{_APPLICANT_COUNT} installments_payments",
        "instal",
        "instal%",
    ),
    (
        "credit_card_features",
        f"{_APPLICANT_COUNT} credit_card_balance",
        "cc",
        "credit%",
    ),
    (
        "labelled",
        f"{_APPLICATION_COUNT} WHERE source = 'train'",
        " ".join(FAMILIES),
        "%",
    ),
    (
        "unlabelled",
        f"{_APPLICATION_COUNT} WHERE source = 'test'",
        " ".join(FAMILIES),
        "%",
    ),
]

FEATURE_BLOCK_SHAPES = f"""
WITH levels AS ({_ALL_LEVELS}) {union_all_sql(_block_shape_sql(*shape) for shape in _SHAPES)}"""
