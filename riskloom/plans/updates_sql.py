"""DuckDB SQL equivalents of the incremental bureau jobs, expressed as full rebuilds."""

from __future__ import annotations

from riskloom.plans.features_sql import select_family_arrays, bureau_block
from riskloom.plans.inputs_sql import clean

BUREAU_UPSERT = f"""
SELECT *, CASE WHEN sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau) THEN 'inserted'
               WHEN update_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM (SELECT * FROM {clean("bureau")} UNION ALL BY NAME SELECT * FROM {clean("bureau_updates")})
WHERE sk_id_bureau IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau
    ORDER BY days_credit_update DESC NULLS LAST, update_id DESC NULLS LAST) = 1"""

BUREAU_FEATURES_REFRESH = f"""
SELECT sk_id_curr, {select_family_arrays(["buro", "active", "closed"])}
FROM {bureau_block(f"({BUREAU_UPSERT})", "bureau_balance")}"""
