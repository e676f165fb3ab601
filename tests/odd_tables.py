"""Generate a copy of the sample tables with the edge cases their key constraints allow."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import SCHEMAS
from tests.support import INF, NAN

# Non-nullable columns, and tables that never contain duplicate rows.
_REQUIRED_COLUMNS = {
    "application_train": ("sk_id_curr", "target"),
    "application_test": ("sk_id_curr",),
    "bureau": ("sk_id_bureau",),
    "bureau_updates": ("update_id",),
    "bureau_balance": ("sk_id_bureau", "months_balance"),
    "previous_application": ("sk_id_prev",),
    "pos_cash_balance": ("sk_id_prev", "months_balance"),
    "credit_card_balance": ("sk_id_prev", "months_balance"),
    "installments_payments": ("sk_id_prev",),
}
_UNIQUE_KEY_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "previous_application",
)

# All of these strings are synthetic test data.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "NA",
    "a.b",
    "A,B",
    "a`b",
    "it's",
    "\\",
    '"',
    "${x}",
    "İ",
    "i",
    "a\nb",
    "￮",
    "😀",
]
_EDGE_CASE_VALUES = {
    "double": [None, NAN, INF, -INF, 0.0, -0.0, -2.5, 365243.0],
    "int64": [None, 0, -7, 365243],
    "int32": [None, -1, 2**31 - 1],
    "string": [None, "XNA", *_EDGE_CASE_STRINGS],
}

# Synthetic, deliberately malformed CSV files as (file name, feed, lines).
_MALFORMED_FILES = [
    (
        "reordered.csv",
        "payment",
        [
            "",
            'amt_payment,"Sk_Id_Curr",NOTE,SK_ID_PREV',
            '1.5,7,"a ""quoted"", note",1',
            '1.5,7,"a ""quoted"", note",1',
            '"NA",+8',
            "x,y,,1",
            "1,9223372036854775808,,1",
            "1, 7,,1",
            "1e3,7.0",
            "Infinity,7",
            '1,7,mid"quote,1',
            '1,7,"closed"early,1',
            '1,7,"never closed',
            "1,7,,1,",
            "-.5E-2,null",
            " ",
            ",",
        ],
    ),
    ("header_only.csv", "payment", ["SK_ID_CURR,AMT_PAYMENT"]),
    ("no_key.csv", "application", ["TARGET,CODE_GENDER", "1,F", "2147483648,M"]),
    (
        "long.csv",
        "application",
        ["SK_ID_CURR,SALES_CHANNEL", '5,"' + 'x"",' * 20_000 + '"', "6, XNA "],
    ),
    ("blank.csv", "application", ["", ""]),
    ("other.csv", "branches", ["A,A,NA", "1,x", "2,,3"]),
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, adding edge-case values, duplicates, key skew and malformed CSV files."""
    rng = random.Random(7)
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    hot_key = rows["application_train"][0]["sk_id_curr"]
    rows["application_test"][0]["sk_id_curr"] = hot_key
    rows["application_train"][1]["sk_id_curr"] = 2**63 - 1
    rows["application_train"][2]["sk_id_curr"] = 2**63 - 2
    rows["application_train"][3]["sk_id_curr"] = -(2**62)
    # Rows sharing an update_id must stay identical, so deduplicate now and add copies after mutation.
    rows["bureau_updates"] = [
        *{row["update_id"]: row for row in rows["bureau_updates"]}.values()
    ]

    for name, required in _REQUIRED_COLUMNS.items():
        for row in rows[name]:
            for field in tables[name].schema:
                if field.name not in required and rng.random() < 0.04:
                    row[field.name] = rng.choice(_EDGE_CASE_VALUES[str(field.type)])
            if (
                "sk_id_curr" in row
                and "sk_id_curr" not in required
                and rng.random() < 1 / 3
            ):
                row["sk_id_curr"] = hot_key
        if name not in _UNIQUE_KEY_TABLES:
            rows[name] += rng.sample(rows[name], len(rows[name]) // 20)

    rows["csv_lines"] += [
        {
            "file_name": name,
            "line_no": 50_000 * index + 3,
            "feed": feed,
            "line_text": line,
        }
        for name, feed, lines in _MALFORMED_FILES
        for index, line in enumerate(lines)
    ]
    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )
