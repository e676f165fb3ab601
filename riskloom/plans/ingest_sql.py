"""DuckDB reference queries for the CSV ingestion jobs."""

from __future__ import annotations

from riskloom.plans.features_sql import APPLICATION_VALUES
from riskloom.plans.inputs_sql import (
    APPLICATION_TEXTS,
    select_list,
    comma_join,
    union_all_sql,
)
from riskloom.sources.schemas import FEED_SCHEMAS

_FIELD = '("([^"]|"")*"|[^",]*)'
_IS_INTEGER = "regexp_full_match(field, '[+-]?[0-9]+')"
_IS_DECIMAL = (
    r"regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

_NUMBERED_LINES = """(SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 2 AS "index"
                FROM csv_lines WHERE line_text <> '')"""

_PARSED_CTE = f"""
WITH split AS (
    SELECT *, if(regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*'),
                 [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                  FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)], NULL) AS fields
    FROM {_NUMBERED_LINES}
), headers AS (SELECT file_name, fields AS header FROM split WHERE "index" < 0),
lines AS (SELECT * FROM split JOIN headers USING (file_name) WHERE "index" >= 0),
cells AS (
    SELECT file_name, line_no, feed, place, lower(header[place]) AS name,
           if(fields[place] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'),
              NULL, fields[place]) AS field
    FROM (SELECT *, generate_subscripts(header, 1) AS place
          FROM lines WHERE len(fields) <= len(header))
)"""


def validated_lines_sql(feed: str) -> str:
    """Select each data line of a feed with its typed values and rejection reason, if any."""
    column_types = {
        field.name: field.dataType.simpleString() for field in FEED_SCHEMAS[feed]
    }
    cast_exprs = {
        name: f"try_cast(any_value(field) FILTER (name = '{name}') AS {data_type})"
        for name, data_type in column_types.items()
    }
    return f"""({_PARSED_CTE}, typed AS (
    SELECT file_name, line_no, {select_list(cast_exprs)},
           arg_min(name, place) FILTER (field IS NOT NULL AND NOT CASE (MAP {column_types})[name]
               WHEN 'int' THEN {_IS_INTEGER} AND try_cast(field AS INT) IS NOT NULL
               WHEN 'bigint' THEN {_IS_INTEGER} AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN 'double' THEN {_IS_DECIMAL} ELSE true END) AS column_name
    FROM cells GROUP BY ALL
)
SELECT *, CASE WHEN fields IS NULL THEN 'broken_quote'
               WHEN len(fields) > len(header) THEN 'too_many_fields'
               WHEN column_name IS NOT NULL THEN 'bad_number'
               WHEN sk_id_curr IS NULL THEN 'missing_key' END AS reason
FROM lines LEFT JOIN typed USING (file_name, line_no) WHERE feed = '{feed}')"""


CSV_HEAD = f"""
SELECT file_name, line_no, "index", line_text FROM {_NUMBERED_LINES} WHERE "index" BETWEEN 0 AND 9999"""

CSV_SCHEMA_INFERENCE = f"""{_PARSED_CTE}
SELECT file_name, place::INT AS column_no, column_name,
       CASE WHEN bool_and(coalesce({_IS_INTEGER} AND try_cast(field AS BIGINT) IS NOT NULL, false))
            THEN 'bigint' WHEN bool_and(field IS NULL OR {_IS_DECIMAL}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(field) AS null_count
FROM (SELECT file_name, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
      FROM headers)
LEFT JOIN cells USING (file_name, place) GROUP BY file_name, place, column_name"""

CSV_REJECTED_LINES = union_all_sql(
    f"""SELECT file_name, line_no, feed, reason, column_name, line_text
        FROM {validated_lines_sql(feed)} WHERE reason IS NOT NULL"""
    for feed in FEED_SCHEMAS
)

APPLICATION_CSV_LOAD = f"""
SELECT file_name, line_no, sk_id_curr, target, {comma_join(APPLICATION_TEXTS)}, {APPLICATION_VALUES}
FROM {validated_lines_sql("application")} WHERE reason IS NULL"""
