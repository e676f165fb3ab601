"""Parse and validate CSV deliveries that may have inconsistent headers or malformed lines.

A delivery is a DataFrame of lines: ``file_name``, ``line_no``, ``feed`` and ``line_text``. Each
line is joined to its file's header and parsed independently, so large files can be split across
tasks and a malformed line never affects other lines.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from riskloom.functions.csv_text import (
    TYPE_NAMES,
    missing_to_null,
    parse_field,
    split_fields,
    type_rank,
)
from riskloom.functions.scalar import first_match
from riskloom.functions.sql import array, literal, literal_array, quote
from riskloom.operators.columns import project, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.ordering import compute_bucket_offsets, first_n_per_group
from riskloom.operators.rollup import summarize
from riskloom.operators.rows import filter_by_value, union_all
from riskloom.runtime import checkpoint_frame

LINE_ID = ("file_name", "line_no")
QUARANTINE_COLUMNS = (*LINE_ID, "feed", "reason", "column_name", "line_text")


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line, numbered from 1 within each file."""
    return number_lines(with_file_metadata(spark.read.text(str(path)), feed))


def with_file_metadata(raw_lines: DataFrame, feed: str) -> DataFrame:
    """Add the file path, block offset and feed to rows from a batch or streaming text source."""
    return raw_lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _block",
        f"{literal(feed)} AS feed",
        "value AS line_text",
    )


def number_lines(source_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``with_file_metadata``, which must still be in read order.

    Large files are read in blocks by multiple tasks, so offsets come from per-block line counts.
    """
    lines = checkpoint_frame(
        with_columns(source_lines, {"_serial": "monotonically_increasing_id()"})
    )
    block_keys = ["file_name", "_block"]
    first_ids = summarize(lines, block_keys, {"_first": "min(_serial)"})
    offsets = checkpoint_frame(
        first_ids.join(
            compute_bucket_offsets(lines, ["_block"], ["file_name"]), block_keys
        )
    )
    line_no = "_start + _serial - _first + 1 AS line_no"
    lines_with_offsets = LookupTable(offsets, block_keys).attach_to(lines)
    return lines_with_offsets.selectExpr("file_name", line_no, "feed", "line_text")


class CsvDelivery:
    """The non-empty lines of complete CSV files. The first such line in each file is its header."""

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines.filter("line_text <> ''")

    @cached_property
    def files(self) -> DataFrame:
        """Per-file metadata: ``feed``, ``header``, ``header_line`` and the ``data_lines`` count."""
        aggregates = {"line_no": "min(line_no)", "data_lines": "count(1) - 1"}
        file_stats = LookupTable(
            checkpoint_frame(summarize(self._lines, ["file_name"], aggregates)), LINE_ID
        )
        header_exprs = {
            "header_line": "line_no",
            "header": f"coalesce({split_fields('line_text')}, split(line_text, ','))",
        }
        header_lines = file_stats.attach_to(self._lines)
        return checkpoint_frame(
            project(header_lines, ["file_name", "feed", "data_lines"], header_exprs)
        )

    def head(self, num_rows: int) -> DataFrame:
        """Return the first ``num_rows`` data lines of each file, with a zero-based ``index``."""
        lines = self._lines.select(*LINE_ID, "line_text")
        first_lines = first_n_per_group(
            lines, "file_name", "line_no", num_rows + 1, "_position"
        )
        data_lines = first_lines.filter("_position > 0")
        return data_lines.selectExpr(*LINE_ID, "_position - 1 AS index", "line_text")

    def infer_types(self) -> DataFrame:
        """Return the narrowest compatible type and the ``null_count`` for each file and column.

        Lines that cannot be matched to the header are ignored.
        """
        headers = with_columns(self.files, {"_width": "size(header)"})
        lines = _parse_data_lines(self._lines, headers).filter(
            "size(_fields) <= _width"
        )
        padded = "concat(_fields, array_repeat('', _width - size(_fields)))"
        fields = lines.selectExpr(
            "file_name", f"posexplode({padded}) AS (_place, _field)"
        )
        fields = with_columns(fields, {"_field": missing_to_null("_field")})
        aggregates = {
            "_rank": f"max({type_rank('_field')})",
            "_nulls": "count_if(_field IS NULL)",
        }
        column_stats = summarize(fields, ["file_name", "_place"], aggregates)
        columns = self.files.selectExpr(
            "file_name", "posexplode(header) AS (_place, column_name)"
        )
        return columns.join(column_stats, ["file_name", "_place"], "left").selectExpr(
            "file_name",
            "_place + 1 AS column_no",
            "column_name",
            f"{literal_array(TYPE_NAMES)}[coalesce(_rank, {type_rank('NULL')})] AS inferred_type",
            "coalesce(_nulls, 0) AS null_count",
        )

    def check(self, feed: str, schema: StructType, key: str) -> DataFrame:
        """Validate a feed's data lines, returning typed values and a ``reason`` for invalid lines.

        Header names are matched to the schema case-insensitively, in any order. Columns missing
        from a file or a short line are NULL, and extra columns are ignored. The reason is the first
        match among ``broken_quote``, ``too_many_fields``, ``bad_number`` and ``missing_key``;
        ``column_name`` is the leftmost column with an invalid number.
        """
        lower_case = (
            f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )
        names = f"transform(header, name -> {lower_case})"
        positions = array(
            f"int(array_position(_names, {literal(name)})) - 1" for name in schema.names
        )
        headers = with_columns(
            with_columns(self.files, {"_names": names}), {"_places": positions}
        )
        typed = _cast_fields(
            _parse_data_lines(filter_by_value(self._lines, "feed", feed), headers),
            schema,
        )
        reason = first_match(
            [
                ("_fields IS NULL", "'broken_quote'"),
                ("size(_fields) > size(_names)", "'too_many_fields'"),
                ("_bad_place IS NOT NULL", "'bad_number'"),
                (f"{quote(key)} IS NULL", "'missing_key'"),
            ]
        )
        invalid_column = "if(reason = 'bad_number', _names[_bad_place], NULL)"
        validated = with_columns(
            _with_column_computed_once(typed, "reason", reason),
            {"column_name": invalid_column},
        )
        return project(validated, [*QUARANTINE_COLUMNS, *schema.names])

    def rejected_lines(self, schemas: Mapping[str, StructType], key: str) -> DataFrame:
        """Return the lines that fail validation across all feeds in ``schemas``."""
        return union_all(
            get_rejected_lines(self.check(feed, schema, key))
            for feed, schema in schemas.items()
        )


def _parse_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join data lines to their file's header metadata and split them into ``_fields``."""
    headers = LookupTable(files.drop("feed", "data_lines", "header"), ["file_name"])
    data_lines = headers.attach_to(lines).filter("line_no > header_line")
    return _with_column_computed_once(data_lines, "_fields", split_fields("line_text"))


def _cast_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's columns and ``_bad_place``, the position of the first invalid number."""
    text_exprs = {}
    value_exprs = {}
    invalid_positions = []
    for column_no, field in enumerate(schema):
        text_column = f"_text_{column_no}"
        position = f"_places[{column_no}]"
        text_exprs[text_column] = missing_to_null(f"get(_fields, {position})")
        value_exprs[field.name] = parse_field(text_column, field.dataType)
        if isinstance(field.dataType, NumericType):
            cast_failed = f"{text_column} IS NOT NULL AND {quote(field.name)} IS NULL"
            invalid_positions.append(f"if({cast_failed}, {position}, NULL)")
    typed = with_columns(with_columns(lines, text_exprs), value_exprs)
    return with_columns(
        typed, {"_bad_place": f"int(array_min({array(invalid_positions)}))"}
    ).drop(*text_exprs)


def _with_column_computed_once(
    frame: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add an expensive column via a generator so Spark does not inline it into later filters."""
    return frame.selectExpr("*", f"explode_outer(array({expression})) AS {name}")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid typed rows from ``CsvDelivery.check``, with file name and line number."""
    return validated.filter("reason IS NULL").drop(*QUARANTINE_COLUMNS[len(LINE_ID) :])


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines from ``CsvDelivery.check``, with raw text and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
