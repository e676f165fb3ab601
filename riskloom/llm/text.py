"""Shared definitions of words, lines and document ordering for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.sql import quote

WORD = r"[^\x20\x09-\x0D]+"
_WHITESPACE = r"[\x20\x09\x0A\x0B\x0C\x0D]"

# The columns returned by ``document_key``, in sort precedence order.
DOCUMENT_KEY_COLUMNS = ("doc_order", "doc_hash")

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with NULL replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    # Splitting on a single literal character is much faster than matching a regex.
    parts = when(_has_control_whitespace(text), split(text, _WHITESPACE)).otherwise(
        split(text, " ")
    )
    return array_remove(parts, "")


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return when(
        _has_control_whitespace(text), regexp_replace(text, _WHITESPACE, " ")
    ).otherwise(text)


def _has_control_whitespace(text: Column) -> Column:
    return reduce(or_, (text.contains(char) for char in "\n\t\v\f\r"))


def split_lines(text: Column) -> Column:
    """Split the text on line feeds, keeping blank lines."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(WORD)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda x: body(x))[0]


def document_key() -> list[Column]:
    """Return two long columns that identify a document and sort by ``doc_id``, NULLs last.

    Rows with the same id but different text are distinct documents, ordered by text hash. Rows with
    the same id and text are duplicates of a single document.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias(
            DOCUMENT_KEY_COLUMNS[0]
        ),
        xxhash64(text_or_empty()).alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def pack_row(frame: DataFrame, *temp_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return frame.select(struct(*map(quote, frame.columns)).alias("row"), *temp_columns)


def unpack_row(frame: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``results``, replacing same-named columns."""
    names = frame.schema["row"].dataType.names
    unpacked_columns = [
        results.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return frame.select(
        *unpacked_columns, *(column.alias(name) for name, column in results.items())
    )
