"""Categorical encoding for string columns.

Spark needs the output schema before it runs a query, so encoding has two steps. Fitting runs one
job to collect the distinct values; transforming is a plain projection, which works the same on new
data and on streams. String matching is sensitive to case, whitespace and Unicode normalization.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    spark_partition_id,
)

from riskloom.functions.sql import is_in, literal_array, quote
from riskloom.operators.columns import melt, attach_column_names, project, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.ordering import with_row_index, with_range_bucket
from riskloom.operators.rows import equals, union_tagged
from riskloom.runtime import checkpoint_frame, collect_bounded, create_local_frame

# Default limit on the number of levels collected to the driver to be encoded as columns.
MAX_LEVELS = 20_000

# Label for the missing value in indicator column names.
MISSING_LABEL = "nan"


@dataclass(frozen=True)
class Level:
    """A category of a string column (None for missing) and the name of its indicator column."""

    column: str
    category: str | None
    name: str
    row_count: int = 0

    @property
    def condition(self) -> str:
        """Null-safe SQL predicate that matches the rows with this level."""
        return equals(self.column, self.category)


@dataclass(frozen=True)
class Vocabulary:
    """A table's categorical levels, ordered by column and then code point, with missing last."""

    levels: tuple[Level, ...] = ()

    def __iter__(self) -> Iterator[Level]:
        return iter(self.levels)

    def __len__(self) -> int:
        return len(self.levels)

    @property
    def names(self) -> list[str]:
        """The names of the indicator columns, in order."""
        return [level.name for level in self]

    def categories(self, column: str) -> list[str]:
        """Return the non-null categories of a column."""
        return [
            x.category for x in self if x.column == column and x.category is not None
        ]

    def indicators(self) -> dict[str, str]:
        """Return a 0/1 SQL expression for each level, keyed by indicator column name."""
        return {level.name: f"int({level.condition})" for level in self}

    def extended_by(self, other: Vocabulary) -> Vocabulary:
        """Return a copy with the new levels of ``other`` appended and existing levels unchanged."""
        existing_levels = {(level.column, level.category) for level in self}
        used_names = set(map(_normalize_name, self.names))
        new_levels = [
            Level(
                x.column,
                x.category,
                _resolve_name_collision(x.name, x.category, used_names),
                x.row_count,
            )
            for x in other
            if (x.column, x.category) not in existing_levels
        ]
        return Vocabulary((*self.levels, *new_levels))

    def to_json(self) -> list[dict]:
        """Serialize the levels to plain dicts, to be stored alongside the encoded table."""
        return [asdict(level) for level in self]

    @classmethod
    def from_json(cls, levels: Iterable[Mapping]) -> Vocabulary:
        """Deserialize a vocabulary from the output of ``to_json``."""
        return cls(tuple(Level(**level) for level in levels))


def _normalize_name(name: str) -> str:
    """Normalize case and accents so names Spark could resolve to the same column compare equal."""
    decomposed = unicodedata.normalize("NFD", name.upper().casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def _resolve_name_collision(
    name: str, category: str | None, used_names: set[str]
) -> str:
    """Append a hash of the category until the name is unique, and record it in ``used_names``."""
    while _normalize_name(name) in used_names:
        name += "_" + hashlib.sha256(ascii(category).encode()).hexdigest()[:6]
    used_names.add(_normalize_name(name))
    return name


def build_vocabulary(
    counts: Mapping[str, Mapping[str | None, int]],
    missing_level: bool,
    reserved_names: Iterable[str] = (),
) -> Vocabulary:
    """Build a vocabulary of sorted, named levels from row counts per column and category.

    Indicators are named ``COLUMN_VALUE``, with ``_`` for each run of whitespace and punctuation.
    Names never collide with each other or with ``reserved_names``, even when case is ignored.
    """
    used_names = set(map(_normalize_name, reserved_names))
    levels = []
    for column, row_counts in counts.items():
        missing = [None] if missing_level else []
        categories = sorted(category for category in row_counts if category is not None)
        names = {}
        for category in missing + categories:
            label = MISSING_LABEL if category is None else re.sub(r"\W+", "_", category)
            names[category] = _resolve_name_collision(
                f"{column}_{label}", category, used_names
            )
        levels += [
            Level(column, x, names[x], row_counts.get(x, 0))
            for x in categories + missing
        ]
    return Vocabulary(tuple(levels))


def count_levels(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each ``column_name`` and ``category``, including NULL."""
    melted_df = melt(df, map(quote, columns), group_cols, "string")
    grouped = melted_df.groupBy(
        "column_no", col("value").alias("category"), *group_cols
    )
    return attach_column_names(grouped.agg(count("*").alias("frequency")), columns)


@dataclass(frozen=True)
class TextColumns:
    """Columns to fit a vocabulary on, and whether each gets a level for missing values."""

    frame: DataFrame
    columns: Sequence[str]
    missing_level: bool


def fit_vocabularies(
    tables: Mapping[str, TextColumns], max_levels: int = MAX_LEVELS
) -> dict[str, Vocabulary]:
    """Fit a vocabulary for each table in a single job that reads only the string columns.

    Raises an error instead of truncating if the total number of levels exceeds ``max_levels``.
    """
    counts = {
        name: {column: {} for column in spec.columns} for name, spec in tables.items()
    }
    count_dfs = {
        n: count_levels(spec.frame, spec.columns)
        for n, spec in tables.items()
        if spec.columns
    }
    if count_dfs:
        rows = collect_bounded(
            union_tagged(count_dfs, "table_name"), max_levels, "category levels"
        )
        for table_name, column, category, frequency in rows:
            counts[table_name][column][category] = frequency
    return {
        name: build_vocabulary(counts[name], spec.missing_level, spec.frame.columns)
        for name, spec in tables.items()
    }


def fit_vocabulary(
    df: DataFrame,
    columns: Sequence[str],
    missing_level: bool,
    max_levels: int = MAX_LEVELS,
) -> Vocabulary:
    """Fit a vocabulary for a single table."""
    spec = TextColumns(df, columns, missing_level)
    return fit_vocabularies({"table": spec}, max_levels)["table"]


def sum_level_counts(counts_df: DataFrame, null_level_cols: Sequence[str]) -> DataFrame:
    """Sum ``count_levels`` output into ``row_count``; only ``null_level_cols`` get a NULL level."""
    schema = "column_name string, category string, frequency bigint"
    null_levels_df = create_local_frame(
        counts_df.sparkSession, [(name, None, 0) for name in null_level_cols], schema
    )
    filtered_df = counts_df.filter(
        isnotnull("category") | col("column_name").isin([*null_level_cols])
    )
    grouped = (
        filtered_df.select(null_levels_df.columns)
        .union(null_levels_df)
        .groupBy("column_name", "category")
    )
    return grouped.agg(F.sum("frequency").alias("row_count"))


def build_level_table(tables: Mapping[str, TextColumns]) -> DataFrame:
    """Return the same levels as ``fit_vocabularies`` in a DataFrame, with no cardinality limit.

    Each level has a 1-based ``ordinal`` within its column and a ``row_count``.
    """

    def count_table_levels(spec: TextColumns) -> DataFrame:
        null_level_cols = spec.columns if spec.missing_level else []
        return sum_level_counts(count_levels(spec.frame, spec.columns), null_level_cols)

    group_cols = ["table_name", "column_name"]
    order_cols = ["_is_missing", "category"]
    levels_df = union_tagged(
        {name: count_table_levels(spec) for name, spec in tables.items()}, "table_name"
    )
    levels_df = levels_df.withColumn("_is_missing", isnull("category"))
    partitioned_df = levels_df.repartitionByRange(*group_cols, *order_cols)
    bucketed_df = checkpoint_frame(
        partitioned_df.withColumn("_bucket", spark_partition_id())
    )
    indexed_df = with_row_index(
        bucketed_df, "position", order_cols, ["_bucket"], group_cols
    )
    return indexed_df.selectExpr(
        *group_cols, "int(position) + 1 AS ordinal", "category", "row_count"
    )


def densify_levels(
    keys_df: DataFrame, levels: DataFrame, observed_df: DataFrame, key: str
) -> DataFrame:
    """Expand each key to all levels of its ``column_name`` and left join ``observed_df``."""
    levels = LookupTable(
        checkpoint_frame(levels.select("column_name", "category")), ["column_name"]
    )
    aliases = {name: f"_{name}" for name in (key, "column_name", "category")}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return levels.attach_to(keys_df).join(
        observed_df.withColumnsRenamed(aliases), join_conditions, "left"
    )


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Replace the string columns with the vocabulary's indicators, after all other columns.

    An out-of-vocabulary value is encoded as zero in all of its column's indicators.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return project(df, passthrough_cols, vocabulary.indicators())


def unseen_count(known_categories: Mapping[str, Sequence[str]]) -> str:
    """Build a SQL expression that counts the columns with a non-null, out-of-vocabulary value."""
    unseen_conditions = [
        (
            f"NOT {is_in(quote(column), values)}"
            if values
            else f"{quote(column)} IS NOT NULL"
        )
        for column, values in known_categories.items()
    ]
    return (
        " + ".join(f"if({condition}, 1, 0)" for condition in unseen_conditions) or "0"
    )


def find_first_occurrences(
    df: DataFrame, columns: Sequence[str], part_col: str, key: str
) -> DataFrame:
    """Find each value's first row, ordering by the numeric columns ``part_col`` and ``key``.

    ``part_col`` should have low cardinality, such as a source file index. The result has
    ``column_name``, ``category``, ``row_count`` and the first row's ``part_col`` and ``key``.
    """
    melted_df = melt(df, map(quote, columns), [part_col, key], "string")
    per_part_df = melted_df.groupBy(
        "column_no", col("value").alias("category"), part_col
    ).agg(F.min(key).alias(key), count("*").alias("row_count"))
    first_seen_df = per_part_df.groupBy("column_no", "category").agg(
        F.sum("row_count").alias("row_count"),
        F.min(part_col).alias(part_col),
        min_by(key, part_col).alias(key),
    )
    return attach_column_names(first_seen_df, columns)


def build_codebook(
    df: DataFrame, columns: Sequence[str], part_col: str, key: str
) -> DataFrame:
    """Assign each column's values a 0-based ``code`` by first occurrence, with -1 for NULL.

    The codebook stays distributed, so there is no limit on column cardinality.
    """
    first_seen_df = checkpoint_frame(find_first_occurrences(df, columns, part_col, key))
    non_null_df = first_seen_df.filter("category IS NOT NULL")
    bucketed_df = with_range_bucket(non_null_df, key, "_bucket")
    indexed_df = with_row_index(
        bucketed_df, "code", [key], [part_col, "_bucket"], ["column_name"]
    )
    null_df = first_seen_df.filter("category IS NULL").withColumn("code", lit(-1))
    codebook_df = indexed_df.drop("_bucket").unionByName(null_df)
    return codebook_df.selectExpr(
        "column_name", "int(code) AS code", "category", "row_count"
    )


def apply_codebook(
    df: DataFrame, columns: Sequence[str], codebook_df: DataFrame
) -> DataFrame:
    """Label-encode columns using ``build_codebook`` output; NULL and unseen values become -1."""
    codebook_df = checkpoint_frame(codebook_df)
    for name in columns:
        column_codes_df = codebook_df.filter(equals("column_name", name))
        lookup_df = project(column_codes_df, [], {name: "category", "_code": "code"})
        joined_df = LookupTable(lookup_df, [name]).attach_to(df, "left")
        df = project(with_columns(joined_df, {name: "coalesce(_code, -1)"}), df.columns)
    return df


def fit_codes(
    df: DataFrame,
    columns: Sequence[str],
    part_col: str,
    key: str,
    max_levels: int = MAX_LEVELS,
) -> dict[str, list[str]]:
    """Collect each column's non-null categories in first-seen order, for ``label_encode_expr``."""
    first_seen_df = find_first_occurrences(df, columns, part_col, key).filter(
        "category IS NOT NULL"
    )
    rows = collect_bounded(first_seen_df, max_levels, "values to code")
    categories = {column: [] for column in columns}
    for row in sorted(rows, key=lambda row: (row[part_col], row[key])):
        categories[row.column_name].append(row.category)
    return categories


def label_encode_expr(column: str, categories: Sequence[str]) -> str:
    """Build a SQL expression for the value's index in ``categories``, or -1 if NULL or unseen."""
    categories_expr = f"CAST({literal_array(categories)} AS ARRAY<STRING>)"
    return f"int(coalesce(array_position({categories_expr}, {quote(column)}), 0) - 1)"
