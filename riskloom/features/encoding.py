"""Categorical encodings that must be fitted before features can be computed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame

from riskloom.features import application
from riskloom.features.bureau import recode_rare_values
from riskloom.features.settings import FeatureSettings
from riskloom.operators.columns import string_columns
from riskloom.operators.encoding import (
    MAX_LEVELS,
    Level,
    TextColumns,
    Vocabulary,
    build_vocabulary,
    fit_codes,
    fit_vocabularies,
    build_level_table,
)
from riskloom.runtime import collect_bounded, run_concurrently, create_local_frame
from riskloom.sources.schemas import APPLICANT_KEY, HISTORY_TABLES
from riskloom.sources.store import StoredTable
from riskloom.sources.tables import Tables

_LEVEL_SCHEMA = (
    "table_name string, column_name string, ordinal int, category string, row_count bigint,"
    " indicator_name string, level_no int"
)


@dataclass(frozen=True)
class Encoding:
    """The label codes and vocabularies that determine the feature table's schema.

    Saved with a model and loaded for scoring so that new data gets the training schema.
    """

    codes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    vocabularies: Mapping[str, Vocabulary] = field(default_factory=dict)
    true_age_bands: bool = False

    def vocabulary(self, table: str) -> Vocabulary:
        """Return a table's vocabulary, or an empty one (no indicators) if it was not fitted."""
        return self.vocabularies.get(table, Vocabulary())

    def save(self, table: StoredTable) -> DataFrame:
        """Save the encoding as a table with one row per level, and return that table."""
        rows = []
        for name, vocabulary in self.vocabularies.items():
            for column, levels in groupby(vocabulary, key=lambda level: level.column):
                for ordinal, level in enumerate(levels, start=1):
                    rows.append(
                        (
                            name,
                            column,
                            ordinal,
                            level.category,
                            level.row_count,
                            level.name,
                            len(rows),
                        )
                    )
        metadata = {
            "codes": self.codes,
            "tables": list(self.vocabularies),
            "true_age_bands": self.true_age_bands,
        }
        return table.replace(
            create_local_frame(table.spark, rows, _LEVEL_SCHEMA).coalesce(1), metadata
        )

    @classmethod
    def load(cls, table: StoredTable) -> Encoding:
        """Load a saved encoding. It fit in driver memory when saved, so it is safe to collect."""
        metadata = table.notes()
        levels_by_table = {name: [] for name in metadata["tables"]}
        for row in sorted(table.read().collect(), key=lambda row: row.level_no):
            level = Level(
                row.column_name, row.category, row.indicator_name, row.row_count
            )
            levels_by_table[row.table_name].append(level)
        vocabularies = {
            name: Vocabulary(tuple(levels)) for name, levels in levels_by_table.items()
        }
        return cls(metadata["codes"], vocabularies, metadata["true_age_bands"])


def get_application_categoricals(
    applications: DataFrame, missing_level: bool = False
) -> dict[str, TextColumns]:
    """Return the application columns to one-hot encode, restricted to eligible rows."""
    eligible_df = application.filter_eligible(applications)
    return {
        "application": TextColumns(
            eligible_df, application.indicator_columns(eligible_df), missing_level
        )
    }


def get_history_categoricals(
    tables: Tables, settings: FeatureSettings = FeatureSettings()
) -> dict[str, TextColumns]:
    """Return the given history tables' categorical columns, recoded as in the feature blocks."""
    dfs = {name: tables[name] for name in HISTORY_TABLES if name in tables}
    if "bureau" in dfs:
        dfs["bureau"] = recode_rare_values(dfs["bureau"])
    return {
        name: TextColumns(df, string_columns(df), settings.missing_level(name))
        for name, df in dfs.items()
    }


def get_all_categoricals(
    applications: DataFrame, tables: Tables, settings: FeatureSettings
) -> dict[str, TextColumns]:
    """Return all columns to one-hot encode in the applications and the given history tables."""
    categoricals = get_application_categoricals(
        applications, settings.application_missing_level
    )
    return categoricals | get_history_categoricals(tables, settings)


def store_levels(
    categoricals: Mapping[str, TextColumns], table: StoredTable
) -> DataFrame:
    """Save the ``build_level_table`` output with the metadata ``load_vocabularies`` needs."""
    metadata = {
        name: {
            "text": list(spec.columns),
            "all": spec.frame.columns,
            "missing": spec.missing_level,
        }
        for name, spec in categoricals.items()
    }
    return table.replace(build_level_table(categoricals), metadata)


def load_vocabularies(
    table: StoredTable, max_levels: int = MAX_LEVELS
) -> dict[str, Vocabulary]:
    """Rebuild the ``fit_vocabularies`` result from the level counts saved by ``store_levels``."""
    metadata = table.notes()
    counts = {
        name: {column: {} for column in spec["text"]} for name, spec in metadata.items()
    }
    for row in collect_bounded(table.read(), max_levels, "category levels"):
        counts[row.table_name][row.column_name][row.category] = row.row_count
    return {
        name: build_vocabulary(counts[name], spec["missing"], spec["all"])
        for name, spec in metadata.items()
    }


def fit_application_codes(
    applications: DataFrame, max_levels: int = MAX_LEVELS
) -> dict[str, list[str]]:
    """Return each binary column's values in order of first appearance, training rows first."""
    eligible_df = application.with_source_order(
        application.filter_eligible(applications)
    )
    columns = application.LABEL_ENCODED_COLUMNS
    order_column = application.SOURCE_ORDER
    return fit_codes(eligible_df, columns, order_column, APPLICANT_KEY, max_levels)


def fit_history_encoding(
    tables: Tables, settings: FeatureSettings = FeatureSettings()
) -> Encoding:
    """Fit an encoding on the given history tables only."""
    categoricals = get_history_categoricals(tables, settings)
    return Encoding(vocabularies=fit_vocabularies(categoricals, settings.max_levels))


def fit_encoding(
    applications: DataFrame,
    tables: Tables,
    settings: FeatureSettings = FeatureSettings(),
) -> Encoding:
    """Fit label codes and vocabularies on the unioned applications and given history tables."""
    codes, vocabularies = run_concurrently(
        applications.sparkSession,
        lambda: fit_application_codes(applications, settings.max_levels),
        lambda: fit_vocabularies(
            get_all_categoricals(applications, tables, settings), settings.max_levels
        ),
    )
    return Encoding(codes, vocabularies, settings.true_age_bands)
