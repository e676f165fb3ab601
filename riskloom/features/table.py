"""The wide modelling table: one row per application, joined to five history feature blocks."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riskloom.features.application import IDENTITY_COLUMNS, build_application_block
from riskloom.features.block import Block
from riskloom.features.bureau import build_bureau_block
from riskloom.features.credit_card import build_credit_card_block
from riskloom.features.encoding import Encoding
from riskloom.features.installments import build_installment_block
from riskloom.features.pos_cash import build_pos_cash_block
from riskloom.features.previous import build_previous_block
from riskloom.functions.sql import array, typed_array
from riskloom.operators.columns import project, with_columns
from riskloom.operators.joins import LookupTable, star_join
from riskloom.operators.rows import split_by_label, union_tagged
from riskloom.runtime import cached, map_concurrently
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_CREDIT_KEY,
    HISTORY_TABLES,
    LABEL,
)
from riskloom.sources.store import OutputFolder, StoredTable
from riskloom.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURES = "features"

HISTORY_BLOCKS = (
    "bureau_features",
    "previous_application_features",
    "pos_cash_features",
    "installment_features",
    "credit_card_features",
)

# Selected features from each history block, for human-readable summaries.
HEADLINE_FEATURES = (
    "buro_days_credit_mean",
    "buro_months_balance_size_sum",
    "active_amt_credit_sum_debt_sum",
    "closed_new_erken_kapama_mean",
    "prev_amt_credit_mean",
    "approved_cnt_payment_sum",
    "refused_days_decision_max",
    "pos_sk_dpd_max",
    "pos_count",
    "instal_new_ins_dpd_mean",
    "instal_amt_payment_sum",
    "instal_count",
    "cc_new_cc_limit_use_max",
    "cc_count",
)


def build_history_blocks(
    tables: Tables, encoding: Encoding = Encoding()
) -> list[Block]:
    """Build the five history blocks, each with one row per applicant."""
    levels = encoding.vocabulary
    return [
        build_bureau_block(
            tables["bureau"],
            tables["bureau_balance"],
            levels("bureau"),
            levels("bureau_balance"),
        ),
        build_previous_block(
            tables["previous_application"], levels("previous_application")
        ),
        build_pos_cash_block(tables["pos_cash_balance"], levels("pos_cash_balance")),
        build_installment_block(
            tables["installments_payments"], levels("installments_payments")
        ),
        build_credit_card_block(
            tables["credit_card_balance"], levels("credit_card_balance")
        ),
    ]


def prefilter_history_tables(tables: Tables, applications: DataFrame) -> Tables:
    """Filter the history tables to the given applicants where no shuffle is needed.

    All history for those applicants is retained. A table is left unfiltered if its keys are too
    large to broadcast, since joining its raw rows would shuffle more than aggregating them all.
    """
    applicants = LookupTable(applications.select(APPLICANT_KEY), [APPLICANT_KEY])
    if not applicants.is_small:
        return tables
    applicant_tables = (name for name in HISTORY_TABLES if name != "bureau_balance")
    filtered = {name: applicants.restrict(tables[name]) for name in applicant_tables}
    credits = LookupTable(
        filtered["bureau"].select(BUREAU_CREDIT_KEY), [BUREAU_CREDIT_KEY]
    )
    if credits.is_small:
        filtered["bureau_balance"] = credits.restrict(tables["bureau_balance"])
    return {**tables, **filtered}


def save_history_blocks(blocks: Sequence[Block], folder: OutputFolder) -> list[Block]:
    """Save the history blocks concurrently for lookup by applicant, and return them."""
    return map_concurrently(
        folder.spark, lambda block: block.save(folder, APPLICANT_KEY), blocks
    )


def load_history_blocks(folder: OutputFolder) -> list[Block]:
    """Load the five history blocks from the folder."""
    return [Block.load(folder, name) for name in HISTORY_BLOCKS]


def encode_applications(applications: DataFrame, encoding: Encoding) -> Block:
    """Build the application block using the given encoding."""
    levels = encoding.vocabulary("application")
    return build_application_block(
        applications, encoding.codes, levels, encoding.true_age_bands
    )


@dataclass(frozen=True)
class FeatureTable:
    """An application block joined to history blocks, in packed, wide or matrix layout.

    The joins never add or drop rows, and nothing is imputed: an applicant missing from a history
    block has NULL for all of that block's features.
    """

    applications: Block
    histories: Sequence[Block]

    @classmethod
    def build(
        cls, applications: DataFrame, tables: Tables, encoding: Encoding
    ) -> FeatureTable:
        """Build the table for these applications, aggregating history from the source tables."""
        return cls(
            encode_applications(applications, encoding),
            build_history_blocks(tables, encoding),
        )

    @property
    def blocks(self) -> list[Block]:
        """All blocks, starting with the application block."""
        return [self.applications, *self.histories]

    @property
    def identity(self) -> list[str]:
        """Names of the non-feature columns."""
        return [
            name for name in IDENTITY_COLUMNS if name in self.applications.frame.columns
        ]

    @property
    def families(self) -> dict[str, list[str]]:
        """Names of the features present in every dataset, grouped by family."""
        return {
            name: list(names)
            for block in self.blocks
            for name, names in block.measures.items()
        }

    @property
    def feature_names(self) -> list[str]:
        """All feature names: families first, then level features ordered by table and column."""
        return [name for names in self._arrays.values() for name in names]

    @cached_property
    def _arrays(self) -> dict[str, list[str]]:
        levels = {
            name: names
            for block in self.blocks
            for name, names in _level_arrays(block).items()
        }
        return self.families | dict(sorted(levels.items()))

    @cached_property
    def packed(self) -> DataFrame:
        """The identity columns, an array of doubles per family, and arrays of level features.

        Each join copies the accumulated row. Arrays are copied in bulk and keep the joins within
        whole-stage codegen, unlike hundreds of separate columns. Blocks grow with the data and are
        already partitioned by applicant, so they use sort-merge joins and are never broadcast.
        """
        applications, *histories = self._packed_blocks
        return star_join(
            applications, [df.hint("merge") for df in histories], APPLICANT_KEY
        )

    @cached_property
    def _packed_blocks(self) -> list[DataFrame]:
        packed_dfs = []
        for block in self.blocks:
            keys = self.identity if block is self.applications else [APPLICANT_KEY]
            arrays = {**block.measures, **_level_arrays(block)}
            array_exprs = {
                name: typed_array(names, "double") for name, names in arrays.items()
            }
            packed_dfs.append(project(block.frame, keys, array_exprs))
        return packed_dfs

    def wide(self) -> DataFrame:
        """Return one column per feature, with the same name and type as in its block."""
        types = {
            f.name: f.dataType.simpleString()
            for b in self.blocks
            for f in b.frame.schema
        }
        columns = {
            name: f"CAST({array_col}[{index}] AS {types[name]})"
            for array_col, names in self._arrays.items()
            for index, name in enumerate(names)
        }
        return project(self.packed, self.identity, columns)

    def matrix(self, order: Sequence[str] | None = None) -> DataFrame:
        """Return the identity columns and a single ``features`` array.

        The array holds the features listed in ``order``, or all features by default.
        """
        array_exprs = [
            f"coalesce({array_col}, array_repeat(double(NULL), {len(names)}))"
            for array_col, names in self._arrays.items()
        ]
        df = project(
            self.packed, self.identity, {FEATURES: f"concat({', '.join(array_exprs)})"}
        )
        if order is None or list(order) == self.feature_names:
            return df
        index_by_name = {name: index for index, name in enumerate(self.feature_names)}
        missing = [name for name in order if name not in index_by_name]
        if missing:
            raise ValueError(f"the inputs do not give the features {missing}")
        return with_columns(
            df,
            {FEATURES: array(f"{FEATURES}[{index_by_name[name]}]" for name in order)},
        )

    def shapes(self) -> DataFrame:
        """Return ``row_count`` and ``feature_count`` per ``block`` and for the (un)labelled rows.

        Counting only reads the keys, so no features are computed.
        """
        labelled_df, unlabelled_df = split_by_label(self._packed_blocks[0], LABEL)
        datasets = {
            block.name: (df, len(block.feature_names))
            for block, df in zip(self.blocks, self._packed_blocks)
        }
        datasets["labelled"] = labelled_df, len(self.feature_names)
        datasets["unlabelled"] = unlabelled_df, len(self.feature_names)
        counts = {
            name: df.selectExpr(
                "count(1) AS row_count", f"{feature_count} AS feature_count"
            )
            for name, (df, feature_count) in datasets.items()
        }
        return union_tagged(counts, "block")

    @contextmanager
    def reporting_shapes(self, report: StoredTable) -> Iterator[None]:
        """Cache the blocks for the duration of the context, and save and log their ``shapes``.

        Each block is aggregated once. Caching preserves partitioning, so the joins need no extra
        shuffle.
        """
        with ExitStack() as stack:
            for df in self._packed_blocks:
                stack.enter_context(cached(df))
            map_concurrently(report.spark, lambda df: df.count(), self._packed_blocks)
            for shape in report.replace(self.shapes()).collect():
                log.info("%s: %d rows, %d features", *shape)
            yield


def _level_arrays(block: Block) -> dict[str, list[str]]:
    """Group a block's level features by source table, ordered by column."""
    arrays: dict[str, list[str]] = {}
    for (table, _column), names in sorted(block.level_features.items()):
        arrays.setdefault(f"levels_of_{table}", []).extend(names)
    return arrays
