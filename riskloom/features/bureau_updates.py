"""Incremental updates to stored bureau credits and the features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from riskloom.features.block import Block
from riskloom.features.bureau import BLOCK, build_bureau_block
from riskloom.features.encoding import fit_history_encoding
from riskloom.features.settings import FeatureSettings
from riskloom.functions.scalar import first_match
from riskloom.operators.columns import project, with_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.joins import LookupTable
from riskloom.operators.rows import filter_by_value, drop_null_rows
from riskloom.runtime import checkpoint_frame
from riskloom.sources.schemas import APPLICANT_KEY, BUREAU_CREDIT_KEY
from riskloom.sources.store import OutputFolder, Snapshot, StoredTable

UPDATE_ID = "update_id"
OUTCOME = "outcome"

# Sort key for picking a credit's latest record. NULL sorts first, so an undated record is the
# oldest, and on the same day any update is newer than a record without an update id.
_RECENCY = f"struct(days_credit_update, {UPDATE_ID})"


def with_lineage_columns(credits: DataFrame) -> DataFrame:
    """Add the ``update_id`` and ``outcome`` lineage columns if they are missing."""
    if OUTCOME in credits.columns:
        return credits
    return with_columns(credits, {UPDATE_ID: "bigint(NULL)", OUTCOME: "'kept'"})


class CreditMerge:
    """A merge of updates into stored credits that keeps each credit's latest record in full.

    Cost scales with the size of the updates: only buckets holding the updated credits are read.
    The merge is idempotent.
    """

    def __init__(self, credits: Snapshot, updates: DataFrame) -> None:
        self._credits = credits.read()
        valid_df = drop_null_rows(updates, [BUREAU_CREDIT_KEY])
        latest_df = valid_df.groupBy(BUREAU_CREDIT_KEY).agg(
            max_by(struct("*"), expr(_RECENCY)).alias("_new")
        )
        latest_df = checkpoint_frame(latest_df.select("_new.*"))
        existing_df = credits.rows_of(latest_df.select(BUREAU_CREDIT_KEY))
        existing_exprs = {
            "_stored": _RECENCY,
            "_former_applicant": APPLICANT_KEY,
            "_former_outcome": OUTCOME,
        }
        joined_df = latest_df.join(
            project(existing_df, [BUREAU_CREDIT_KEY], existing_exprs),
            BUREAU_CREDIT_KEY,
            "left",
        )
        outcome = first_match(
            [("_former_outcome <> 'inserted'", "'updated'")], "'inserted'"
        )
        changes_df = joined_df.filter(f"_stored IS NULL OR {_RECENCY} > _stored")
        self._winners = checkpoint_frame(with_columns(changes_df, {OUTCOME: outcome}))

    def changed_credits(self) -> DataFrame:
        """Return the inserted and updated credit records."""
        return project(self._winners, self._credits.columns)

    def merged_credits(self) -> DataFrame:
        """Return all credits after the merge, with the applied ``update_id`` and ``outcome``."""
        changed_keys = LookupTable(
            self._winners.select(BUREAU_CREDIT_KEY), [BUREAU_CREDIT_KEY]
        )
        return changed_keys.attach_to(self._credits, "left_anti").unionByName(
            self.changed_credits()
        )

    def touched_applicants(self) -> DataFrame:
        """Return the distinct applicants who had a credit added, removed or updated."""
        applicant_expr = (
            f"explode(array({APPLICANT_KEY}, _former_applicant)) AS {APPLICANT_KEY}"
        )
        return drop_null_rows(
            self._winners.selectExpr(applicant_expr), [APPLICANT_KEY]
        ).distinct()


def merge_updates(
    target: StoredTable, updates: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Upsert updates into the credits table and return it; quarantine rows without a credit id."""
    quarantine.upsert(filter_by_value(updates, BUREAU_CREDIT_KEY, None), [UPDATE_ID])
    target.upsert(
        CreditMerge(target.snapshot(), updates).changed_credits(), [BUREAU_CREDIT_KEY]
    )
    return target.read()


def store_bureau_features(
    folder: OutputFolder,
    credits: DataFrame,
    balances: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> Block:
    """Build the full bureau block and save it with its vocabularies for incremental refreshes."""
    vocabs = _fit_bureau_vocabularies(credits, balances, settings)
    block = build_bureau_block(credits, balances, *vocabs)
    return block.save(folder, levels=[vocabulary.to_json() for vocabulary in vocabs])


def refresh_bureau_features(
    folder: OutputFolder, credits: StoredTable, updates: DataFrame, balances: DataFrame
) -> DataFrame:
    """Apply updates to the stored features and their source credits, and return the features.

    Only affected applicants are recomputed, each from all their credits. The credits are upserted
    last, so a refresh interrupted at any point detects the same changes when it is retried.
    """
    merge = CreditMerge(credits.snapshot(), updates)
    affected_applicants_df = checkpoint_frame(merge.touched_applicants())
    merged_df = merge.merged_credits().drop(UPDATE_ID, OUTCOME)
    affected_credits_df = checkpoint_frame(
        LookupTable(affected_applicants_df, [APPLICANT_KEY]).restrict(merged_df)
    )
    credit_keys = LookupTable(
        affected_credits_df.select(BUREAU_CREDIT_KEY), [BUREAU_CREDIT_KEY]
    )
    affected_balances_df = checkpoint_frame(credit_keys.restrict(balances))

    features = folder[BLOCK]
    stored_vocabs = [
        Vocabulary.from_json(serialized) for serialized in features.notes()["levels"]
    ]
    # The stored vocabularies already include the missing-value level if they were built with one.
    batch_vocabs = _fit_bureau_vocabularies(
        affected_credits_df,
        affected_balances_df,
        FeatureSettings(history_missing_level=False),
    )
    vocabs = [old.extended_by(new) for old, new in zip(stored_vocabs, batch_vocabs)]
    new_block = build_bureau_block(affected_credits_df, affected_balances_df, *vocabs)
    metadata = new_block.layout() | {
        "levels": [vocabulary.to_json() for vocabulary in vocabs]
    }
    if vocabs != stored_vocabs:
        features.replace(_backfill_share_columns(features.read(), new_block), metadata)

    credit_holders_df = affected_credits_df.select(APPLICANT_KEY).distinct()
    features.upsert(
        new_block.frame,
        [APPLICANT_KEY],
        affected_applicants_df.join(credit_holders_df, APPLICANT_KEY, "left_anti"),
        metadata,
    )
    credits.upsert(merge.changed_credits(), [BUREAU_CREDIT_KEY])
    return features.read()


def _fit_bureau_vocabularies(
    credits: DataFrame, balances: DataFrame, settings: FeatureSettings
) -> list[Vocabulary]:
    encoding = fit_history_encoding(
        {"bureau": credits, "bureau_balance": balances}, settings
    )
    return [encoding.vocabulary("bureau"), encoding.vocabulary("bureau_balance")]


def _backfill_share_columns(stored_df: DataFrame, new_block: Block) -> DataFrame:
    """Backfill new share columns so the stored features match the schema of ``new_block``.

    New levels never occur in stored data, so their share is 0, or NULL for balance statuses when
    the applicant has no monthly balances.
    """
    defaults = {
        "bureau": "0D",
        "bureau_balance": "if(buro_months_balance_size_sum > 0, 0D, NULL)",
    }
    existing_columns = set(stored_df.columns)
    new_columns = {
        name: defaults[table]
        for (table, _column), names in new_block.level_features.items()
        for name in names
        if name not in existing_columns
    }
    return project(with_columns(stored_df, new_columns), new_block.frame.columns)
