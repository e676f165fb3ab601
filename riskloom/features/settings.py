"""Job-level settings for reading inputs and building features."""

from __future__ import annotations

from dataclasses import dataclass

from riskloom.operators.encoding import MAX_LEVELS


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for reading, encoding and aggregating the source tables."""

    # Whether quoted CSV fields may contain line breaks. Multiline files are not splittable.
    multi_line: bool = False
    # Whether missing values get their own indicator column.
    application_missing_level: bool = False
    history_missing_level: bool = True
    # Per-block overrides. ``None`` falls back to ``history_missing_level``.
    bureau_missing_level: bool | None = None
    previous_missing_level: bool | None = None
    pos_cash_missing_level: bool | None = None
    credit_card_missing_level: bool | None = None
    # Use five age bands instead of only distinguishing known from unknown ages.
    true_age_bands: bool = False
    # Maximum categorical levels across all tables. Each becomes a column, so more is an error.
    max_levels: int = MAX_LEVELS
    # Whether to repartition payments and monthly card balances by applicant before aggregating.
    # This reduces shuffle for large tables stored in time order and does not affect results.
    # When disabled, the full feature build profiles each table and repartitions it if beneficial.
    gather_histories: bool = False

    def missing_level(self, history_table: str) -> bool:
        """Return whether this history table's block encodes missing values as a level."""
        override = {
            "bureau": self.bureau_missing_level,
            "bureau_balance": self.bureau_missing_level,
            "previous_application": self.previous_missing_level,
            "pos_cash_balance": self.pos_cash_missing_level,
            "credit_card_balance": self.credit_card_missing_level,
        }.get(history_table)
        return self.history_missing_level if override is None else override
