"""Exploratory data analysis of the application data: summary tables for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.categories import (
    category_drift,
    count_categories,
    frequencies_by_label,
    label_rates,
    rank_frequencies,
)
from riskloom.operators.distributions import DEFAULT_BINS, Distributions
from riskloom.operators.joins import LookupTable
from riskloom.operators.profile import (
    infer_column_roles,
    columns_with_role,
    count_distinct_values,
    count_missing_values,
    override_roles,
)
from riskloom.plans.inputs import read_labelled_columns
from riskloom.runtime import (
    checkpoint_frame,
    map_concurrently,
    run_concurrently,
    create_local_frame,
)
from riskloom.sources.schemas import APPLICANT_KEY, LABEL
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import is_csv, read_path, read_table, read_tables

PAYMENT_COLUMNS = (
    "amt_instalment",
    "amt_payment",
    "days_instalment",
    "days_entry_payment",
)


def overview(frame: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Return each column's role and distinct and missing value counts, plus the table shape."""
    tables = {"table": frame}
    roles_df = create_local_frame(
        frame.sparkSession, roles.items(), "column_name string, role string"
    )
    column_stats = count_missing_values(tables).join(
        count_distinct_values(tables), "column_name"
    )
    return column_stats.join(roles_df, "column_name").selectExpr(
        "column_name",
        "role",
        "total_rows",
        f"{len(roles)} AS total_columns",
        "distinct_count",
        "missing_count",
        "missing_percent",
    )


def profile_table(
    spark: SparkSession,
    source: DataFrame | str,
    label: str,
    key: str,
    output_dir: str | None = None,
    categorical: Sequence[str] | None = None,
    numeric: Sequence[str] | None = None,
    bins: int = DEFAULT_BINS,
    multi_line: bool = False,
) -> DataFrame:
    """Profile a table overall and by label, write each report section and return the overview.

    ``source`` is a DataFrame or a path to a Parquet table or a CSV with a header. For paths, column
    names are case-insensitive. ``categorical`` and ``numeric`` list all columns of that role; by
    default, roles are inferred from names and types. ``bins`` is the number of histogram bins.
    """
    role_overrides = {"categorical": categorical, "numeric": numeric}
    if not isinstance(source, DataFrame):
        is_csv_source = is_csv(source)
        source = read_path(spark, source, multi_line=multi_line)
        # Every section scans the table, so checkpoint CSV input to parse it only once.
        source = checkpoint_frame(source) if is_csv_source else source
        label, key = label.lower(), key.lower()
        role_overrides = {
            role: names and list(map(str.lower, names))
            for role, names in role_overrides.items()
        }
    roles = override_roles(
        infer_column_roles(source, ignore=[label, key]), role_overrides
    )
    categorical_cols = columns_with_role(roles, "categorical")
    numeric_cols = columns_with_role(roles, "numeric")
    overall = Distributions(source, numeric_cols)
    by_label = Distributions(source, numeric_cols, by=label)
    counts, *_precomputed_moments = run_concurrently(
        spark,
        lambda: checkpoint_frame(count_categories(source, categorical_cols, label)),
        lambda: overall.moments,
        lambda: by_label.moments,
    )
    sections = {
        "overview": lambda: overview(source, roles),
        "category_frequencies": lambda: rank_frequencies(counts),
        "numeric_histograms": lambda: overall.histograms(bins),
        "kernel_density": overall.densities,
        "target_rate_by_category": lambda: label_rates(counts, label),
        "category_by_target": lambda: frequencies_by_label(counts, label),
        "numeric_by_target": by_label.medians,
        "histograms_by_target": lambda: by_label.adaptive_histograms(bins),
        "density_by_target": by_label.densities,
    }
    output = OutputFolder(spark, output_dir)
    map_concurrently(
        spark, lambda name: output[name].replace(sections[name]()), sections
    )
    return output["overview"].read()


def application_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full profile on the labelled applications and return the overview."""
    train = read_table(spark, data_dir, "application_train")
    return profile_table(spark, train, LABEL, APPLICANT_KEY, output_dir)


def application_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred role and distinct count of each application column."""
    train = read_table(spark, data_dir, "application_train")
    column_stats = overview(
        train, infer_column_roles(train, ignore=[APPLICANT_KEY, LABEL])
    )
    return column_stats.select("column_name", "role", "distinct_count")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled applications per category and rank the counts within each column."""
    return rank_frequencies(
        count_categories(*read_labelled_columns(spark, data_dir, "categorical"))
    )


def target_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, share and default rate of each categorical column's values."""
    counts = count_categories(
        *read_labelled_columns(spark, data_dir, "categorical"), LABEL
    )
    return label_rates(counts, LABEL)


def category_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid and defaulted applications per value of each categorical column."""
    counts = count_categories(
        *read_labelled_columns(spark, data_dir, "categorical"), LABEL
    )
    return frequencies_by_label(counts, LABEL)


def train_test_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category shares between train and test applications to detect drift."""
    train, columns = read_labelled_columns(spark, data_dir, "categorical")
    return category_drift(
        train, read_table(spark, data_dir, "application_test"), columns
    )


def _load_distributions(
    spark: SparkSession, data_dir: str, by: str | None = None
) -> Distributions:
    return Distributions(*read_labelled_columns(spark, data_dir, "numeric"), by)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin density histogram for each numeric application column."""
    return _load_distributions(spark, data_dir).histograms()


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) for each numeric application column."""
    return _load_distributions(spark, data_dir).densities()


def numeric_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and exact median of each numeric application column by target."""
    return _load_distributions(spark, data_dir, by=LABEL).medians()


def histograms_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a separately binned histogram per numeric application column and target class."""
    return _load_distributions(spark, data_dir, by=LABEL).adaptive_histograms()


def density_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian KDE for each numeric application column by target."""
    return _load_distributions(spark, data_dir, by=LABEL).densities()


def approx_payment_quartiles_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of past payment amounts and days by target."""
    tables = read_tables(
        spark, data_dir, ["installments_payments", "application_train"]
    )
    labels = LookupTable(
        tables["application_train"].select(APPLICANT_KEY, LABEL), [APPLICANT_KEY]
    )
    payments = labels.attach_to(tables["installments_payments"])
    return Distributions(payments, PAYMENT_COLUMNS, by=LABEL).estimated_quartiles()


def approx_payment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDEs of payment amounts and days, within 1% of exact at far lower cost."""
    payments = read_table(spark, data_dir, "installments_payments")
    return Distributions(payments, PAYMENT_COLUMNS).densities(approximate=True)
