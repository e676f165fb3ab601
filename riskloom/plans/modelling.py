"""Jobs that train, compare and apply credit default models.

By default, each fold trains for up to 10,000 rounds and stops early after 200 without improvement.
Set a low ``round_cap`` in the ``boosting`` settings to smoke-test the data and pipeline.
"""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.features.application import SOURCE, filter_eligible
from riskloom.features.encoding import fit_encoding
from riskloom.features.settings import FeatureSettings
from riskloom.features.table import (
    FeatureTable,
    encode_applications,
    build_history_blocks,
    prefilter_history_tables,
    save_history_blocks,
)
from riskloom.models import cross_validation
from riskloom.models.boosting import BoostingSettings, fit_fold
from riskloom.models.cross_validation import CrossValidation
from riskloom.models.experiments import (
    compare_feature_sets,
    draw_candidates,
    search_settings,
)
from riskloom.models.scorer import Scorer
from riskloom.models.training_set import FoldSettings, TrainingSet
from riskloom.operators.folds import FOLD
from riskloom.operators.rows import union_tagged
from riskloom.plans.inputs import (
    read_feature_inputs,
    read_feature_table,
    repartition_for_rollup,
)
from riskloom.sources.files import qualify_path, join_path
from riskloom.sources.schemas import APPLICANT_KEY, HISTORY_TABLES, LABEL
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table

# Maps each history block to the feature set that combines it with the application features.
HISTORY_FEATURE_SETS = {
    "bureau_features": "bureau",
    "previous_application_features": "previous",
    "pos_cash_features": "pos_cash",
    "installment_features": "installments",
    "credit_card_features": "credit_card",
}


def write_score_file(
    scores_df: DataFrame, score: str, output: OutputFolder
) -> DataFrame:
    """Write scores as CSV with the header ``SK_ID_CURR,TARGET`` and read the file back."""
    return output["scores"].replace_as_csv(
        scores_df.selectExpr(APPLICANT_KEY, f"{score} AS {LABEL}")
    )


def credit_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    row_cap: int | None = None,
    stratified: bool = False,
    resume: bool = False,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build features, cross-validate and predict each new application's probability of default.

    Writes the ``scores`` file, ``block_shapes``, ``auc``, ``learning_curves``, ``importances`` and
    ``top_features`` to the output directory. Setting ``row_cap`` runs on only the first rows of
    each input and skips the score file. With ``resume``, an interrupted run in that directory is
    continued rather than overwritten, provided its input directory and settings match.
    """
    output = OutputFolder(spark, output_dir)
    fold_settings = FoldSettings(folds, stratified=stratified)
    _run_with_reports(
        data_dir, output, fold_settings, boosting, features, row_cap, resume
    )
    scores_df = output["mean_scores"].read()
    if row_cap is not None:
        return scores_df.withColumnRenamed("mean_score", LABEL)
    return write_score_file(scores_df, "mean_score", output)


def _run_with_reports(
    data_dir: str,
    output: OutputFolder,
    folds: FoldSettings,
    boosting: BoostingSettings,
    features: FeatureSettings,
    row_cap: int | None = None,
    resume: bool = False,
) -> CrossValidation:
    """Start or resume cross-validation, fit all folds, and save the block shapes and reports."""
    spark = output.spark
    fingerprint = _input_fingerprint(spark, data_dir, features, row_cap)
    settings = folds, boosting, fingerprint
    if resume and output["training_set"].exists():
        run = CrossValidation.resume(output, *settings)
    else:
        table = read_feature_table(spark, data_dir, features, row_cap)
        with table.reporting_shapes(output["block_shapes"]):
            run = CrossValidation.start(output, table, *settings)
    run.fit().store_reports()
    return run


def _input_fingerprint(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSettings,
    row_cap: int | None = None,
) -> dict[str, object]:
    """Return the input settings that, along with the model settings, must match to resume a run."""
    return {
        "location": qualify_path(spark, data_dir),
        "row_cap": row_cap,
        **asdict(features),
    }


def _init_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    folds: FoldSettings,
    boosting: BoostingSettings,
    features: FeatureSettings,
) -> CrossValidation:
    """Initialise cross-validation on the full feature table without fitting any folds."""
    table = read_feature_table(spark, data_dir, features)
    fingerprint = _input_fingerprint(spark, data_dir, features)
    return CrossValidation.start(
        OutputFolder(spark, output_dir), table, folds, boosting, fingerprint
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    stratified: bool = False,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the out-of-fold score for each labelled application and save the reports."""
    fold_settings = FoldSettings(folds, stratified=stratified)
    run = _init_run(
        spark, data_dir, output_dir, fold_settings, boosting, features
    ).fit()
    run.store_reports()
    return run.out_of_fold_scores().drop("attempt")


def cross_validate_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_folds: int = 4,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Fit ``first_folds`` folds, then resume cross-validation using only the saved state."""
    initial_run = _init_run(
        spark, data_dir, output_dir, FoldSettings(), boosting, features
    )
    initial_run.fit(range(1, first_folds + 1))
    fingerprint = _input_fingerprint(spark, data_dir, features)
    resumed_run = CrossValidation.resume(
        initial_run.output, FoldSettings(), boosting, fingerprint
    )
    return resumed_run.fit().out_of_fold_scores()


def stratified_cross_validated_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the AUC for each stratified fold, with the pooled out-of-fold AUC as fold 0."""
    fold_settings = FoldSettings(folds, stratified=True)
    return (
        _init_run(spark, data_dir, output_dir, fold_settings, boosting, features)
        .fit()
        .auc_by_fold()
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return each fold's training and validation AUC per boosting round, and its best round."""
    boosting = replace(boosting, report_every=1)
    run = _init_run(
        spark, data_dir, output_dir, FoldSettings(folds), boosting, features
    ).fit()
    return run.learning_curves()


def fold_mean_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the per-fold scores and their mean for each unlabelled application."""
    run = _init_run(
        spark, data_dir, output_dir, FoldSettings(folds), boosting, features
    ).fit()
    return run.unlabelled_scores().join(run.mean_scores(), APPLICANT_KEY)


def importance_by_fold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the split-count feature importances of each fold's model."""
    run = _init_run(
        spark, data_dir, output_dir, FoldSettings(folds), boosting, features
    ).fit()
    return run.importances()


def top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the top 100 features by split count across folds, with their per-fold counts."""
    importances_df = importance_by_fold(
        spark, data_dir, output_dir, folds, boosting, features
    )
    return cross_validation.top_features(importances_df)


def kfold_assignment(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Randomly assign eligible labelled applications to reproducible, equal-sized folds."""
    return FoldSettings(folds).assign(
        filter_eligible(read_table(spark, data_dir, "application_train"))
    )


def stratified_kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Randomly assign eligible labelled applications to folds that preserve the default rate."""
    train_df = filter_eligible(read_table(spark, data_dir, "application_train"))
    return FoldSettings(folds, stratified=True).assign(train_df)


def boosted_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Fit one model and score its training rows and held-out fold 1 to check for overfitting."""
    output = OutputFolder(spark, output_dir)
    table = read_feature_table(spark, data_dir, features)
    with TrainingSet.create(
        output["training_set"], table, FoldSettings()
    ).vectors() as vectors_df:
        fit_result = fit_fold(vectors_df, 1, boosting)
        scores_df = fit_result.booster.with_score(vectors_df, "score").selectExpr(
            APPLICANT_KEY, LABEL, f"if({FOLD} = 1, 'valid', 'train') AS role", "score"
        )
        return output["holdout_scores"].replace(scores_df, fit_result.best._asdict())


def history_block_gains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Measure each history block's validation AUC gain over the application features alone."""
    table = read_feature_table(spark, data_dir, features)
    baseline_features = table.applications.feature_names
    feature_sets = {
        "application": baseline_features,
        **{
            HISTORY_FEATURE_SETS[block.name]: baseline_features + block.feature_names
            for block in table.histories
        },
        "all": table.feature_names,
    }
    training_set = TrainingSet.create(
        OutputFolder(spark, output_dir)["training_set"], table, FoldSettings()
    )
    return compare_feature_sets(training_set, feature_sets, boosting)


def boosting_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    candidates: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Rank the current boosting settings and random alternatives by cross-validated AUC.

    The ranking is saved as ``candidates``. Its metadata holds the full settings of every
    candidate, plus the best settings, which ``score_with_tuned_settings`` loads.
    """
    output = OutputFolder(spark, output_dir)
    table = read_feature_table(spark, data_dir, features)
    fold_settings = FoldSettings(folds, stratified=True)
    candidate_settings = draw_candidates(boosting, candidates)
    ranking_df = search_settings(
        TrainingSet.create(output["training_set"], table, fold_settings),
        candidate_settings,
    )
    best_settings = candidate_settings[
        ranking_df.filter("is_best").first().candidate - 1
    ]
    metadata = {
        "settings": list(map(asdict, candidate_settings)),
        "winner": asdict(best_settings),
    }
    return output["candidates"].replace(ranking_df, metadata)


def score_with_tuned_settings(
    spark: SparkSession,
    data_dir: str,
    search_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    stratified: bool = True,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run the scoring pipeline with the best settings from the search in ``search_dir``.

    Writes the same reports and score file as ``credit_scoring_run``. Returns one row per
    application: labelled rows have their fold and out-of-fold score, and unlabelled rows have the
    mean score of all models. Each row also includes the main hyperparameters and feature count.
    """
    best_settings = BoostingSettings(
        **OutputFolder(spark, search_dir)["candidates"].notes()["winner"]
    )
    output = OutputFolder(spark, output_dir)
    fold_settings = FoldSettings(folds, stratified=stratified)
    run = _run_with_reports(data_dir, output, fold_settings, best_settings, features)
    test_scores_df = (
        output["mean_scores"].read().withColumnRenamed("mean_score", "score")
    )
    write_score_file(test_scores_df, "score", output)
    scores_df = union_tagged(
        {"train": run.out_of_fold_scores(), "test": test_scores_df}, SOURCE
    )
    return scores_df.select(
        *(SOURCE, APPLICANT_KEY, LABEL, FOLD, "score"),
        lit(float(best_settings.learning_rate)).alias("learning_rate"),
        lit(best_settings.max_depth).alias("max_depth"),
        lit(best_settings.round_cap).alias("round_cap"),
        lit(len(run.training_set.feature_names)).alias("feature_count"),
    )


def tuned_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    stratified: bool = True,
    search_folds: int = 5,
    candidates: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(application_missing_level=True),
) -> DataFrame:
    """Run ``boosting_parameter_search``, then ``score_with_tuned_settings`` on its saved results.

    Unlike the other jobs, this one adds an indicator for missing application categories by default.
    """
    output_path = OutputFolder(spark, output_dir).path
    search_dir = join_path(output_path, "search")
    boosting_parameter_search(
        spark, data_dir, search_dir, search_folds, candidates, boosting, features
    )
    return score_with_tuned_settings(
        spark, data_dir, search_dir, output_path, folds, stratified, features
    )


def train_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    folds: int = 10,
    stratified: bool = False,
    history_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Train one model per fold on labelled applications only and save them for later scoring.

    Returns a DataFrame listing the saved models. If ``history_dir`` is set, the history blocks are
    saved there for use by streaming scoring jobs.
    """
    tables = read_feature_inputs(
        spark, data_dir, ["application_train", *HISTORY_TABLES], features
    )
    applications_df = union_tagged({"train": tables["application_train"]}, SOURCE)
    encoding = fit_encoding(applications_df, tables, features)
    history_blocks = build_history_blocks(
        repartition_for_rollup(tables, features), encoding
    )
    if history_dir:
        history_blocks = save_history_blocks(
            history_blocks, OutputFolder(spark, history_dir)
        )
    table = FeatureTable(encode_applications(applications_df, encoding), history_blocks)
    model_output = OutputFolder(spark, model_dir)
    fold_settings = FoldSettings(folds, stratified=stratified)
    training_set = TrainingSet.create(
        model_output["training_set"], table, fold_settings
    )
    return Scorer.train(training_set, encoding, boosting).save(model_output)


def score_new_applications(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Score the unlabelled applications with saved models and write the ``scores`` file.

    No labels are read and nothing is fitted. ``unseen_count`` is the number of an application's
    categorical values not seen in training. The encoding saved with the models is always used,
    regardless of the encoding options in ``features``.
    """
    tables = read_feature_inputs(
        spark, data_dir, ["application_test", *HISTORY_TABLES], features
    )
    scorer = Scorer.load(OutputFolder(spark, model_dir))
    output = OutputFolder(spark, output_dir)
    applications_df = tables["application_test"]
    history_blocks = build_history_blocks(
        prefilter_history_tables(tables, applications_df), scorer.encoding
    )
    scores_df = scorer.score(applications_df, history_blocks)
    unseen_df = scorer.unseen_categories(applications_df)
    saved_df = output["scored_applications"].replace(
        scores_df.join(unseen_df, APPLICANT_KEY)
    )
    write_score_file(saved_df, "score", output)
    return saved_df


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run ``train_models``, then ``score_new_applications`` using only the saved artifacts."""
    output_path = OutputFolder(spark, output_dir).path
    train_models(
        spark, data_dir, output_path, folds, boosting=boosting, features=features
    )
    return score_new_applications(spark, data_dir, output_path, output_path, features)
