"""Jobs that fit models, save them with their reports under ``output``, and return their scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import PRODUCT_CROSSWALK
from riskloom.functions.risk import is_distressed
from riskloom.functions.sqltext import literal
from riskloom.models import loan_scoring, risk_outlook, themes
from riskloom.models.clusters import cluster_borrowers
from riskloom.models.forecast import forecast_complaints
from riskloom.models.intensity import excess_intensity
from riskloom.models.risk_factors import risk_factor_coefficients
from riskloom.operators.conform import where_derived
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import run_concurrently, ensure_min_partitions
from riskloom.runtime.scratch import resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tables import save_table, write_and_read_table

# Default train/test cutoff: models are trained on loans issued before this date and evaluated on the rest.
TRAINING_END = date(2024, 1, 1)


def risk_driver_model(spark: SparkSession, source: Source) -> DataFrame:
    """Jointly estimate coefficients for borrower behaviour and the macro series as predictors of high risk."""
    datasets = Datasets(spark, source)
    return risk_factor_coefficients(
        *run_concurrently(spark, datasets.tallies, datasets.macro_context)
    )


def complaint_excess_intensity(spark: SparkSession, source: Source) -> DataFrame:
    """Find (state, product, month) groups with more complaints than their baseline and month effect predict."""
    return excess_intensity(Datasets(spark, source).complaints())


def borrower_clusters(
    spark: SparkSession, source: Source, output: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster borrowers to cross-check the rule-based bands. Saves the cluster centroids and sizes."""
    clustering = cluster_borrowers(Datasets(spark, source).loans(), clusters)
    save_table(
        clustering.centres,
        resolve_output_dir(spark, output),
        "borrower_cluster_centres",
    )
    return clustering.assignments


def loan_trouble_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    training_end: date = TRAINING_END,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a distress classifier on loans issued before ``training_end`` and score the newer loans.

    Saves the model and a report comparing its ROC AUC with a grade-only baseline.
    """
    location = resolve_output_dir(spark, output)
    loans = (
        Datasets(spark, source)
        .loans_with_macro()
        .withColumn("troubled", is_distressed().cast("int"))
    )
    train_df, test_df = _train_test_split(loans, "troubled", training_end)
    store = ModelStore(spark, f"{location}/loan_trouble_model")
    model = (
        store.load()
        if reuse_model
        else store.save(loan_scoring.fit_distress_model(train_df))
    )
    predictions = loan_scoring.score_distress(model, test_df).select(
        "row_id", "troubled", "trouble_probability", "grade_score"
    )
    scores = write_and_read_table(predictions, location, "loan_trouble_scores")
    save_table(loan_scoring.compute_roc_auc(scores), location, "loan_trouble_quality")
    return scores.drop("grade_score")


def interest_rate_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    training_end: date = TRAINING_END,
    reuse_model: bool = False,
) -> DataFrame:
    """Train an interest rate model on older loans, save it, and return predictions and residuals for newer loans."""
    train_df, test_df = _train_test_split(
        Datasets(spark, source).loans_with_macro(), "interest_rate", training_end
    )
    store = ModelStore(
        spark, f"{resolve_output_dir(spark, output)}/interest_rate_model"
    )
    model = (
        store.load()
        if reuse_model
        else store.save(loan_scoring.fit_rate_model(train_df))
    )
    return loan_scoring.score_rate(model, test_df).select(
        "row_id", "interest_rate", "predicted_rate", "residual"
    )


def complaint_volume_forecast(
    spark: SparkSession, source: Source, horizon: int = 3, held_out: int = 3
) -> DataFrame:
    """Forecast complaints per product ``horizon`` months ahead, backtesting on the last complete months.

    Set ``held_out`` to 0 to forecast future months instead.
    """
    return forecast_complaints(
        Datasets(spark, source).fact_complaints_by_product_month(), horizon, held_out
    )


def early_warning_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict next month's high-risk rate for each loan purpose.

    Saves a report of prediction error with and without the complaint signal to measure its contribution.
    """
    datasets = Datasets(spark, source)
    inputs = run_concurrently(
        spark,
        datasets.tallies,
        datasets.fact_complaints_by_product_month,
        lambda: datasets.raw(PRODUCT_CROSSWALK),
        datasets.macro_context,
    )
    predictions = risk_outlook.predict_high_risk_rates(*inputs, training_end)
    save_table(
        risk_outlook.compute_prediction_errors(predictions),
        resolve_output_dir(spark, output),
        "early_warning_errors",
    )
    return predictions.select(
        "loan_purpose", "month_start", "loan_count", "high_risk_rate", "predicted_rate"
    )


def complaint_narrative_themes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_themes: int = 8,
    reuse_model: bool = False,
) -> DataFrame:
    """Fit a topic model to complaint narratives and return monthly topic shares per product.

    Topic IDs are not stable across fits, so reuse the saved model to compare runs.
    """
    narratives = ensure_min_partitions(
        themes.narratives(Datasets(spark, source).complaints())
    )
    store = ModelStore(spark, f"{resolve_output_dir(spark, output)}/narrative_themes")
    model = (
        store.load()
        if reuse_model
        else store.save(themes.fit_topic_model(narratives, n_themes))
    )
    return themes.monthly_topic_shares(model, narratives)


def _train_test_split(
    loans: DataFrame, label_column: str, training_end: date
) -> tuple[DataFrame, DataFrame]:
    """Return labelled loans issued before the cutoff and all loans issued on or after it. Drops undated loans."""
    cutoff = literal(training_end)
    train_df = where_derived(
        loans, f"issue_month_start < {cutoff} AND {label_column} IS NOT NULL"
    )
    return train_df, where_derived(loans, f"issue_month_start >= {cutoff}")
