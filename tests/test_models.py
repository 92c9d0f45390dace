"""Validate models against brute-force fits, their defining equations, and held-out data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskloom.crosscheck import load_crosscheck_sql
from riskloom.models import themes
from riskloom.models.allocation import ThemeAllocation, fit_lda
from riskloom.models.forecast import forecast_complaints
from riskloom.models.risk_outlook import build_monthly_features
from riskloom.plans import modelling
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import ensure_min_partitions
from tests.books import write_input_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_folder,
)


def split_by_issue_date(loans):
    return (
        loans[loans.issue_month_start < "2024"],
        loans[loans.issue_month_start >= "2024"],
    )


def reference_roc_auc(labels, scores):
    positive_scores, negative_scores = (
        scores[labels == label].to_numpy(float) for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize(
    "month", ["2018-01", "1990-01"], ids=["no variation", "no macro values"]
)
def test_risk_driver_model_returns_five_rows_without_unique_fit(spark, tmp_path, month):
    source = write_input_tables(
        tmp_path, loans=[{"issue_month": month, "grade": "A"}] * 3
    )
    assert modelling.risk_driver_model(spark, source).count() == 5


def make_slow_converging_series():
    """Generate series that overlap by only one month, so plain iterative proportional fitting converges slowly."""
    rng = random.Random(0)
    return [
        {
            "complaint_id": 1,
            "state": f"S{offset}",
            "product": "X",
            "date_received": f"{m % 12 + 1}/1/{20 + m // 12}",
        }
        for offset in (*range(14), 30)
        for m in (offset, offset + 1)
        for _ in range(rng.choice([1, 3, 40]))
    ]


@pytest.mark.parametrize("sparse", [False, True], ids=["odd rows", "staircase"])
def test_expected_counts_are_log_linear_and_preserve_marginal_totals(
    spark, odd_book, tmp_path, sparse
):
    source = (
        write_input_tables(tmp_path, complaints=make_slow_converging_series())
        if sparse
        else odd_book
    )
    result_df = modelling.complaint_excess_intensity(spark, source)
    reportable = (
        connect_duckdb(source)
        .sql(load_crosscheck_sql("counted_complaints"))
        .filter("state || product IS NOT NULL")
    )
    observed_counts = reportable.aggregate(
        "state, product, month_start, count(*)"
    ).fetchall()
    assert_same_rows(
        result_df.drop("expected_count", "intensity").collect(), observed_counts
    )

    cells = result_df.toPandas()
    for margin in (["state", "product"], ["month_start"]):
        totals = cells.groupby(margin)[["complaints_count", "expected_count"]].sum()
        assert totals.expected_count.to_numpy() == pytest.approx(
            totals.complaints_count.to_numpy(), rel=1e-9
        )
    factors = pd.DataFrame(
        {"series": cells.state + "/" + cells["product"], "month": cells.month_start}
    )
    design_matrix = pd.get_dummies(factors).to_numpy(float)
    log_counts = np.log(cells.expected_count.to_numpy())
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_counts)[
        0
    ] == pytest.approx(log_counts, abs=1e-9)


@pytest.mark.parametrize(
    ("ratios", "clusters"),
    [
        ([], 0),
        ([5.0] * 3, 1),
        ([1.0, 1.0, 9.0], 2),
        ([1.0, 1.001, 1.002, 1.002, 90.0], 4),
    ],
)
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(
    spark, tmp_path, ratios, clusters
):
    loans = [
        {"annual_income": 1e4, "emp_length": 2.0, "debt_to_income": ratio}
        for ratio in (*ratios, -1.0)
    ]
    labels = [
        label
        for _, label in collect_sorted_rows(
            modelling.borrower_clusters(
                spark, write_input_tables(tmp_path, loans=loans)
            )
        )
    ]
    assert (
        set(labels) == set(range(clusters))
        and len(set(zip(ratios, labels, strict=True))) == clusters
    )


def test_interest_rate_model_is_robust_to_outliers(spark, tmp_path):
    loans = [
        {
            "issue_month": month,
            "sub_grade": f"{grade}3",
            "interest_rate": 100.0 if i == 0 else 5.0 + 3 * grade_index,
        }
        for month in ("2023-01", "2024-01")
        for grade_index, grade in enumerate("ABCD")
        for i in range(10)
    ]
    predictions = modelling.interest_rate_model(
        spark, write_input_tables(tmp_path, loans=loans)
    ).toPandas()
    assert predictions.residual[predictions.interest_rate < 100].abs().max() < 0.05


@pytest.mark.parametrize(
    ("job", "priors"),
    [
        (modelling.loan_trouble_model, (0.03, 0.2)),
        (modelling.interest_rate_model, (5.7, 17.6)),
    ],
)
def test_model_without_training_rows_warns_and_predicts_prior(
    spark, tmp_path, caplog, job, priors
):
    source = write_input_tables(
        tmp_path,
        loans=[
            {"issue_month": "2024-01", "sub_grade": "A1"},
            {"issue_month": "2025-01"},
        ],
    )
    for reuse_model in (False, True):
        predictions_df = job(
            spark, source, str(tmp_path / "out"), reuse_model=reuse_model
        )
        assert [row[2] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
            priors
        )
    assert "no rows to train on" in caplog.text


@pytest.mark.parametrize(
    "job", [modelling.loan_trouble_model, modelling.interest_rate_model]
)
def test_model_handles_single_training_row(spark, tmp_path, job):
    loans = [
        {"issue_month": month, "interest_rate": 9.0, "loan_status": "Current"}
        for month in ("2023-01", "2024-01")
    ]
    assert [
        row[2] is not None
        for row in job(spark, write_input_tables(tmp_path, loans=loans)).collect()
    ] == [True]


def test_forecast_error_is_within_tolerance_of_yearly_mean_baseline(spark):
    source = str(get_sample_folder("sf0.01"))
    fact = (
        connect_duckdb(source)
        .sql(load_crosscheck_sql("fact_complaints_by_product_month"))
        .df()
    )
    forecast = modelling.complaint_volume_forecast(spark, source).toPandas()
    forecast_start = fact.month_start.max() - pd.DateOffset(months=3)
    history = fact[
        fact.month_start.between(
            forecast_start - pd.DateOffset(months=12), forecast_start, "left"
        )
    ]
    baseline = history.groupby("product").complaints_count.mean()
    assert sorted(forecast["product"]) == sorted([*baseline.index] * 3)
    error = (forecast.forecast_count - forecast.actual_count).abs().sum()
    assert (
        error
        <= 1.1 * (forecast["product"].map(baseline) - forecast.actual_count).abs().sum()
    )


def test_forecast_history_excludes_target_and_old_months(spark):
    counts = {
        (2019, 12): 999,
        (2020, 10): 31,
        (2020, 11): 30,
        (2021, 1): 999,
        (2021, 4): 999,
    }
    rows = [(date(*month, 1), "X", n) for month, n in counts.items()] + [
        (date(2021, 2, 1), "New", 5)
    ]
    fact_df = spark.createDataFrame(
        rows, "month_start date, product string, complaints_count long"
    )
    expected = [
        (date(2021, 1, 1), 999, 31.0),
        (date(2021, 2, 1), None, 28.0),
        (date(2021, 3, 1), None, 31.0),
    ]
    assert_same_rows(
        forecast_complaints(fact_df).collect(), [("X", *row) for row in expected]
    )
    future_df = forecast_complaints(fact_df, horizon=2, held_out=0).select(
        "product", "month_start"
    )
    assert collect_sorted_rows(future_df) == [
        (product, date(2021, month, 1)) for product in ("New", "X") for month in (4, 5)
    ]


def test_outlook_features_do_not_leak_current_or_future_months(spark, small_book):
    datasets = Datasets(spark, small_book)
    cutoff = "DATE'2024-06-01'"
    crosswalk_df = spark.read.parquet(f"{small_book}/product_crosswalk.parquet")
    loan_totals_df = datasets.tallies()
    by_product_df = datasets.fact_complaints_by_product_month()
    macro_df = datasets.macro_context()

    def perturb_from_cutoff(df, column):
        return df.selectExpr(
            f"* EXCEPT ({column})",
            f"IF(month_start >= {cutoff}, 1, {column}) AS {column}",
        )

    def collect_features(*inputs):
        return (
            build_monthly_features(*inputs)
            .where(f"month_start <= {cutoff}")
            .drop("high_risk_rate")
            .collect()
        )

    perturbed_features = collect_features(
        perturb_from_cutoff(loan_totals_df, "high_risk_loans"),
        perturb_from_cutoff(by_product_df, "complaints_count"),
        crosswalk_df,
        perturb_from_cutoff(macro_df, "unemployment_rate"),
    )
    assert_same_rows(
        perturbed_features,
        collect_features(loan_totals_df, by_product_df, crosswalk_df, macro_df),
    )


def test_topic_model_separates_products_in_held_out_month(spark):
    # Synthetic narratives: each product samples words from its own vocabulary.
    vocabularies = {
        "hardship": [
            "job",
            "illness",
            "hospital",
            "savings",
            "eviction",
            "arrears",
            "relief",
            "income",
        ],
        "fraud": [
            "stolen",
            "identity",
            "stranger",
            "forged",
            "password",
            "theft",
            "scam",
            "police",
        ],
    }
    rng = random.Random(0)
    rows = [
        (
            date(2020, month, 1),
            product,
            f"The XXXX {' and '.join(rng.sample(words, 4))}!",
        )
        for month in (1, 2)
        for product, words in vocabularies.items()
        for _ in range(200)
    ] + [(date(2020, 2, 1), "fraud", "🙂")]
    narratives_df = spark.createDataFrame(
        rows, "date_received date, product string, complaint_narrative string"
    )
    model = themes.fit_topic_model(
        narratives_df.where("month(date_received) = 1"), themes=2, max_word_share=0.5
    )
    held_out_df = narratives_df.where("month(date_received) = 2").withColumn(
        "complaint_id", F.lit(1)
    )
    shares_df = themes.monthly_topic_shares(model, held_out_df)
    dominant_topics = shares_df.where("theme_share > 0.8").collect()
    assert all(
        set(row.theme_terms.split()) == set(vocabularies[row.product])
        for row in dominant_topics
    )
    assert [row.leading_narratives for row in dominant_topics] == [200, 200]


def test_topic_shares_cover_all_narratives_and_are_reproducible_from_saved_model(
    spark, odd_book, tmp_path
):
    fitted_df = modelling.complaint_narrative_themes(spark, odd_book, str(tmp_path))
    reused_df = modelling.complaint_narrative_themes(
        spark, odd_book, str(tmp_path), reuse_model=True
    )
    assert_same_rows(reused_df.collect(), fitted_df.collect())
    shares = fitted_df.toPandas()
    reportable = (
        connect_duckdb(odd_book).sql(load_crosscheck_sql("counted_complaints")).df()
    )
    assert set(shares.groupby("theme_id").narratives.sum()) == {
        reportable.complaint_narrative.count()
    }
    assert shares.dropna().groupby(
        ["month_start", "product"]
    ).theme_share.sum().to_numpy() == pytest.approx(1)


def test_topic_model_finds_hardship_topic_in_sample_complaints(spark):
    narratives_df = themes.narratives(
        Datasets(spark, str(get_sample_folder("sf0.01"))).complaints()
    )
    phrase = F.regexp_extract(
        "complaint_narrative", "hardship|lost my job|fell behind", 0
    )
    by_phrase_df = narratives_df.withColumns(
        {"product": phrase, "date_received": F.lit(date(2020, 1, 1))}
    )
    shares = themes.monthly_topic_shares(
        themes.fit_topic_model(ensure_min_partitions(narratives_df)), by_phrase_df
    ).toPandas()
    shares = shares.pivot(index="theme_id", columns="product", values="theme_share")
    (topic_id,) = set(shares.drop(columns="").idxmax())
    assert (
        shares.drop(columns="").loc[topic_id].min() > 0.6
        and shares.loc[topic_id, ""] < 0.25
    )


def make_word_sets(spark, num_documents):
    """Generate documents of 0 to 39 words, each drawn mostly from one third of a 90-word vocabulary."""
    rng = random.Random(0)
    word_sets = [
        {
            rng.randrange(90) if rng.random() < 0.2 else rng.randrange(30) + i % 3 * 30
            for _ in range(i % 40)
        }
        for i in range(num_documents)
    ]
    return word_sets, spark.createDataFrame(
        [(Vectors.sparse(90, dict.fromkeys(words, 1)),) for words in word_sets],
        ["counts"],
    )


def test_vectorised_topic_inference_matches_mllib(spark):
    _, documents_df = make_word_sets(spark, 300)
    model = LDA(
        featuresCol="counts",
        k=3,
        maxIter=8,
        subsamplingRate=1,
        optimizeDocConcentration=False,
        seed=0,
    )
    model = model.setLearningOffset(0.01).setLearningDecay(0.01).fit(documents_df)
    rows = (
        ThemeAllocation.of(model.topicsMatrix().toArray())
        .transform(model.transform(documents_df))
        .collect()
    )
    assert len(rows) == 300
    for row in rows:
        assert row.theme_weights.toArray() == pytest.approx(
            row.topicDistribution.toArray(), abs=0.005
        )


def test_lda_counts_each_token_once_regardless_of_partitioning(spark):
    word_sets, documents_df = make_word_sets(spark, 300)
    single_partition_topics, multi_partition_topics = (
        fit_lda(documents_df.repartition(n), 90, 3, 4, 0.005).topics for n in (1, 5)
    )
    assert single_partition_topics.sum(axis=1) == pytest.approx(
        [sum(w in words for words in word_sets) + 0.015 for w in range(90)], rel=1e-4
    )
    assert multi_partition_topics == pytest.approx(single_partition_topics, abs=0.01)


def test_topic_inference_handles_document_with_full_vocabulary(spark):
    topics = np.repeat([[9.0, 0.005], [0.005, 9.0]], [15_000, 45_000], axis=0)
    document_df = spark.createDataFrame(
        [(Vectors.sparse(60_000, dict.fromkeys(range(60_000), 1)),)], ["counts"]
    )
    weights = ThemeAllocation.of(topics).transform(document_df).first().theme_weights
    assert weights.toArray() == pytest.approx([0.25, 0.75], abs=1e-4)


def test_training_includes_narratives_without_id_or_date(spark, tmp_path):
    # Synthetic single-word narratives.
    complaints = [{"complaint_narrative": f"word{letter}"} for letter in "abcdefg"]
    complaints.append(
        {"complaint_narrative": "counted", "complaint_id": 1, "date_received": "1/1/20"}
    )
    shares_df = modelling.complaint_narrative_themes(
        spark, write_input_tables(tmp_path, complaints=complaints), n_themes=2
    )
    first, second = shares_df.collect()
    assert (
        len({*first.theme_terms.split(), *second.theme_terms.split()}) == 8
        and first.narratives == 1
    )


@pytest.mark.parametrize("narrative", [None, "the 1"])
def test_empty_vocabulary_yields_no_topics(spark, tmp_path, narrative):
    complaints = [
        {"complaint_id": 1, "date_received": "1/1/20", "complaint_narrative": narrative}
    ]
    shares_df = modelling.complaint_narrative_themes(
        spark, write_input_tables(tmp_path, complaints=complaints)
    )
    assert "theme_share" in shares_df.columns and not shares_df.collect()
