"""Tests for cleaning rules, fact tables and views against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from riskloom.feeds import COMPLAINTS, LOANS
from riskloom.operators import complaints, dimensions, loans, macro, measures, views
from riskloom.operators.conform import decimals_to_double, standardise
from riskloom.star_schema import DIM_LOAN_PRODUCT
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL = (date(2018, month, 1) for month in range(1, 5))


def make_cleaned_loans_df(spark, schema, rows):
    """Build cleaned loans issued in January 2018 from only the given input columns."""
    indexed_rows = [
        (i, "2018-01", *(row if isinstance(row, tuple) else (row,)))
        for i, row in enumerate(rows)
    ]
    raw_df = spark.createDataFrame(
        indexed_rows, f"row_id long, issue_month string, {schema}"
    )
    return loans.clean_loans(standardise(raw_df, LOANS))


def column(df, name):
    return [row[name] for row in df.orderBy("row_id").collect()]


def make_observations_df(spark, rows):
    return spark.createDataFrame(
        rows, "dataset string, observation_date date, observed_value double"
    )


def test_standard_column_name_takes_precedence_over_alias(spark):
    df = make_cleaned_loans_df(
        spark,
        "annual_inc double, annual_income double, int_rate double",
        [(1.0, 2.0, 3.0)],
    )
    assert collect_sorted_rows(df.select("annual_income", "interest_rate")) == [
        (2.0, 3.0)
    ]


def test_numeric_term_becomes_integer_label(spark):
    assert column(
        make_cleaned_loans_df(spark, "term double", [36.0, math.nan]), "term_bucket"
    ) == ["36", None]


@pytest.mark.parametrize("kind", ["DATE", "TIMESTAMP", "TIMESTAMP_NTZ"])
def test_clean_complaints_accepts_date_and_timestamp_types(spark, kind):
    raw_df = spark.sql(f"SELECT CAST('2018-03-01 09:30:00' AS {kind}) AS date_received")
    assert (
        complaints.clean_complaints(standardise(raw_df, COMPLAINTS))
        .first()
        .date_received
        == MARCH
    )


def test_out_of_range_values_become_null(spark):
    rows = [(-0.01, -1.0), (0.0, 0.0), (100.0, 0.01), (100.01, math.nan)]
    df = make_cleaned_loans_df(spark, "interest_rate double, loan_amount double", rows)
    assert column(df, "interest_rate") == [None, 0, 100, None]
    assert column(df, "loan_amount") == [None, None, 0.01, None]


def test_grade_determines_score_risk_band_and_flag(spark):
    grades = ["A", "b", "C", " d ", "\N{NO-BREAK SPACE}G\t", "Z", None]
    df = make_cleaned_loans_df(spark, "grade string", grades)
    assert column(df, "grade") == grades
    assert column(df, "grade_score") == [1, 2, 3, 4, 7, None, None]
    assert column(df, "risk_band") == [
        "Low",
        "Low",
        "Medium",
        "High",
        "High",
        "Unknown",
        "Unknown",
    ]
    assert column(df, "high_risk_flag") == [0, 0, 0, 1, 1, 0, 0]


def test_behavioral_risk_flag_ignores_nulls_and_missing_columns(spark):
    rows = [(None, None), (23.0, 0.0), (24.0, 0.0), (None, 1.0), (math.nan, math.nan)]
    df = make_cleaned_loans_df(
        spark, "months_since_90d_late double, num_historical_failed_to_pay double", rows
    )
    assert column(df, "behavioral_risk_flag") == [0, 1, 0, 1, 0]


@pytest.mark.parametrize(
    ("incomes", "bands"),
    [
        (
            [10, 20, 20, 40, 50, 90, None],
            ["Low", "Low", "Low", "Upper-Mid", "High", "High", None],
        ),
        (
            [40_000] * 3 + [80_000, 120_000, 120_001],
            ["Low"] * 3 + ["Lower-Mid", "Upper-Mid", "High"],
        ),
        ([50_000, 0], ["Lower-Mid", None]),
        ([None], [None]),
    ],
)
def test_income_bands_use_quartiles_unless_bin_edges_repeat(spark, incomes, bands):
    assert (
        column(
            loans.with_income_band(
                make_cleaned_loans_df(spark, "annual_income long", incomes)
            ),
            "income_band",
        )
        == bands
    )


def test_loans_require_parseable_issue_month(spark):
    with pytest.raises(ValueError, match="issue_month"):
        loans.clean_loans(spark.createDataFrame([("A",)], "grade string"))
    with pytest.raises(ValueError, match="readable"):
        loans.get_loan_month_window(
            loans.clean_loans(spark.createDataFrame([("soon",)], "issue_month string"))
        )


@pytest.mark.parametrize(
    ("named", "months"), [(1, [JANUARY] * 3 + [None]), (2, [None] * 2 + [MARCH] * 2)]
)
def test_month_format_falls_back_when_parse_failures_exceed_25_percent(
    spark, named, months
):
    month_strings = ["2018-01"] * (4 - named) + ["Mar-2018"] * named
    raw_df = spark.createDataFrame(
        list(enumerate(month_strings)), "row_id long, issue_month string"
    )
    assert (
        column(
            loans.clean_loans(raw_df, loans.detect_month_formats(raw_df)),
            "issue_month_start",
        )
        == months
    )


def test_macro_monthly_uses_unemployment_series_as_date_spine(spark):
    rows = [
        ("macro_unrate", JANUARY, 4.0),
        ("macro_unrate", date(2018, 3, 31), None),
        ("macro_unrate", APRIL, 4.0),
        ("macro_cpi", JANUARY, 0.5),
        ("macro_cpi", FEBRUARY, 0.4),
    ]
    monthly_df = macro.macro_monthly(
        make_observations_df(spark, rows), loans.MonthWindow(JANUARY, MARCH)
    )
    assert collect_sorted_rows(monthly_df) == [
        (JANUARY, 4.0, 0.5, None),
        (MARCH, None, None, None),
    ]


def test_resampling_skips_nulls(spark):
    series_df = make_observations_df(
        spark,
        [
            ("s", date(2018, 1, day), value)
            for day, value in [(1, 1.0), (2, 3.0), (3, None)]
        ],
    )
    assert collect_sorted_rows(macro.monthly_mean(series_df)) == [("s", JANUARY, 2.0)]
    assert collect_sorted_rows(macro.monthly_last(series_df)) == [
        ("s", JANUARY, date(2018, 1, 2), 3.0)
    ]


@pytest.mark.parametrize(
    ("absent", "monthly", "by_product"),
    [
        ("Tags", 3, [("X", 2), ("Y", 0)]),
        ("Complaint ID", 4, [("X", 2), ("Y", 1)]),
        ("Product", 3, []),
    ],
)
def test_complaint_counts_depend_on_available_columns(
    spark, absent, monthly, by_product
):
    rows = [
        (1, "X", "1/5/18"),
        (1, "X", "1/5/18"),
        (None, "Y", "2018-01-31"),
        (2, None, "1/1/2018"),
        (3, "X", "?"),
    ]
    raw_df = spark.createDataFrame(
        rows, "`Complaint ID` long, Product string, `Date received` string"
    ).drop(absent)
    counts_df = complaints.count_by_month_and_product(
        complaints.clean_complaints(standardise(raw_df, COMPLAINTS))
    )
    assert collect_sorted_rows(complaints.build_monthly_fact(counts_df)) == [
        (JANUARY, monthly)
    ]
    assert collect_sorted_rows(complaints.build_product_month_fact(counts_df)) == [
        (JANUARY, *pair) for pair in by_product
    ]


def test_complaint_counts_require_date_column(spark):
    with pytest.raises(ValueError, match="date_received"):
        complaints.count_by_month_and_product(
            spark.createDataFrame([(1,)], "complaint_id long")
        )


def test_surrogate_keys_are_ordered_by_first_occurrence(spark):
    df = spark.createDataFrame(
        [(9, None), (2, "b"), (5, "a"), (7, "b")], "row_id long, grade string"
    )
    assert collect_sorted_rows(dimensions.build_dimension(df, DIM_LOAN_PRODUCT)) == [
        (1, "b"),
        (2, "a"),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(100.0, "D"), (200.0, "A"), (None, "D")], (3, 300, 100, 0.3333)),
        ([(None, "D")], (1, None, None, None)),
        ([(None, "A")], (1, None, 0, None)),
        ([(1.005, "D")], (1, 1.01, 1.01, 1)),
    ],
)
def test_portfolio_sums_preserve_nulls(spark, rows, expected):
    fact_df = make_cleaned_loans_df(spark, "loan_amount double, grade string", rows)
    view_df = views.PORTFOLIO_MONTHLY.over(
        fact_loans=fact_df,
        fact_macro_monthly=macro.macro_monthly(make_observations_df(spark, [])),
    )
    measures_df = view_df.select(
        "loan_count", "total_exposure", "high_risk_exposure", "high_risk_exposure_pct"
    )
    assert collect_sorted_rows(decimals_to_double(measures_df)) == [expected]


def test_exposure_stays_exact_when_cents_exceed_int64(spark):
    raw_df = spark.range(200_000).selectExpr(
        "'2018-01' AS issue_month", "999999999999.99D AS loan_amount"
    )
    totals_df = measures.roll_up(
        measures.with_additive_measures(loans.clean_loans(raw_df))
    )
    assert totals_df.first().exposure == 200_000 * Decimal("999999999999.99")


def test_portfolio_view_uses_macro_fact_instead_of_denormalised_columns(spark):
    fact_df = make_cleaned_loans_df(spark, "unemployment_rate double", [99.0])
    monthly_df = macro.macro_monthly(
        make_observations_df(spark, [("macro_unrate", JANUARY, 1.4175)])
    )
    view_df = views.PORTFOLIO_MONTHLY.over(
        fact_loans=fact_df, fact_macro_monthly=monthly_df
    )
    assert view_df.first().unemployment_rate == 1.418


def test_null_labels_group_as_unknown_and_rates_round_half_up(spark):
    rows = [("Unknown", 1.0)] + [(None, 0.0)] * 31
    fact_df = make_cleaned_loans_df(
        spark, "loan_purpose string, num_historical_failed_to_pay double", rows
    )
    view_df = views.RISK_BY_PRODUCT.over(fact_loans=fact_df)
    assert collect_sorted_rows(
        view_df.select("loan_purpose", "loan_count", "behavioral_risk_rate")
    ) == [("Unknown", 32, 0.0313)]


def test_growth_is_relative_to_previous_observed_month(spark):
    fact_df = spark.createDataFrame(
        [(JANUARY, 10), (FEBRUARY, 0), (APRIL, 5)],
        "month_start date, complaints_count long",
    )
    assert collect_sorted_rows(
        views.COMPLAINTS_MONTHLY.over(fact_complaints_monthly=fact_df)
    ) == [
        (JANUARY, 10, None, None),
        (FEBRUARY, 0, -10, -1),
        (APRIL, 5, 5, None),
    ]
