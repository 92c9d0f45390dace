"""Boundary tests for the analyses, using synthetic rows and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from riskloom.jobs import JOBS
from riskloom.plans import analysis, dashboards, exploration
from tests.books import write_input_tables
from tests.support import assert_same_rows, collect_sorted_rows


def make_complaint_rows(date_received, copies=1, **values):
    return [
        {
            "complaint_id": 1,
            "product": "Card",
            "company": "A",
            "date_received": str(date_received),
        }
        | values
    ] * copies


def make_loan_rows(issue_month, copies=1, **values):
    return [
        {"issue_month": issue_month, "grade": "D", "loan_amount": 100.0} | values
    ] * copies


def test_spike_must_exceed_prior_six_month_baseline(spark, tmp_path):
    complaints = (
        make_complaint_rows("2020-01-01", 2)
        + make_complaint_rows("2020-07-01", 3)
        + make_complaint_rows("2020-08-01", 5)
        + make_complaint_rows("2021-03-01", 50)
    )
    loans = make_loan_rows("2020-01", loan_purpose="car") + make_loan_rows(
        None, 3, loan_purpose="car", grade="A"
    )
    crosswalk = [{"product": "Card", "loan_purpose": "car"}] * 2
    input_dir = write_input_tables(
        tmp_path, complaints=complaints, loans=loans, product_crosswalk=crosswalk
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            analysis.complaint_spikes_vs_risk(spark, input_dir)
        )
    ] == [
        (2, None, False, 4, 0.25),
        (3, 2.0, False, 4, 0.25),
        (5, 3.0, True, 4, 0.25),
        (50, None, False, 4, 0.25),
    ]


def test_surge_compares_days_0_to_6_with_days_7_to_90(spark, tmp_path):
    as_of_date = date(2021, 6, 30)
    counts_by_age = {0: 4, 6: 1, 7: 9, 90: 10, 91: 30}
    complaints = [
        row
        for age, n in counts_by_age.items()
        for row in make_complaint_rows(as_of_date - timedelta(age), n)
    ]
    non_surge_complaints = [
        row | {"company": "B"}
        for row in complaints + make_complaint_rows(as_of_date - timedelta(30))
    ]
    surges_df = analysis.company_complaint_surges(
        spark,
        write_input_tables(tmp_path, complaints=complaints + non_surge_complaints),
    )
    assert [row for row in collect_sorted_rows(surges_df) if row[1] == as_of_date] == [
        ("A", as_of_date, 4, 5, 19, True),
        ("B", as_of_date, 4, 5, 20, False),
    ]


def test_rate_shortfall_of_exactly_two_points_is_not_underpriced(spark, tmp_path):
    rates = (8.099, 8.1, 10.0, 10.2, 11.0, 12.0)
    loans = [
        row for rate in rates for row in make_loan_rows("2020-02", interest_rate=rate)
    ] + make_loan_rows("2020-04", interest_rate=1.0)
    assert collect_sorted_rows(
        analysis.underpriced_loans(spark, write_input_tables(tmp_path, loans=loans))
    ) == [(1, "2020Q1", "D", 8.099, 6, 10.1, 2.001)]


def test_tied_segments_have_same_rank_and_cumulative_share(spark, tmp_path):
    loans = (
        make_loan_rows(None, 2, state="A")
        + make_loan_rows(None, state="B")
        + make_loan_rows(None, state="C")
        + make_loan_rows(None, state="D", grade="A")
    )
    pareto_df = analysis.high_risk_segment_pareto(
        spark, write_input_tables(tmp_path, loans=loans)
    )
    ranks_df = pareto_df.select("state", "segment_rank", "cumulative_share")
    assert collect_sorted_rows(ranks_df) == [("A", 1, 0.5), ("B", 2, 1), ("C", 2, 1)]


def test_drift_skips_empty_quarters_and_includes_disappearing_categories(
    spark, tmp_path
):
    loans = (
        make_loan_rows("2020-01", state="A")
        + make_loan_rows("2020-03", state="B")
        + make_loan_rows("2020-10", state="A")
    )
    drift_df = analysis.portfolio_mix_drift(
        spark, write_input_tables(tmp_path, loans=loans)
    ).filter("attribute_name = 'state'")
    expected_psi = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert_same_rows(
        drift_df.collect(),
        [
            ("state", "2020Q1", 2, None, None),
            ("state", "2020Q4", 1, "2020Q1", expected_psi),
        ],
    )


def test_emerging_issues_exclude_latest_month_and_months_before_baseline(
    spark, tmp_path
):
    complaints = (
        make_complaint_rows("2021-06-01", issue="too new")
        + make_complaint_rows("2021-03-01", 3, issue="rising")
        + make_complaint_rows("2021-05-31", issue="steady")
        + make_complaint_rows("2021-02-28", issue="rising")
        + make_complaint_rows("2020-03-01", 3, issue="steady")
        + make_complaint_rows("2020-02-29", issue="too old")
    )
    issues_df = analysis.emerging_complaint_issues(
        spark, write_input_tables(tmp_path, complaints=complaints)
    )
    assert_same_rows(
        issues_df.select("issue", "lift").collect(),
        [("rising", 3.0), ("steady", 1 / 3)],
    )


def test_lateness_counts_calendar_days_after_month_end(spark, tmp_path):
    month_end = datetime(2020, 2, 29, 23, 59)
    load_timestamps = [month_end + timedelta(days) for days in (0, 1, 7, 8, 30, 31)]
    complaints = [
        row
        for loaded_at in load_timestamps
        for row in make_complaint_rows("2020-02-01", loaded_at=loaded_at)
    ]
    arrivals_df = analysis.late_complaint_arrivals(
        spark, write_input_tables(tmp_path, complaints=complaints)
    )
    assert_same_rows(arrivals_df.collect(), [(date(2020, 2, 1), 6, 1, 3, 5, 5 / 6)])


def test_trailing_mean_includes_zeros_and_skips_missing_months(spark, tmp_path):
    complaints = (
        make_complaint_rows("2020-01-01", 6)
        + make_complaint_rows("2020-12-01", complaint_id=None)
        + make_complaint_rows("2021-01-01", 2)
    )
    trend_df = dashboards.complaint_trend(
        spark, write_input_tables(tmp_path, complaints=complaints)
    )
    assert [row[1:] for row in collect_sorted_rows(trend_df)] == [
        (6, 1, 6),
        (0, 2, 3),
        (2, 2, 1),
    ]


def test_cube_counts_each_loan_once_per_grouping_set(spark, tmp_path):
    loans = (
        make_loan_rows("2020-01", state="OH")
        + make_loan_rows("2021-01", state="OH", grade="A")
        + make_loan_rows(None, loan_amount=None)
    )
    cube_df = analysis.risk_cube(spark, write_input_tables(tmp_path, loans=loans))
    assert collect_sorted_rows(cube_df.groupBy("rolled_up").sum("loan_count")) == [
        (grouping_id, 3) for grouping_id in range(16)
    ]
    assert collect_sorted_rows(
        cube_df.filter("rolled_up = 14").select(cube_df.columns[4:])
    ) == [
        ("OH", 2, 200.0, 100.0, 0.5),
        ("Unknown", 1, None, None, 1.0),
    ]


def test_macro_sensitivity_weights_months_equally(spark, tmp_path):
    loans = (
        make_loan_rows("2020-01", 5, grade="A")
        + make_loan_rows("2020-02")
        + make_loan_rows("2020-02", grade="A")
        + make_loan_rows("2020-03")
    )
    unemployment_rates = [
        {"observation_date": f"2020-0{month}-01", "unrate": 2.0 + 2 * month}
        for month in (1, 2, 3)
    ]
    input_dir = write_input_tables(
        tmp_path,
        loans=loans,
        macro_unrate=unemployment_rates,
        macro_cpi=[],
        macro_dff=[],
    )
    assert_same_rows(
        analysis.macro_sensitivity(spark, input_dir).drop("loan_purpose").collect(),
        [
            ("unemployment_rate", 3, 0.25, -1.0, 1.0),
            ("cpi_inflation_proxy", 0, None, None, None),
            ("fed_funds_rate_avg", 0, None, None, None),
        ],
    )


def test_lead_lag_joins_complaints_to_loans_from_later_months(spark, tmp_path):
    complaints = (
        make_complaint_rows("2020-01-01")
        + make_complaint_rows("2020-02-01", 3)
        + make_complaint_rows("2020-03-01")
    )
    grades_by_month = {"2020-02": "A", "2020-03": "D", "2020-04": "A"}
    loans = [
        row
        for month, grade in grades_by_month.items()
        for row in make_loan_rows(month, grade=grade, loan_purpose="car")
    ]
    crosswalk = [{"product": "Card", "loan_purpose": "car"}]
    input_dir = write_input_tables(
        tmp_path, complaints=complaints, loans=loans, product_crosswalk=crosswalk
    )
    expected = [
        (0, 2, -1.0),
        (1, 3, 1.0),
        (2, 2, -1.0),
        (3, 1, None),
        (4, 0, None),
        (5, 0, None),
        (6, 0, None),
    ]
    assert_same_rows(
        analysis.complaint_lead_lag(spark, input_dir).drop("product").collect(),
        expected,
    )


def test_scorecard_keeps_states_with_only_loans_or_only_complaints(spark, tmp_path):
    loans = (
        make_loan_rows("2020-01", state="OH")
        + make_loan_rows("2020-12", 3, state="OH", grade="B")
        + make_loan_rows("2021-01")
        + make_loan_rows(None)
    )
    complaints = (
        make_complaint_rows("2020-05-01", 2, state="OH")
        + make_complaint_rows("2020-05-01", state="TX")
        + make_complaint_rows("soon", state="OH")
    )
    input_dir = write_input_tables(tmp_path, loans=loans, complaints=complaints)
    assert collect_sorted_rows(analysis.state_stress_scorecard(spark, input_dir)) == [
        ("OH", 2020, 4, 400.0, 0.25, 2, 500.0),
        ("TX", 2020, 0, None, None, 1, None),
        ("Unknown", 2021, 1, 100.0, 1.0, 0, 0.0),
    ]


def test_top_companies_break_ties_by_name_and_report_share_of_all_complaints(
    spark, tmp_path
):
    complaints = [
        row
        for name in "aJIHGFEDCBAZZZZZ"
        for row in make_complaint_rows("2020-01-01", company=name)
    ]
    top_companies_df = analysis.top_companies_by_product(
        spark, write_input_tables(tmp_path, complaints=complaints)
    )
    tied_rows = [
        (rank, name, 1, 1 / 16) for rank, name in enumerate("ABCDEFGHI", start=2)
    ]
    assert [row[2:] for row in collect_sorted_rows(top_companies_df)] == [
        (1, "Z", 5, 5 / 16),
        *tied_rows,
    ]


def test_vintage_trouble_rates_exclude_null_statuses(spark, tmp_path):
    balances_by_status = {
        "Late": 10.0,
        "Default": None,
        "late": 20.0,
        "Current": 40.0,
        None: 80.0,
    }
    loans = [
        row
        for status, balance in balances_by_status.items()
        for row in make_loan_rows("2020-01", loan_status=status, balance=balance)
    ]
    input_dir = write_input_tables(
        tmp_path, loans=loans + make_loan_rows("2020-02", months_since_90d_late=23.0)
    )
    assert collect_sorted_rows(analysis.vintage_trouble_rates(spark, input_dir)) == [
        (2020, "High", 0, 5, 4, 2, 0.5, 10.0),
        (2020, "High", 1, 1, 0, 0, None, 0.0),
    ]


def test_cleaning_impact_distinguishes_missing_from_invalid_values(spark, tmp_path):
    loans = (
        make_loan_rows("2020-01", 2, interest_rate=100.0)
        + make_loan_rows("NA", grade=" g ", loan_amount=0.0)
        + make_loan_rows("soon", grade="H")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            exploration.cleaning_impact(
                spark, write_input_tables(tmp_path, loans=loans)
            )
        )
    ] == [
        ("annual_income", 4, 4, 0, 0.0),
        ("grade", 4, 0, 1, 0.75),
        ("interest_rate", 4, 2, 0, 0.5),
        ("issue_month", 4, 1, 1, 0.5),
        ("loan_amount", 4, 0, 1, 0.75),
    ]


def test_reconciliation_accounts_for_all_excluded_rows(spark, tmp_path):
    loans = (
        make_loan_rows("2020-01", 2)
        + make_loan_rows("2020-01", grade="overlong")
        + make_loan_rows(None)
    )
    overrides = ({}, {"complaint_id": None}, {"product": None}, {"product": "x" * 101})
    complaints = [
        row
        for override in overrides
        for row in make_complaint_rows("2020-01-09", **override)
    ] + make_complaint_rows("soon")
    input_dir = write_input_tables(tmp_path, loans=loans, complaints=complaints)
    assert collect_sorted_rows(exploration.layer_reconciliation(spark, input_dir)) == [
        (date(2020, 1, 1), 3, 2, 4, 1, 1, 3, 1),
        (None, 1, 1, 1, 0, 0, 0, 0),
    ]


def test_spike_drivers_include_positive_and_negative_contributions(spark, tmp_path):
    baseline_rows = (
        make_complaint_rows("2020-01-01", 2)
        + make_complaint_rows("2020-01-01", 2, company="B")
        + make_complaint_rows("2020-03-01", complaint_id=None)
    )
    spike_rows = make_complaint_rows("2020-04-01", 4) + make_complaint_rows(
        "2020-04-01", 3, company=None
    )
    drivers_df = analysis.complaint_spike_drivers(
        spark, write_input_tables(tmp_path, complaints=baseline_rows + spike_rows)
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(drivers_df.filter("attribute_name = 'company'"))
    ] == [
        ("A", 4, 1.0, 0.6, 1),
        ("B", 0, 1.0, -0.2, 3),
        ("Unknown", 3, 0.0, 0.6, 1),
    ]


def test_high_risk_pocket_must_be_riskier_than_all_parent_segments(spark, tmp_path):
    loans = (
        make_loan_rows(None, 30, state="OH", loan_purpose="car")
        + make_loan_rows(None, 30, state="OH", grade="A")
        + make_loan_rows(None, 29, state="TX")
        + make_loan_rows(None, 88, loan_purpose="car", grade="A")
    )
    result_df = analysis.high_risk_pockets(
        spark, write_input_tables(tmp_path, loans=loans)
    )
    pockets_df = result_df.select(
        "state",
        "loan_purpose",
        "behavioral_risk_flag",
        "loan_count",
        "lift",
        "high_risk_exposure",
    )
    assert_same_rows(
        pockets_df.collect(),
        [("OH", None, None, 60, 1.5, 3000.0), ("OH", "car", None, 30, 3.0, 3000.0)],
    )


def test_amortization_splits_equal_payments_into_interest_and_principal(
    spark, tmp_path
):
    loans = make_loan_rows(
        "2020-12", term=" 2 MONTHS", loan_amount=201.0, interest_rate=12.0
    )
    loans += [
        row
        for term in ("1", "0", "1 month", "1000")
        for row in make_loan_rows("2021-01", term=term, interest_rate=0.0)
    ]
    assert_same_rows(
        analysis.scheduled_exposure_runoff(
            spark, write_input_tables(tmp_path, loans=loans)
        )
        .drop("risk_band")
        .collect(),
        [
            (date(2020, 12, 1), 1, 201.0, 0.0, 0.0, 201.0),
            (date(2021, 1, 1), 2, 100.0, 100.0, 2.01, 201.0),
            (date(2021, 2, 1), 0, 0.0, 201.0, 1.01, 0.0),
        ],
    )


@pytest.mark.parametrize(
    "job", ["high_risk_pockets", "scheduled_exposure_runoff", "complaint_spike_drivers"]
)
def test_empty_inputs_return_empty_result(spark, tmp_path, job):
    assert not JOBS[job](
        spark, write_input_tables(tmp_path, loans=[], complaints=[])
    ).collect()
