"""Tests for column expressions against hand-calculated values or exact Python arithmetic."""

import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.functions import dates, numbers, risk
from riskloom.functions.missing import NULL_TOKENS, finite_or_null, text_or_null
from riskloom.functions.sqltext import ident, literal


def evaluate_expression(spark, expression, values, dtype="string"):
    """Evaluate the expression over a column ``x`` holding the given values and return the results."""
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def parse_date_strictly(text, formats):
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(
                    re.sub(r"/(\d\d)\Z", r"/20\1", text), date_format
                ).date()
            except ValueError:
                return None
    return None


def make_mutated_dates():
    """Generate date strings to fuzz the parser, with up to two characters replaced, inserted or deleted."""
    rng = random.Random(1)
    seed_dates = [
        "2020-02-29",
        "0001-10-31",
        "2018-11",
        "Jan-2018",
        "dEC-1000",
        "1/2/2020",
        "12/31/19",
        "02/30/00",
    ]
    date_strings = set(seed_dates)
    while len(date_strings) < 20_000:
        characters = list(rng.choice(seed_dates))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [*"00139--//+ T:,\t\n\0aé٣", ""]
            )
        date_strings.add("".join(characters))
    return sorted(date_strings)


ISO_DATE_FORMATS = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d"}
US_DATE_FORMATS = {r"\d\d?/\d\d?/(\d\d){1,2}": "%m/%d/%Y"}
MONTH_FORMATS = {r"\d{4}-\d\d": "%Y-%m", r"[A-Za-z]{3}-\d{4}": "%b-%Y"}


@pytest.mark.parametrize(
    ("forms", "formats"),
    [
        (dates.DAY_FORMATS, ISO_DATE_FORMATS | US_DATE_FORMATS),
        (dates.ISSUE_MONTH_FORMATS, ISO_DATE_FORMATS | MONTH_FORMATS),
        (dates.ALL_FORMATS, ISO_DATE_FORMATS | US_DATE_FORMATS | MONTH_FORMATS),
    ],
)
def test_parse_date_requires_exact_format_match(spark, forms, formats):
    date_strings = make_mutated_dates()
    parsed_dates = evaluate_expression(
        spark, dates.parse_date("x", forms), date_strings
    )
    assert {
        text: parsed
        for text, parsed in zip(date_strings, parsed_dates)
        if parsed != parse_date_strictly(text, formats)
    } == {}


def test_parse_issue_month_truncates_to_month_start(spark):
    months = evaluate_expression(
        spark,
        dates.parse_issue_month("x"),
        ["Jan-2018", "2018-02", "2018-03-09", "junk", None],
    )
    assert months == [date(2018, 1, 1), date(2018, 2, 1), date(2018, 3, 1), None, None]


def test_quarter_labels(spark):
    input_dates = [date(2022, 4, 1), date(2018, 12, 31), None]
    assert evaluate_expression(
        spark, dates.quarter_label("x"), input_dates, "date"
    ) == ["2022Q2", "2018Q4", None]


def test_only_exact_null_tokens_become_null(spark):
    values = ["NONE", " NA", "na", " ", "0"]
    assert (
        evaluate_expression(spark, text_or_null("x"), [*NULL_TOKENS, *values])
        == [None] * 19 + values
    )


def test_non_finite_numbers_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -1e308, 0.0]
    assert evaluate_expression(spark, finite_or_null("x"), values, "double") == [
        None,
        None,
        None,
        None,
        -1e308,
        0.0,
    ]


def test_parse_number_requires_decimal_or_scientific_notation(spark):
    expected_by_input = {"12": 12, " -1.5 ": -1.5, ".5": 0.5, "5.": 5, "1E3": 1000}
    expected_by_input |= dict.fromkeys(
        ["13.5%", "$12,000", "36d", "1f", "0x1p3", "inf", ".", ""]
    )
    assert evaluate_expression(
        spark, numbers.parse_number("x"), expected_by_input
    ) == list(expected_by_input.values())


def test_ratios_round_half_up_exactly(spark):
    pairs = [(n, d) for d in (1, 3, 32, 160, 20_000) for n in range(-40, 41)]
    pairs += [
        (12_344_999_999_999_999, 10**17),
        (-8644, 10_141),
        (1, 0),
        (None, 1),
        (1, None),
    ]
    rows = (
        spark.createDataFrame(pairs, "n long, d long")
        .select(numbers.rounded_ratio("n", "d", 4))
        .collect()
    )
    for (n, d), (actual,) in zip(pairs, rows):
        is_defined = n is not None and d
        assert actual == (
            float((Decimal(n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            if is_defined
            else None
        )


def test_fixed_point_rounds_decimal_representation_half_up(spark):
    rng = random.Random(2)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 11), rng.randint(0, 4))
        for _ in range(5_000)
    ]
    values += [1.005, -0.005, 999_999_999_999.994]
    expected_cents = [
        int(Decimal(repr(value)).scaleb(2).quantize(1, ROUND_HALF_UP))
        for value in values
    ]
    actual = evaluate_expression(
        spark,
        F.expr(numbers.fixed_point_sql("x", 14, 2)),
        [*values, 999_999_999_999.995, 1e30],
        "double",
    )
    assert actual == [*expected_cents, None, None]


def test_percentages_round_ties_to_even(spark):
    pairs = [(n, d) for d in (7, 32, 160, 800, 20_000) for n in range(8)]
    result_df = spark.createDataFrame([*pairs, (0, 0)], "n long, d long").select(
        numbers.rounded_percentage("n", "d")
    )
    expected = [
        float((Decimal(100 * n) / d).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for n, d in pairs
    ]
    assert [row[0] for row in result_df.collect()] == [*expected, None]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.42] * 27 + [1.35], 1.4175),
        ([0.1] * 31, 0.1),
        ([1e300, 3e300], 2e300),
        ([None], None),
    ],
)
def test_means_are_exact(spark, values, mean):
    assert evaluate_expression(spark, numbers.exact_mean("x"), values, "double") == [
        mean
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 0.0), (9.0, None)], -1),
        ([(0.1, 1.0), (0.1, 2.0), (5.0, None)], None),
        ([(1.0, 1.0)], None),
    ],
)
def test_correlation_uses_complete_pairs_and_requires_nonzero_variance(
    spark, pairs, expected
):
    (actual,) = (
        spark.createDataFrame(pairs, "x double, y double")
        .agg(numbers.correlation("x", "y"))
        .first()
    )
    assert actual == pytest.approx(expected)


def test_employment_bands_have_inclusive_upper_bounds(spark):
    years = [-1.0, 0.0, 0.5, 2.0, 5.0, 10.0, 11.0, None]
    buckets = ["0 or less", "0 or less", "1-2", "1-2", "3-5", "6-10", "10+", None]
    assert (
        evaluate_expression(spark, risk.EMPLOYMENT_BANDS.of("x"), years, "double")
        == buckets
    )


def test_bands_reject_unsorted_edges():
    with pytest.raises(ValueError):
        risk.Bands(("a", "b", "c"), (2, 1))


def test_term_bucket_strips_unit_and_preserves_leading_whitespace(spark):
    terms = ["36 months", "60", " 36 months", "36 Months", None]
    assert evaluate_expression(spark, risk.term_bucket("x"), terms) == [
        "36",
        "60",
        " 36",
        "36 Months",
        None,
    ]


def test_sql_quoting_preserves_identifiers_and_literals(spark):
    name = "a `b`.c?"
    values = ["it's \\n", "${env:HOME}", 0.1 + 0.2, 5e-324, -3, date(1, 1, 1), None]
    row = (
        spark.range(1)
        .toDF(name)
        .select(F.expr(ident(name)), *(F.expr(literal(v)) for v in values))
        .first()
    )
    assert list(row) == [0, *values]
