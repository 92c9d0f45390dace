"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest
from riskloom.plans import estimates
from tests.books import write_input_tables
from tests.support import collect_sorted_rows


def is_within_rank_error(values, estimate, probability, relative_error):
    count_below = (values < estimate).sum()
    count_at_or_below = (values <= estimate).sum()
    n = len(values)
    return (
        count_below <= (probability + relative_error) * n + 1
        and count_at_or_below >= (probability - relative_error) * n - 1
    )


@pytest.mark.parametrize(
    ("income", "counts"), [(50.0, [(0,), (0,), (0,), (3,)]), (-1.0, [])]
)
def test_approx_income_bands_handles_identical_or_invalid_incomes(
    spark, tmp_path, income, counts
):
    input_dir = write_input_tables(tmp_path, loans=[{"annual_income": income}] * 3)
    assert (
        collect_sorted_rows(
            estimates.approx_income_bands(spark, input_dir).select("loan_count")
        )
        == counts
    )
