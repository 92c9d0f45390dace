"""Test that large-input strategies match brute-force results and that query plans stay efficient."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskloom.feeds import CORE_FEEDS
from riskloom.jobs import JOBS
from riskloom.operators.conform import normalise_nulls
from riskloom.operators.joins import bloom_filter, lookup_join
from riskloom.operators.quantiles import (
    exact_quantiles,
    histogram_quantile,
    with_value_ranks,
)
from riskloom.operators.ranking import with_rank
from riskloom.runtime.limits import MAX_BROADCAST_BYTES, MAX_RANKED_ROWS_PER_TASK
from riskloom.runtime.session import session_settings
from tests.support import assert_same_rows, get_physical_plan

LARGE_DATA_CONF = {
    MAX_BROADCAST_BYTES.setting: "-1",
    MAX_RANKED_ROWS_PER_TASK.setting: "150",
}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    size = 20_002
    samples = pd.DataFrame(
        {
            "heaped": np.where(
                rng.random(size) < 1 / 3, 60_000, rng.lognormal(11, 1, size)
            ),
            "signed": rng.normal(0, 1e-3, size).round(4),
            "adjacent": 1e9
            + rng.integers(0, 5_000, size) * np.spacing(1e9)
            + (np.arange(size) == 0) * 1e6,
            "extreme": rng.choice([-1e300, -5e-324, 0, 5e-324, 1e-310, 1e300], size),
            "sparse": np.where(np.arange(size) == 5, 7.5, np.nan),
            "empty": np.full(size, np.nan),
        }
    )
    probabilities = (0, 0.1, 0.25, 0.5, 0.75, 1)
    actual = exact_quantiles(
        normalise_nulls(spark.createDataFrame(samples)), list(samples), probabilities
    )
    assert actual.pop("empty") == [None] * len(probabilities)
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.nanquantile(samples[name], probabilities), rel=3e-16, abs=0
        )


def test_histogram_quantiles_match_numpy(spark):
    groups = {
        "one": [4],
        "even": [1, 2, 2, 9],
        "heaped": [0] * 30 + list(range(11)),
        "none": [],
    }
    rows = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter([*values, None]).items()
    ]
    histogram_df = with_value_ranks(
        spark.createDataFrame(rows, "key string, value int, n long"),
        ["key"],
        "value",
        "n",
    )
    actual_df = histogram_df.groupBy("key").agg(
        *(histogram_quantile("value", p) for p in (0.5, 0.9))
    )
    expected = [
        (key, *(np.quantile(v, (0.5, 0.9)) if v else (None, None)))
        for key, v in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["one task", "ranges"])
def test_ranks_and_running_totals_match_brute_force(spark, settings):
    rows = [
        (
            i,
            (None, "a")[i % 2],
            None if i % 50 == 0 else 7 if i % 3 == 0 else i * 37 % 401,
        )
        for i in range(900)
    ]
    with session_settings(spark, settings):
        df = spark.createDataFrame(rows, "id int, part string, amount long")
        ranked_rows = with_rank(
            df, "amount", descending=True, within=["part"], cumulate=True
        ).collect()

    def compute_rank_and_total(partition_key, amount):
        partition_amounts = [
            other for _, p, other in rows if p == partition_key and other is not None
        ]
        threshold = -1 if amount is None else amount
        return 1 + sum(other > threshold for other in partition_amounts), sum(
            other for other in partition_amounts if other >= threshold
        )

    assert_same_rows(
        ranked_rows, [(*row, *compute_rank_and_total(*row[1:])) for row in rows]
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "hot and cold"]
)
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_dict_lookup(spark, settings, how):
    rows = [(i, (None, 1, i)[i % 3]) for i in range(3_000)]
    names_by_key = {None: "nothing"} | {
        key: f"name {key}" for key in range(0, 3_000, 2)
    }
    expected = {
        "left": [(*row, names_by_key.get(row[1])) for row in rows],
        "inner": [
            (*row, names_by_key[row[1]]) for row in rows if row[1] in names_by_key
        ],
        "semi": [row for row in rows if row[1] in names_by_key],
        "anti": [row for row in rows if row[1] not in names_by_key],
    }
    with session_settings(spark, settings):
        lookup_df = spark.createDataFrame(
            list(names_by_key.items()), "key int, name string"
        )
        joined_df = lookup_join(
            spark.createDataFrame(rows, "id int, key int"), lookup_df, ["key"], how
        )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == bool(settings)
    assert_same_rows(joined_df.collect(), expected[how])


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("executive_kpis", {"loan_amount", "grade"}, 1),
        (
            "rate_vs_risk",
            {"loan_amount", "grade", "interest_rate", "term", "loan_purpose"},
            1,
        ),
        ("income_band_fixed", {"row_id", "annual_income"}, 0),
        ("late_complaint_arrivals", {"complaint_id", "date_received", "loaded_at"}, 1),
        ("company_complaint_surges", {"complaint_id", "date_received", "company"}, 2),
    ],
)
def test_reports_prune_columns_and_have_expected_shuffle_count(
    spark, small_book, name, columns, shuffles
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS[name](spark, small_book))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles


@pytest.mark.parametrize(
    "name", ["portfolio_monthly", "loan_macro_context", "underpriced_loans"]
)
def test_loan_jobs_use_only_broadcast_hash_joins(spark, small_book, name):
    plan = get_physical_plan(JOBS[name](spark, small_book))
    assert "BroadcastHashJoin" in plan
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)


def test_date_filter_does_not_repeat_parsing(spark, small_book):
    assert (
        get_physical_plan(JOBS["late_complaint_arrivals"](spark, small_book)).count(
            "RLIKE"
        )
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10)
    matched_ids = {
        row.id for row in bloom_filter(spark.range(200_000), keys_df, "id").collect()
    }
    assert matched_ids >= set(range(0, 200_000, 10)) and len(matched_ids) < 20_100


def test_duplicate_id_report_scans_narratives_once(spark, small_book):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_physical_plan(JOBS["repeated_complaint_ids"](spark, small_book))
    assert (
        sum(
            "complaint_narrative" in schema
            for schema in re.findall(r"ReadSchema: (.*)", plan)
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [("explore_raw_data", 4), ("build_analytics_layers", 4), ("run_sql", 1)],
)
def test_jobs_limit_scans_of_loans_table(spark, small_book, name, passes):
    rows_read = spark.sparkContext.accumulator(0)
    loans_df = spark.read.parquet(f"{small_book}/loans.parquet")
    count_row_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    loans_df.where(count_row_udf()).createOrReplaceTempView("counted_loans")
    source = {feed.name: f"{small_book}/{feed.name}.parquet" for feed in CORE_FEEDS} | {
        "loans": "table:counted_loans"
    }
    JOBS[name](spark, source).collect()
    assert 0 < rows_read.value <= passes * loans_df.count()
