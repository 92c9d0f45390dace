"""End-to-end tests for file ingestion jobs, using synthetic input files."""

from datetime import date

import pytest
from riskloom.plans import ingestion
from tests.books import write_input_tables
from tests.support import assert_same_rows, collect_sorted_rows


def test_loan_book_detects_month_format_per_file_and_bands_income_across_files(
    spark, tmp_path
):
    bodies = (
        'issue_month,grade,annual_inc,loan_amnt,state\n2020-01,A,10,1,5" x\n2020-01,A,20,2,7" y\n2020-01,A,1,1,x,y\n',
        "grade,issue_month,annual_income,int_rate\r\nD,Feb-2020,30,8\r\nD,2020-01,40,9\r\n",
        "grade\nG\n",
    )
    rates = [
        {"observation_date": f"2020-0{month}-01", "unrate": float(month)}
        for month in (1, 2, 3)
    ]
    files = [{"body": body} for body in bodies]
    input_dir = write_input_tables(
        tmp_path, loan_files=files, macro_unrate=rates, macro_cpi=[], macro_dff=[]
    )
    output_dir = tmp_path / "out"
    input_paths = {"loan_files": f"{input_dir}/loan_files.parquet"}
    for _ in range(2):
        summary_df = ingestion.loan_book_from_files(
            spark, input_paths, str(output_dir), macro=input_dir
        )
    assert [row[:-2] for row in collect_sorted_rows(summary_df)] == [
        (date(2020, 1, 1), "Low", "Low", 1, 0, 1.0, None, 1.0),
        (date(2020, 1, 1), "Low", "Lower-Mid", 1, 0, 2.0, None, 1.0),
        (date(2020, 2, 1), "High", "Upper-Mid", 1, 0, None, 8.0, 2.0),
        (None, "High", "High", 1, 0, None, 9.0, None),
    ]
    quarantine_df = spark.read.parquet(str(output_dir / "loan_quarantine")).select(
        "file_id", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (1, "too_many_fields"),
        (3, "missing_required"),
    ]
    coverage_df = spark.read.parquet(str(output_dir / "reports/macro_coverage")).filter(
        "column_name = 'unemployment_rate'"
    )
    assert collect_sorted_rows(coverage_df.select("table_name", "missing_pct")) == [
        ("fact_loans", 25.0),
        ("fact_macro_monthly", 0.0),
    ]


def test_loan_book_is_not_written_without_parseable_issue_month(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, loan_files=[{"body": "issue_month\nsoon\n"}]
    )
    with pytest.raises(ValueError, match="readable"):
        ingestion.loan_book_from_files(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_infers_schema_per_file_and_counts_type_conflicts(spark, tmp_path):
    bodies = (
        "n,x,flag,gap\n1, -2.5e1 ,TRUE,NA\n+3,5,false\n9,9,9,9,surplus\n",
        'n,flag\n"4",true\nnull,\n',
        "n\n",
        "",
    )
    bodies += ("tabbed,huge\n1\t,99999999999999999999\n",)
    input_dir = write_input_tables(
        tmp_path, loan_files=[{"body": body} for body in bodies], complaint_files=[]
    )
    assert_same_rows(
        ingestion.infer_file_schemas(spark, input_dir).drop("dataset").collect(),
        [
            (1, "n", "bigint", 2, 0, 1.0, 2.0, 3.0, 2),
            (1, "x", "double", 2, 0, -25.0, -10.0, 5.0, 1),
            (1, "flag", "boolean", 2, 0, None, None, None, 2),
            (1, "gap", "double", 0, 2, None, None, None, 0),
            (2, "n", "double", 1, 1, 4.0, 4.0, 4.0, 2),
            (2, "flag", "string", 1, 1, None, None, None, 2),
            (3, "n", "string", 0, 0, None, None, None, 2),
            (5, "tabbed", "string", 1, 0, None, None, None, 1),
            (5, "huge", "string", 1, 0, None, None, None, 1),
        ],
    )
