"""Builders for test input tables. All rows defined in this module are synthetic."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_folder

TABLE_NAMES = (
    "loans",
    "complaints",
    "complaint_updates",
    "loan_files",
    "complaint_files",
    "macro_unrate",
    "macro_cpi",
    "macro_dff",
    "macro_revisions",
    "product_crosswalk",
)

_DEFAULT_TIMESTAMP = datetime(2024, 6, 1)
_TIMESTAMP_COLUMNS = ("loaded_at", "extracted_at", "released_at")
_SERIAL_ID_COLUMNS = ("row_id", "update_id", "file_id", "revision_id")


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    """Read a sample table at the given scale factor."""
    return pq.read_table(get_sample_folder(scale) / f"{name}.parquet")


def make_table(name: str, rows: Iterable[Mapping], first_serial: int = 1) -> pa.Table:
    """Build an input table from partial rows. Serial ids, timestamps and file names get defaults; the rest is null."""
    schema = read_sample_table(name).schema
    rows_with_defaults = [
        dict.fromkeys(_TIMESTAMP_COLUMNS, _DEFAULT_TIMESTAMP)
        | dict.fromkeys(_SERIAL_ID_COLUMNS, serial)
        | {"file_name": f"{serial}.csv"}
        | row
        for serial, row in zip(count(first_serial), rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_input_tables(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write all input tables to ``folder``, using the smallest sample for any table not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_NAMES:
        table = tables.get(name, read_sample_table(name))
        pq.write_table(
            table if isinstance(table, pa.Table) else make_table(name, table),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, scale: str = "sf0.001") -> str:
    """Write the sample tables at the given scale factor with edge-case rows appended."""
    tables = {
        name: pa.concat_tables(
            [
                read_sample_table(name, scale),
                make_table(name, rows, first_serial=10**12),
            ]
        )
        for name, rows in _make_edge_case_rows().items()
    }
    return write_input_tables(folder, **tables)


def _make_row_variants(base_row: Mapping, **overrides: Iterable) -> list[dict]:
    """Return copies of ``base_row``, each with one column overridden."""
    return [
        {**base_row, column: value}
        for column, values in overrides.items()
        for value in values
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    malformed_dates = (
        "2021-02-29",
        " 2021-03-01",
        "2021-03-1 ",
        "2021-3-01",
        "2021-03-01\n",
        "2021-03-01T00",
        "0000-01-01",
    )
    edge_case_dates = (
        "2/29/24",
        "2/29/2023",
        "12/31/99",
        "1/2/345",
        "1/2/0000",
        "２０２１-03-01",
        "1900-01-01",
        "2021-03",
    )
    loan = {
        "issue_month": "Mar-2021",
        "loan_amount": 1000.0,
        "interest_rate": 12.0,
        "annual_income": 50_000.0,
        "debt_to_income": 10.0,
        "emp_length": 3.0,
        "grade": "D",
        "term": "36",
        "loan_purpose": "car",
        "loan_status": "Late",
        "state": "OH",
    }
    complaint = {
        "complaint_id": 7,
        "date_received": "2021-03-05",
        "date_sent_to_company": "3/9/21",
        "product": "Vehicle finance",
        "issue": "Account frozen",
        "company": "Example Lending",
        "state": "OH",
    }
    return {
        "loans": [
            {},
            {"issue_month": "2014-05", "grade": "E"},
            {"issue_month": "2014-06", "grade": "A"},
        ]
        + _make_row_variants(
            loan,
            issue_month=(
                "mAR-2021",
                "March-2021",
                "Mar-21",
                "Mar- 202",
                "Mar-0000",
                "2021-3",
                "2021-13",
                *malformed_dates,
            ),
            loan_amount=(
                1.005,
                0.004,
                0.0,
                -1.0,
                math.inf,
                math.nan,
                999_999_999_999.994,
                999_999_999_999.995,
            ),
            interest_rate=(0.0, 100.0, 100.001, -0.001, 7.0005, -math.inf),
            annual_income=(0.0, 0.01, 1e15, math.inf),
            debt_to_income=(99_999.9994, 99_999.9995, -99_999.9995),
            balance=(-0.005, 1e13),
            emp_length=(-0.0, 2.0, 5.0, 10.0, 10.5, math.inf),
            grade=(
                "\N{EM SPACE}e\N{IDEOGRAPHIC SPACE}",
                "\nG\r",
                " ",
                "na",
                "D D",
                "😀😀😀😀😀",
                "Unknown",
            ),
            term=(
                " months",
                "36 months months",
                "NA months",
                "three years or thereabouts",
            ),
            loan_purpose=(
                'say "when", then\r\nstop',
                "\\",
                "x" * 101,
                "Unknown",
                "NONE",
            ),
            state=("Somewhere far away", " "),
            months_since_90d_late=(23.9, 24.0, -math.inf),
            loaded_at=(datetime(2024, 12, 31, 23, 59, 59), datetime(2025, 1, 1)),
        ),
        "complaints": [
            {},
            complaint,
            complaint,
            {"complaint_id": 8},
            {"date_received": "2013-01-31", "product": "Old"},
        ]
        + _make_row_variants(
            complaint,
            date_received=(*malformed_dates, *edge_case_dates, "03/05/2021"),
            date_sent_to_company=("2021-03-04", "later"),
            complaint_id=(None, -(2**63), 2**63 - 1),
            product=(
                "é",
                "e\N{COMBINING ACUTE ACCENT}",
                "😀" * 100,
                "😀" * 101,
                "vehicle finance",
            ),
            company=("\N{FULLWIDTH TILDE}", "😀", "N/A"),
            complaint_narrative=(
                'a,"b"\r\nc\rd\n\n\\"',
                " padded ",
                "#first",
                "word " * 20_000,
            ),
        ),
        "complaint_updates": [
            {},
            {"complaint_id": 8, "date_received": "2012-01-01", "product": "Old"},
        ]
        + _make_row_variants(
            complaint, product=("Home loan", None), extracted_at=(datetime(2024, 1, 1),)
        ),
        "loan_files": [
            {"body": body}
            for body in (
                "",
                "\N{BYTE ORDER MARK}",
                "\r\n\n",
                "issue_month",
                "grade\nA\nA,B\n",
                '\N{BYTE ORDER MARK}"issue_month",int_rate,interest_rate\r\n\r\n2018-01,1,\r\n"NA","2","1e1"\r\n""',
                "issue_month,loan_amnt\n2018-01,inf\n2018-02,36d\n2018-03,.5\nJan-2018, 7 \n2018-04,1,2\n",
                "issue_month\n2018-01\n2018-02\nJan-2019\nNA\n",
            )
        ],
        "complaint_files": [
            {"body": body}
            for body in (
                "date_received\n2020-01-01\n",
                "Date received,Product\n",
                'Date received,Product\n1/5/17,"two\nlines, ""quoted"""\n1/6/17\n1/7/17,a,b\n \n',
                "Complaint ID,Date received\n1.0,2016-01-01\n9223372036854775808,2016-01-02\n-5,2016-02-01",
            )
        ],
        "macro_unrate": [{}, {"observation_date": "3/15/21", "unrate": math.inf}],
        "macro_cpi": [{}, {"observation_date": "2017-02-01", "cpaltt01usm657n": 5e6}],
        "macro_dff": [
            {"observation_date": date_str, "dff": 1.0005}
            for date_str in (*malformed_dates, *edge_case_dates)
        ],
        "macro_revisions": _make_row_variants(
            {
                "series_name": "unrate",
                "observation_date": "2021-03-01",
                "revised_value": 9.0,
            },
            series_name=("UNRATE", None),
            observation_date=("3/1/21", None, "1999-01-01"),
            revised_value=(math.nan,),
        ),
        "product_crosswalk": [
            {},
            {"product": "NA", "loan_purpose": "NA"},
            {"product": "é", "loan_purpose": "car"},
        ],
    }
