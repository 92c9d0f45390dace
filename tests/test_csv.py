"""Tests for reading and writing CSV, using Python's csv module as the reference."""

import csv
import gzip
import io
import random
import re
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.crosscheck import load_crosscheck_sql
from riskloom.feeds import LOANS
from riskloom.functions.csv import split_fields, unquote_sql
from riskloom.jobs import JOBS
from riskloom.operators.csv_records import explode_and_repartition_bodies
from riskloom.plans import ingestion
from riskloom.runtime.limits import MAX_RECORD_BYTES, MAX_WHOLE_FILE_BYTES
from riskloom.runtime.session import session_settings
from riskloom.sources import inputs
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.csv_tables import read_csv_table
from riskloom.sources.record_boundaries import RecordBoundaries, read_lines
from riskloom.sources.tables import CSV, write_and_read_table
from tests.books import read_sample_table, write_input_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)

BLOCK_READ_CONF = {
    MAX_WHOLE_FILE_BYTES.setting: "0",
    "spark.sql.files.maxPartitionBytes": "2000",
}
PARAMETRIZE_READ_MODES = pytest.mark.parametrize(
    "settings", [{}, BLOCK_READ_CONF], ids=["whole", "in blocks"]
)


def make_special_character_rows(num_rows, num_columns, seed=0):
    """Generate synthetic rows full of CSV special characters. Some fields span multiple blocks."""
    rng = random.Random(seed)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "#",
        "é",
        "😀",
        "word",
        "\n\n",
    ]
    lengths = [0, 1, 2, 3, 5, 8] * 30 + [3_000]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.choice(lengths)))
            for _ in range(num_columns)
        )
        for _ in range(num_rows)
    ]


def to_csv_bytes(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def read_in_order(spark, directory):
    """Read a CSV table and return its header followed by its rows in file order."""
    df = read_csv_table(spark, str(directory), "place")
    rows = sorted(df.collect(), key=lambda row: row.place)
    return [tuple(row[:-1]) for row in (df.columns, *rows)]


def reference_csv_records(body):
    return [
        row
        for row in csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
        if row
    ]


def replace_empty_with_null(rows):
    return [tuple(field or None for field in row) for row in rows]


@PARAMETRIZE_READ_MODES
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "left_out",
    ["", "\n", "\r\n"],
    ids=["multi-line", "lone returns", "one record per line"],
)
def test_files_with_same_header_preserve_values_and_order(
    spark, tmp_path, settings, line_end, left_out
):
    header = ("a, b", "c", "d")
    rows = [
        tuple("".join(c for c in field if c not in left_out) for field in row)
        for row in make_special_character_rows(300, 3)
    ]
    for name, file_rows in {"1.csv": rows[:100], "2.csv": rows[100:]}.items():
        body = to_csv_bytes(
            [header, *file_rows, (), ("short",)],
            lineterminator=line_end,
            quoting=csv.QUOTE_ALL,
        )
        (tmp_path / name).write_bytes(b"\xef\xbb\xbf" + body)
    padded_row = ("short", "", "")
    with session_settings(spark, settings):
        assert read_in_order(spark, tmp_path) == replace_empty_with_null(
            [header, *rows[:100], padded_row, *rows[100:], padded_row]
        )


@PARAMETRIZE_READ_MODES
def test_files_are_unioned_by_column_name_in_order(spark, tmp_path, settings):
    first_rows = make_special_character_rows(300, 3)
    second_rows = make_special_character_rows(100, 2, seed=1)
    third_rows = make_special_character_rows(20, 2, seed=2)
    (tmp_path / "1 a+b%.csv").write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes([("a", "b, c", "d"), (), *first_rows])
    )
    (tmp_path / "2.csv").write_bytes(
        to_csv_bytes(
            [(), ("d", "a"), *second_rows], lineterminator="\n", quoting=csv.QUOTE_ALL
        )[:-1]
    )
    (tmp_path / "3.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([("a", "d"), *third_rows]))
    )
    (tmp_path / "4.csv").write_bytes(b"")
    with session_settings(spark, settings):
        header, *rows = read_in_order(spark, tmp_path)
    assert header == ("a", "b, c", "d")
    assert rows == replace_empty_with_null(
        first_rows
        + [(a, None, d) for d, a in second_rows]
        + [(a, None, d) for a, d in third_rows]
    )


@pytest.mark.parametrize(
    "other_file",
    ["a,b\n", 'a,b\n"1\n2",3\n', "b,a\n"],
    ids=["plain", "multi-line", "by name"],
)
def test_read_csv_table_raises_on_extra_fields(spark, tmp_path, other_file):
    (tmp_path / "t.csv").write_text("a,b\n1,2,3\n")
    (tmp_path / "u.csv").write_text(other_file)
    with pytest.raises(PySparkException, match="t.csv has a record with more fields"):
        read_in_order(spark, tmp_path)


# Synthetic files with quotes inside unquoted fields and other parser edge cases.
EDGE_CASE_FILES = {
    "tidy": 'a,b\r\n"x, ""y""",\r\n\r\n"",z\\\r\n# ,2',
    "one bare quote": 'a,b\n1,my 5" phone\n2,x\n3,y\n',
    "two bare quotes and CRLF": 'a,b\r\n1,my 5" phone\r\n2,x\r\n3,"two\r\nlines"\r\n4,a 7" tablet\r\n5,z\r\n',
    "mark and broken header": '\ufeff\n"a\n\nwrapped",b\n1,"said" so"\n \n"2\n",""\n',
}


@PARAMETRIZE_READ_MODES
@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_read_csv_table_matches_python_csv_on_edge_cases(
    spark, tmp_path, settings, name
):
    (tmp_path / "t.csv").write_bytes(EDGE_CASE_FILES[name].encode())
    expected = [(*row, "")[:2] for row in reference_csv_records(EDGE_CASE_FILES[name])]
    with session_settings(spark, settings):
        assert read_in_order(spark, tmp_path) == replace_empty_with_null(expected)
        if name == "tidy":
            assert "FileScan csv" in get_physical_plan(
                read_csv_table(spark, str(tmp_path), "place")
            )


@pytest.mark.parametrize("way", ["table of bodies", "whole", "in blocks"])
def test_record_splitting_matches_python_csv_on_arbitrary_text(spark, tmp_path, way):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "word", " ", "\0"]
    random_bodies = [
        "".join(rng.choices(tokens, k=size)) for size in [3, 10, 40] * 10 + [4_000] * 3
    ]
    long_header = '"' + "wrapped\n" * 700 + '",b\n1,"' + "line\n" * 1_000 + '"\n2,3'
    bodies = [
        *EDGE_CASE_FILES.values(),
        long_header,
        "\n" * 5_000 + "a\n1",
        "\ufeff",
        *random_bodies,
    ]

    expected = []
    for file_id, body in enumerate(bodies, start=1):
        (tmp_path / f"{file_id:03}.csv").write_bytes(body.encode())
        if reference_csv_records(body + "\nend")[-1] == ["end"]:
            header, *records = reference_csv_records(body) or [None]
            expected.append((file_id, False, header, records))
        else:
            expected.append(
                (file_id, True, None, [line for line in body.splitlines() if line][1:])
            )

    with session_settings(spark, BLOCK_READ_CONF if way == "in blocks" else {}):
        if way == "table of bodies":
            bodies_df = spark.createDataFrame(
                list(enumerate(bodies, start=1)), "file_id long, body string"
            )
            records = explode_and_repartition_bodies(
                bodies_df.withColumn("file_name", F.lit("")), {"a": ["a"]}
            )
        else:
            records = CsvFiles(spark, [str(tmp_path)]).records({"a": ["a"]})
        unquoted_fields = F.expr(f"transform(fields, field -> {unquote_sql('field')})")
        rows = (
            records.withColumn("fields", split_fields("record"))
            .withColumn("fields", unquoted_fields)
            .collect()
        )
    actual = {
        row.file_id: (
            row.layout.unclosed,
            None if row.layout.unclosed else row.layout.header,
            [],
        )
        for row in rows
    }
    for row in sorted(
        (row for row in rows if row.record is not None), key=lambda row: row.position
    ):
        actual[row.file_id][2].append(row.record if row.layout.unclosed else row.fields)
    assert [(file_id, *actual[file_id]) for file_id in sorted(actual)] == expected


@PARAMETRIZE_READ_MODES
def test_read_csv_table_raises_on_unclosed_quote(spark, tmp_path, settings):
    (tmp_path / "t.csv").write_text('a,b\n1,"2\n3,4\n')
    with session_settings(spark, settings), pytest.raises(
        PySparkException, match="t.csv has an unclosed quote"
    ):
        read_in_order(spark, tmp_path)


def test_quarantines_malformed_large_files_and_loads_valid_files(spark, tmp_path):
    files = {
        "good.csv": 'issue_month,"odd\nname"\n2018-01,x\n',
        "never closed.csv": 'issue_month\n2018-02\n"2018-03\n2018-04\n',
        "closed too late.csv": 'issue_month\n"2018-05\n'
        + "2018-06\n" * 1_000
        + '2018-07"\n',
    }
    (tmp_path / "loan_files").mkdir()
    for name, body in files.items():
        (tmp_path / "loan_files" / name).write_text(body)
    with session_settings(spark, BLOCK_READ_CONF | {MAX_RECORD_BYTES.setting: "3000"}):
        loans_df = ingestion.ingest_loan_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_rows(loans_df.select("issue_month")) == [("2018-01",)]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out/loan_records/outcome=rejected")
    )
    assert collect_sorted_rows(
        quarantine_df.groupBy("file_name", "reason").count()
    ) == [
        ("closed too late.csv", "unclosed_quote", 1_002),
        ("never closed.csv", "unclosed_quote", 3),
    ]


def test_multiline_records_are_reassembled_without_full_shuffle(spark, tmp_path):
    # Synthetic records spanning three lines each.
    expected = [(1 + 3 * i, f'{i},"first\n\nthird {i}",end') for i in range(20_000)]
    (tmp_path / "t.csv").write_text(
        "\n".join(["a,b,c", *(record for _, record in expected)])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        records_df = (
            RecordBoundaries(read_lines(spark, [str(tmp_path)]))
            .records()
            .select("position", "record")
        )
        assert collect_sorted_rows(records_df) == expected
    plan = spark._jvm.PythonSQLUtils.explainString(
        records_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]
    assert 0 < sum(shuffle_row_counts) < len(expected) / 50


def test_reads_header_with_thousands_of_columns(spark, tmp_path):
    column_names = [f"column\n{i}" for i in range(2_500)]
    (tmp_path / "t.csv").write_bytes(to_csv_bytes([column_names]))
    assert CsvFiles(spark, [str(tmp_path)]).column_names() == column_names


def test_csv_conversion_is_cached_until_files_change_and_infers_undeclared_types(
    spark, tmp_path
):
    def read_loans():
        return inputs.read_input(spark, str(tmp_path), LOANS)

    body = (
        "issue_month,n,x,flag,note,blank\n2018-01,1,2,TRUE,7,\n2018-02,-3,NA,false,a,\n"
    )
    (tmp_path / "loans.csv").write_text(body)
    initial_df = read_loans()
    assert [dtype for _, dtype in initial_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    with mock.patch.object(
        inputs, "read_csv_table", side_effect=AssertionError("the files are unchanged")
    ):
        assert read_loans().inputFiles() == initial_df.inputFiles()
    (tmp_path / "loans.csv").write_text("issue_month\n2019-01\n")
    assert collect_sorted_rows(read_loans()) == [("2019-01",)]
    assert collect_sorted_rows(initial_df) == [
        ("2018-01", 1, 2.0, True, "7", None),
        ("2018-02", -3, None, False, "a", None),
    ]


def test_same_file_name_in_different_directories_does_not_collide(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "loans.csv").write_text("issue_month\n2018-01\n")
    assert (
        ingestion.issue_month_column_parse(
            spark, {"loan_files": f"{tmp_path}/*day"}
        ).count()
        == 2
    )


def test_written_csv_is_standard_and_round_trips(spark, tmp_path):
    rows = [*make_special_character_rows(300, 2), (None, ""), ("NULL", None)]
    stored_df = write_and_read_table(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path), "t", CSV
    )
    assert_same_rows(stored_df.collect(), rows)
    records = []
    for part_file in (tmp_path / "t").glob("*.csv"):
        header, *file_rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == ["a", "b"]
        records += file_rows
    assert_same_rows(records, [(a or "", b or "") for a, b in rows])


@PARAMETRIZE_READ_MODES
@pytest.mark.parametrize(
    "job", ["ingest_loan_files", "ingest_complaint_files", "validate_raw_files"]
)
def test_directory_input_matches_table_of_file_bodies(
    spark, small_book, tmp_path, settings, job
):
    tables = {}
    for name in ("loan_files", "complaint_files"):
        (tmp_path / name).mkdir()
        for file in read_sample_table(name).to_pylist():
            (tmp_path / name / file["file_name"]).write_bytes(file["body"].encode())
        bodies_df = spark.read.parquet(f"{small_book}/{name}.parquet")
        tables[name] = bodies_df.withColumn(
            "file_id", F.xxhash64("file_name")
        ).toArrow()
    with session_settings(spark, settings):
        result_df = JOBS[job](spark, str(tmp_path))
    assert_matches_sql(
        result_df,
        connect_duckdb(write_input_tables(tmp_path / "bodies", **tables)),
        load_crosscheck_sql(job),
    )


@pytest.mark.parametrize(
    "job", ["ingest_loan_files", "validate_raw_files", "stream_complaint_files"]
)
def test_repartitioning_large_file_bodies_preserves_results(spark, odd_book, job):
    with session_settings(spark, {MAX_WHOLE_FILE_BYTES.setting: "60"}):
        result_df = JOBS[job](spark, odd_book)
    assert_matches_sql(result_df, connect_duckdb(odd_book), load_crosscheck_sql(job))


@pytest.fixture
def faulty_deliveries(tmp_path):
    files = {
        "loan_files/a.csv": "issue_month,grade,gradee\n2018-01,A\n2018-02,B,,extra\n",
        "loan_files/b.csv": "issued\n2018-03\n",
        "loan_files/c.csv": "",
        "loan_files/d.csv": "issue_month\n",
        "complaint_files/a.csv": "",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    return str(tmp_path)


def test_rejected_files_and_records_are_quarantined_with_reason(
    spark, faulty_deliveries, tmp_path
):
    loans_df = ingestion.ingest_loan_files(
        spark, faulty_deliveries, str(tmp_path / "out")
    )
    assert collect_sorted_rows(loans_df.select("issue_month", "grade")) == [
        ("2018-01", "A")
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out/loan_records/outcome=rejected")
    )
    assert collect_sorted_rows(
        quarantine_df.select("file_name", "reason", "record")
    ) == [
        ("a.csv", "too_many_fields", "2018-02,B,,extra"),
        ("b.csv", "missing_required", "2018-03"),
        ("c.csv", "empty", None),
    ]


def test_file_report_lists_missing_and_unknown_columns(
    spark, faulty_deliveries, tmp_path
):
    ingestion.validate_raw_files(spark, faulty_deliveries, str(tmp_path / "out"))
    report_df = spark.read.parquet(str(tmp_path / "out/file_checks"))
    report_row = report_df.filter(
        "dataset = 'loan_files' AND file_name = 'a.csv'"
    ).first()
    assert report_row.unknown_names == ["gradee"]
    assert (
        "sub_grade" in report_row.absent_names
        and "grade" not in report_row.absent_names
    )


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_complaint_files(spark, str(tmp_path / "nowhere"))
