import os

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from riskloom.crosscheck import load_crosscheck_sql
from tests.books import write_edge_case_tables
from tests.support import connect_duckdb, create_local_session, get_sample_folder


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_book() -> str:
    return str(get_sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_book"))


@pytest.fixture(scope="session")
def large_book(tmp_path_factory) -> str:
    """Input tables with the edge-case rows plus enough regular rows to evaluate estimates and models."""
    return write_edge_case_tables(tmp_path_factory.mktemp("large_book"), "sf0.01")


@pytest.fixture(scope="session")
def large_loans(large_book) -> pd.DataFrame:
    """Reference processed loans for ``large_book``, computed with DuckDB."""
    return (
        connect_duckdb(large_book)
        .sql(load_crosscheck_sql("loans_processed"))
        .df()
        .set_index("row_id")
    )
