"""Tests for the corpus reports on the sample tables, checked against reference SQL and held-out labels."""

import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries
from tests.books import read_sample_table
from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_matches_sql, connect_duckdb, get_sample_folder


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_report_matches_reference_sql(spark, tmp_path, report, sql):
    sample_table = read_sample_table("documents")
    edge_case_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()],
        sample_table.schema,
    )
    pq.write_table(
        pa.concat_tables([sample_table, edge_case_table]),
        tmp_path / "documents.parquet",
    )
    assert_matches_sql(report(spark, str(tmp_path)), connect_duckdb(tmp_path), sql)


def test_language_detection_accuracy_on_held_out_documents(spark):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table("documents", "sf0.01").to_pylist()
    }
    predictions = queries.document_languages(
        spark, str(get_sample_folder("sf0.01"))
    ).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_languages
    }
    is_correct = [
        row.lang_pred == true_languages[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_recall_per_class_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table("labels", "sf0.01").to_pylist()
    }
    predictions = queries.document_quality(
        spark, str(get_sample_folder("sf0.01"))
    ).collect()
    assert len(predictions) == len(read_sample_table("documents", "sf0.01"))
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_extracts_exact_article_text_from_sample_pages(spark, small_book):
    def extract_article(page_html):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_sample_table("pages").to_pylist()
    }
    actual = queries.page_texts(spark, small_book).collect()
    assert {row.page_id: row.text for row in actual} == expected and all(
        row.n_chars == len(row.text) for row in actual
    )
