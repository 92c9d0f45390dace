"""Test the pipeline on sample documents with injected defects, and each stage on edge-case and empty input."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.vocabularies import BYTE_PAIR_FILE, pack_ids, read_vocabulary
from riskloom.runtime.scratch import materialize_as_table
from tests.books import read_sample_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_removes_injected_defect_and_keeps_original(spark, tmp_path):
    sample = read_sample_table("documents", "sf0.01")
    labels = read_sample_table("labels", "sf0.01")
    high_quality_ids = {
        row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1
    }
    texts = sorted(
        (
            row["text"]
            for row in sample.to_pylist()
            if row["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    # Synthetic documents: high-quality texts with the word order reversed, plus defective variants.
    original, other = (" ".join(text.split()[::-1]) for text in (texts[-1], texts[-30]))
    injected_docs = {
        -1: original,
        5001: " | ".join(other.split()),
        5002: original.replace(" ", "", 1),
        5003: original + " end",
        5004: other + "\n" + " ".join(original.split()[100:160]),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_docs.items()
    ]
    corpus = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    pq.write_table(corpus, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_as_table(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        docs_df, rows_by_id = output_df, {
            row.doc_id: row for row in output_df.collect()
        }
        retained_ids_by_stage.append(sorted(rows_by_id.keys() & injected_docs))
    assert retained_ids_by_stage == [
        [-1, 5002, 5003, 5004],
        [-1, 5003, 5004],
        [-1, 5004],
        [-1, 5004],
    ]
    assert rows_by_id[5004].text == other + "\n" and all(
        row.n_chars == len(row.text) for row in rows_by_id.values()
    )

    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_PAIR_FILE))
    token_ids = {
        doc_id: [*reference_tokenizer.encode(row.text).ids, 0]
        for doc_id, row in rows_by_id.items()
    }
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    assert all(
        s.ids_crc32
        == zlib.crc32(pack_ids(token_ids[s.doc_id][s.start : s.start + s.length]))
        for s in segments
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path, name, stage
):
    pq.write_table(read_sample_table("labels")[:0], tmp_path / "labels.parquet")
    docs_df = add_colliding_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "score",
        "kept",
        "n_removed",
        "fingerprint",
        "length",
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    if name != STAGE_NAMES[-1]:
        assert result_df.dtypes == docs_df.dtypes
        assert_colliding_columns_preserved(result_df.collect())
    assert (12,) in collect_sorted_rows(result_df.select("doc_id"))
    assert not stage(spark, make_documents_df(spark, []), str(tmp_path)).collect()
