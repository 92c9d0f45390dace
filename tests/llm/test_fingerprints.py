"""Test closed syncmers against a reference, and their use in similarity scoring and shared passage detection."""

import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.fingerprints import (
    SyncmerScheme,
    fingerprint_texts,
    jaccard_similarity,
    find_shared_passages,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_spark_hash(data):
    unsigned_hash = xxh64_intdigest(data, 42)
    return unsigned_hash - (unsigned_hash >> 63 << 64)


def reference_anchors(text, k, s):
    data = (text or "").encode()
    smer_hashes = [
        reference_spark_hash(data[start : start + s])
        for start in range(len(data) - s + 1)
    ]
    windows = (
        (start, smer_hashes[start : start + k - s + 1])
        for start in range(len(data) - k + 1)
    )
    syncmers = [
        (start, reference_spark_hash(data[start : start + k]))
        for start, w in windows
        if min(w) in (w[0], w[-1])
    ]
    return syncmers or [(0, reference_spark_hash(data))]


@pytest.mark.parametrize("scheme", [SyncmerScheme(), SyncmerScheme(5, 2)], ids=str)
def test_anchors_match_reference(spark, scheme):
    rows = make_edge_case_rows() + [
        (100 + size, make_random_text(40, size)[:size]) for size in range(25, 120)
    ]
    results = fingerprint_texts(
        add_colliding_columns(make_documents_df(spark, rows), "anchors"), scheme
    ).collect()
    expected = [
        (doc_id, reference_anchors(text, scheme.k, scheme.s)) for doc_id, text in rows
    ]
    assert_same_rows(((row.doc_id, row.anchors) for row in results), expected)
    assert all(
        row.fingerprint == sorted({anchor.hash for anchor in row.anchors})
        for row in results
    )
    assert_colliding_columns_preserved(results)


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (make_random_text(500, seed) for seed in range(3))
    texts = [f"{a} {b}", f"{a} {b}", f"{c} {a}", c, None]
    fingerprints = dict(
        fingerprint_texts(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", "fingerprint")
        .collect()
    )
    pairs_df = spark.createDataFrame(
        [(fingerprints[0], fingerprints[n]) for n in range(1, 5)],
        "x array<long>, y array<long>",
    )
    scores = [
        row[0]
        for row in pairs_df.select(jaccard_similarity(F.col("x"), F.col("y"))).collect()
    ]
    assert scores == [1, pytest.approx(1 / 3, abs=0.05), 0, 0]


def test_shared_passage_is_attributed_to_first_document_only(spark):
    passage = make_random_text(80, 0).encode()
    prefixes = [make_random_text(10 * n, n).encode() + b" " for n in range(1, 4)]
    rows = [
        (n, (prefix + passage).decode() + " " + make_random_text(20, -n - 9))
        for n, prefix in enumerate(prefixes)
    ]
    matches = sorted(
        find_shared_passages(
            make_documents_df(spark, [*rows, (None, passage.decode()), (9, None)])
        ).collect()
    )
    assert [(row.doc_id, row.source_id) for row in matches] == [(1, 0), (2, 0)]
    for row in matches:
        assert row.start - row.source_start == len(prefixes[row.doc_id]) - len(
            prefixes[0]
        )
        assert abs(row.stop - row.start - len(passage)) < 2 * SyncmerScheme().k


def test_fingerprinting_avoids_python_udfs_and_handles_empty_input(spark):
    result_df = fingerprint_texts(make_documents_df(spark, []))
    assert (
        not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
        and not result_df.collect()
    )
