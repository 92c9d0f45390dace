"""Test exact deduplication against an in-memory reference, including oversized buckets that must be split."""

import hashlib
import re
from collections import defaultdict
from unittest import mock

from riskloom.llm import exact_dedup
from riskloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_first_occurrences,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

OUTPUT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for content, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        for rank, row in enumerate(group):
            yield row[0], group[0][0], len(group), rank == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


def test_edge_cases_match_reference_and_preserve_columns(spark):
    rows = make_edge_case_rows() + [
        (100, "Two Words"),
        (101, "T w o\tWords\n"),
        (102, "two words"),
        (103, "T wo\rWor  ds"),
    ]
    marked_rows = mark_exact_duplicates(
        add_colliding_columns(make_documents_df(spark, rows), "KEPT", "keep_id")
    ).collect()
    assert_same_rows(
        ([row[name] for name in ("doc_id", *OUTPUT_COLUMNS)] for row in marked_rows),
        reference_exact_dedup(rows),
    )
    assert_colliding_columns_preserved(marked_rows)


def test_oversized_buckets_are_repartitioned_recursively(spark):
    rows = [
        (n, "hot  text" if n % 3 == 0 else make_random_text(10, n % 150))
        for n in range(450)
    ]
    rows += [(1000 + n, make_random_text(900, 0)) for n in range(20)]
    original_settle = exact_dedup._GraceHashDeduplicator.settle
    with mock.patch.object(
        exact_dedup._GraceHashDeduplicator,
        "settle",
        autospec=True,
        side_effect=original_settle,
    ) as settle_spy:
        marked_df = mark_exact_duplicates(
            make_documents_df(spark, rows), bucket_bytes=2_000
        )
    assert settle_spy.call_count > 1
    assert_same_rows(marked_df.drop("text").collect(), reference_exact_dedup(rows))


def test_hash_table_compares_contents_on_collision():
    assert find_first_occurrences(
        [b"a", b"b", b"a", b"c", b"b", b""], [7, 7, 7, 15, 7, 15]
    ) == [0, 1, 0, 3, 1, 5]


def test_drops_duplicates_with_no_ignored_characters(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab")]
    assert collect_sorted_rows(
        drop_exact_duplicates(make_documents_df(spark, rows), ignored="")
    ) == [(1, "a b"), (2, "ab")]


def test_empty_input_returns_empty_result(spark):
    marked_df = mark_exact_duplicates(make_documents_df(spark, []))
    assert (
        marked_df.columns == ["doc_id", "text", *OUTPUT_COLUMNS]
        and not marked_df.collect()
    )
