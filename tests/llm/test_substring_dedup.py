"""Removing repeated passages, against a set of all windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.llm.count_min import SATURATED, ShardedCountMin
from riskloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def reference_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        matches = list(re.finditer(r"([^ \t-\r]+)[ \t-\r]*", text or ""))
        words, removed_positions = [match[1] for match in matches], set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        if removed_positions:
            text = text[: matches[0].start()] + "".join(
                match[0]
                for n, match in enumerate(matches)
                if n not in removed_positions
            )
        yield doc_id, text, len(words), len(removed_positions)


def make_shared_passage_rows():
    rng = random.Random(0)
    passages = [
        make_random_text(length, 50 + length) for length in (12, 19, 20, 21, 45, 80)
    ]
    rows = [
        (
            200 - n,
            f"{make_random_text(n % 9, n)}\n{rng.choice(passages)}  {make_random_text(n % 31, -n)}",
        )
        for n in range(150)
    ]
    return rows + [
        (300, "la " * 70),
        (301, f"{passages[4]} {passages[4]}".replace(" ", "\t")),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 20_000},
        {"block_bytes": 20_000, "crowded_route": 10},
        {"window": 3},
    ],
    ids=["defaults", "small blocks and sketch", "crowded routes", "short windows"],
)
def test_deduplication_matches_brute_force_reference(spark, options):
    rows = make_edge_case_rows() + make_shared_passage_rows()
    actual = remove_repeated_passages(
        add_colliding_columns(make_documents_df(spark, rows), "n_words"), **options
    ).collect()
    expected = reference_substring_dedup(rows, options.get("window", 20))
    assert_same_rows(
        ((row.doc_id, row.text, row.n_words, row.n_removed) for row in actual), expected
    )
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.removed)
        for row in actual
    )
    assert_colliding_columns_preserved(actual)


def test_matches_windows_on_original_text_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c"), (2, " x\ta b c d\n\ny  z "), (3, "b c d q")]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a b c", 3, 0, []),
        (2, " x\td\n\ny  z ", 7, 3, [(1, 4)]),
        (3, "q", 4, 3, [(0, 3)]),
    ]
    assert (
        get_physical_plan(deduplicated_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        >= 2
    )


@pytest.mark.parametrize("width", [50, 100_000])
def test_merged_sketches_never_underestimate(width):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 3_000, np.uint64)
    blocks = [rng.choice(keys, 1_000) for _ in range(3)] + [
        np.repeat(keys[0], 70_000),
        keys[:0],
    ]
    sketch = ShardedCountMin(shards=4, width=width)
    partial_sketches = pa.concat_tables(
        sketch.sketch(block_id, block) for block_id, block in enumerate(blocks)
    )
    merged_counts = pa.concat_tables(
        sketch.merge(partial_sketches.filter(pc.field("shard") == shard))
        for shard in (2, 0, 3, 1)
    )
    estimates = [
        sketch.estimates(block, merged_counts.filter(pc.field("block") == block_id))
        for block_id, block in enumerate(blocks)
    ]
    _, inverse_indices, counts = np.unique(
        np.concatenate(blocks), return_inverse=True, return_counts=True
    )
    overcounts = (
        np.concatenate(estimates) - np.minimum(counts, SATURATED)[inverse_indices]
    )
    assert overcounts.min() >= 0 and overcounts.any() == (width == 50)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(make_documents_df(spark, rows)).select(
                "doc_id", "text"
            )
        )
        == rows
    )
