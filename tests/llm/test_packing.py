"""Tests that sequence packing preserves every token ID, respects all three limits and minimizes padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_examples,
    pack_by_dot_product,
    assign_sequences,
    tokenize_documents,
    tokenize_instructions,
)
from riskloom.llm.vocabularies import BYTE_PAIR_FILE, pack_ids, read_vocabulary
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_PAIR_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_group_sequences(assigned_segments, limits):
    """Group segments by sequence in offset order, asserting that they are contiguous and within the limits."""
    sequences = defaultdict(list)
    for segment in sorted(assigned_segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for segments in sequences.values():
        assert (
            len(segments) <= limits.segments
            and sum(segment.length for segment in segments) <= limits.tokens
        )
        assert sum(segment.loss_tokens for segment in segments) <= limits.loss_tokens
    return sequences


def test_assigns_each_token_of_edge_case_documents_to_one_segment(spark, ids_of):
    examples_df = tokenize_documents(
        add_colliding_columns(
            make_documents_df(spark, make_edge_case_rows()), "ids", "length", "offset"
        )
    )
    assigned_segments = assign_sequences(
        split_examples(examples_df.drop("text")), pool_size=40
    ).collect()
    encoded = [(doc_id, [*ids_of(text), 0]) for doc_id, text in make_edge_case_rows()]
    starts = (
        (doc_id, start, ids)
        for doc_id, ids in encoded
        for start in range(0, len(ids), 1024)
    )
    expected = [
        (doc_id, start, pack_ids(ids[start : start + 1024]), len(ids))
        for doc_id, start, ids in starts
    ]
    assert_same_rows(
        (
            (row.doc_id, row.start, row.ids, row.example_tokens)
            for row in assigned_segments
        ),
        expected,
    )
    validate_and_group_sequences(assigned_segments, SequenceLimits())
    assert_colliding_columns_preserved(assigned_segments)


def test_split_examples_matches_token_by_token_reference(spark):
    limits = SequenceLimits(tokens=5, loss_tokens=3)
    expected = []
    cases = [
        (total_tokens, prompt_tokens)
        for total_tokens in range(14)
        for prompt_tokens in (None, *range(-1, total_tokens + 2))
    ]
    for example_id, (total_tokens, prompt_tokens) in enumerate(cases):
        segments = []
        for position in range(total_tokens):
            is_loss_token = position >= (prompt_tokens or 0)
            if (
                not segments
                or segments[-1][2] == 5
                or segments[-1][3] + is_loss_token > 3
            ):
                segments.append([example_id, position, 0, 0])
            segments[-1][2] += 1
            segments[-1][3] += is_loss_token
        expected += segments
    rows = [
        (example_id, pack_ids(range(total_tokens)), prompt_tokens)
        for example_id, (total_tokens, prompt_tokens) in enumerate(cases)
    ] + [(-1, None, 1)]
    segments_df = split_examples(
        spark.createDataFrame(rows, "number int, ids binary, prompt_tokens int"), limits
    )
    assert_same_rows(
        segments_df.select("number", "start", "length", "loss_tokens").collect(),
        expected,
    )


def test_packs_and_assembles_instructions_within_all_limits(spark, ids_of):
    # Synthetic prompts and responses with widely varying lengths.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (
            n,
            make_random_text(rng.choice([1, 5, 30]), n),
            make_random_text(rng.choice([1, 3, 12]), -n),
        )
        for n in range(300)
    ]
    rows += [
        (300, None, None),
        (301, make_random_text(100, 0), make_random_text(100, 1)),
    ]
    instructions_df = spark.createDataFrame(
        rows, "id int, prompt string, response string"
    )
    segments_df = split_examples(tokenize_instructions(instructions_df), limits)
    assigned_df = assign_sequences(segments_df, limits)
    sequences = validate_and_group_sequences(assigned_df.collect(), limits)

    loss_tokens_by_id, total_tokens = Counter(), 0
    for segment in assigned_df.collect():
        loss_tokens_by_id[segment.id] += segment.loss_tokens
        total_tokens += segment.length
    assert loss_tokens_by_id == {
        n: len(ids_of(response)) + 1 for n, _, response in rows
    }
    assert len(sequences) <= 1.15 * max(
        total_tokens / 128, loss_tokens_by_id.total() / 48
    )
    for row in assemble_sequences(assigned_df).collect():
        assert row.ids == b"".join(
            segment.ids for segment in sequences[row.sequence_id]
        )
        assert row.segments == [
            (segment.length, segment.loss_tokens)
            for segment in sequences[row.sequence_id]
        ]
    assert collect_sorted_rows(
        assign_sequences(segments_df.repartition(3), limits)
    ) == collect_sorted_rows(assigned_df)


def test_dot_product_packing_pairs_complementary_segments():
    lengths = np.array([5, 5, 5, 5])
    loss_tokens = np.array([1, 1, 5, 5])
    sequence_ids, _ = pack_by_dot_product(
        lengths, loss_tokens, SequenceLimits(10, 4, 6)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]
    with pytest.raises(ValueError, match="exceeds"):
        pack_by_dot_product(lengths, loss_tokens, SequenceLimits(10, 4, 4))


def test_packing_has_low_padding_overhead():
    lengths = np.random.default_rng(0).integers(1, 1025, 8_000)
    sequence_ids, _ = pack_by_dot_product(lengths, lengths, SequenceLimits())
    assert lengths.sum() / (1024 * len(set(sequence_ids))) > 0.985


def test_empty_input_returns_empty_result(spark):
    assert not assemble_sequences(
        assign_sequences(
            split_examples(tokenize_documents(make_documents_df(spark, [])))
        )
    ).collect()
