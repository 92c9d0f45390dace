"""Tests for incremental token counts, checked against fully re-encoding each edited version."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.segment_tree import SegmentTree
from riskloom.llm.token_counts import apply_edits, index_tokens
from riskloom.llm.vocabularies import (
    BYTE_PAIR_FILE,
    BytePairEncoder,
    byte_pairs,
    pack_ids,
    read_vocabulary,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows

EDIT_SCHEMA = "doc_id long, edit_id long, start long, deleted long, inserted string"

# Fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [*" \n\xa0 \x1c'sé1.!語😀", "  ", "ll", "the", "<|endoftext|>", "<|"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(None, BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def apply_edit(text, start, deleted, inserted):
    start = max(start or 0, 0)
    return text[:start] + (inserted or "") + text[start + max(deleted or 0, 0) :]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(definition, ids_of, texts):
    encoder = byte_pairs(definition)
    expected = [pack_ids(ids_of(text)) for text in texts]
    assert [
        b"".join(encoder.encode_chunks(encoder.chunks(text))) for text in texts
    ] == expected
    assert encoder.encode_batch(pa.array(texts)).to_pylist() == expected


def test_other_tokenizer_type_encodes_without_chunking():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Some words, here.", add_special_tokens=False)
        .ids
    )
    encoder = BytePairEncoder(path.read_bytes())
    assert len(encoder.chunks("Some words, here.")) == 1
    assert encoder.encode_batch(pa.array(["Some words, here."])).to_pylist() == [
        pack_ids(expected)
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(-2, 80), st.integers(-1, 20), TEXT_STRATEGY), max_size=6
    ),
    st.integers(1, 12),
)
def test_segment_tree_matches_reference_after_arbitrary_edits(
    definition, ids_of, text, edits, leaf_chars
):
    encoder = byte_pairs(definition)
    tree = SegmentTree.build(text, encoder, leaf_chars)
    for edit in edits:
        tree = SegmentTree.load(text, tree.nodes)
        tree.replace(*edit, encoder, leaf_chars)
        text = apply_edit(text, *edit)
        assert (tree.text, tree.n_tokens) == (text, len(ids_of(text)))


def test_insertions_in_long_text_reencode_only_nearby_characters(definition, ids_of):
    encoder = byte_pairs(definition)
    inserted_text = make_random_text(500, 1)
    tree = SegmentTree.build(make_random_text(20_000, 0), encoder, 256)
    assert (
        max(
            tree.replace(5_000 + n, 0, character, encoder, 256)
            for n, character in enumerate(inserted_text)
        )
        < 1_200
    )
    assert inserted_text in tree.text and tree.n_tokens == len(ids_of(tree.text))


def test_applies_edge_case_edits_in_order_across_successive_batches(spark, ids_of):
    rows = make_edge_case_rows()
    edit_log = [
        (0, None, None, None, "from nothing"),
        (0, 1, 4, 1, None),
        (3, 1, 2, 3, "x"),
        (3, 1, 2, 3, "x"),
    ]
    edit_log += [
        (4, 5, 1, 10**12, ""),
        (5, 2, 99, 0, "a"),
        (5, 2, 99, 0, "b"),
        (None, 1, 0, 0, "x"),
        (77, 1, 0, 0, "x"),
    ]
    edit_log += [
        (12, n, 97 * n, n % 5, make_random_text(n % 3, n)) for n in range(1_500)
    ]
    edits_df = add_colliding_columns(
        spark.createDataFrame(edit_log[::-1], EDIT_SCHEMA), "text", "tree"
    )
    index_df = index_tokens(
        add_colliding_columns(make_documents_df(spark, rows), "tree", "n_tokens")
    )
    for _ in range(2):
        index_df, expected = apply_edits(index_df, edits_df), []
        for doc_id, text in rows:
            doc_edits = [
                edit[2:]
                for edit in edit_log
                if doc_id is not None and edit[0] == doc_id
            ]
            edited_text = text or ""
            for edit in doc_edits:
                edited_text = apply_edit(edited_text, *edit)
            expected.append(
                (
                    doc_id,
                    edited_text,
                    len(ids_of(edited_text)),
                    len(ids_of(text or "")),
                    len(doc_edits),
                )
            )
        assert_same_rows(index_df.drop("tree", "reencoded_chars").collect(), expected)
        rows = [row[:2] for row in expected]


def test_empty_inputs_return_empty_result(spark):
    assert not apply_edits(
        index_tokens(make_documents_df(spark, [])),
        spark.createDataFrame([], EDIT_SCHEMA),
    ).collect()
