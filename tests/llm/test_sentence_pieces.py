"""Tests for SentencePiece encoding and decoding, checked against the reference library."""

from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm import sentence_pieces
from riskloom.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    merge_by_agenda,
    piece_codec,
)
from riskloom.llm.vocabularies import SENTENCE_PIECE_FILE, read_vocabulary
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(None, SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    ("word", "costs", "pieces"),
    [
        ("", {}, []),
        ("abc", {"ab": 2, "bc": 1}, ["a", "bc"]),
        ("aaa", {"aa": 1}, ["aa", "a"]),
        ("abcd", {"bc": 1, "ab": 2, "cd": 3, "bcd": 4}, ["a", "bcd"]),
        ("aaaaa", {"aa": 5, "aaa": 1, "aaaaa": 9}, ["aaaaa"]),
    ],
)
def test_merges_lowest_cost_pair_first_and_leftmost_on_ties(word, costs, pieces):
    assert merge_by_agenda(word, costs) == pieces


def test_edge_case_rows_match_sentencepiece(spark, library):
    docs_df = add_colliding_columns(
        make_documents_df(
            spark, make_edge_case_rows() + [(99, " " * 70 + "x" + " " * 33)]
        ),
        "ids",
    )
    encoded_rows = encode_pieces(docs_df, decode=True, check_whole_texts=True).collect()
    assert len(encoded_rows) == len(make_edge_case_rows()) + 1
    assert [row.ids for row in encoded_rows] == [
        library.encode(row.text or "") for row in encoded_rows
    ]
    assert [row.decoded for row in encoded_rows] == [
        (row.text or "").replace("▁", " ") for row in encoded_rows
    ]
    assert_colliding_columns_preserved(encoded_rows)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \nthe▁ing1"), min_size=1, max_size=4))
def test_encoding_arbitrary_text_matches_sentencepiece(model, library, texts):
    assert piece_codec(model).encode_batch(texts).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        min_size=1,
    )
)
@example([[3 + 0xD7, 1, 3 + 0xA8], [3 + 0xD7, 3 + 0xA8, 3 + 0xFF]])
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    decoded = piece_codec(model).decode_batch(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_encoding_raises_on_mismatch_with_sentencepiece(model):
    with mock.patch.object(
        sentence_pieces, "merge_by_agenda", lambda word, costs: list(word)
    ):
        with pytest.raises(ValueError, match="differently"):
            PieceCodec(model).encode_batch(["hello world"])


def test_decoding_handles_null_and_out_of_range_ids(spark, library):
    rows = [
        (1, None),
        (2, []),
        (3, [1, *library.encode("a b"), 2]),
        (4, [None, -1, 10**12]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<long>")
    ).drop("ids")
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "a b"),
        (4, library.decode([0, 0, 0])),
    ]


def test_empty_input_returns_empty_result(spark):
    assert not decode_pieces(encode_pieces(make_documents_df(spark, []))).collect()
