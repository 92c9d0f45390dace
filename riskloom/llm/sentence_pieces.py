"""SentencePiece encoding and decoding for BPE vocabularies.

Encoding keeps a priority queue of the adjacent symbol pairs that form a piece, and always merges the
highest-scoring pair, breaking ties by leftmost position. A merge cannot span two characters that are
never adjacent in any piece, so texts are split into words at those boundaries, and each distinct word
is encoded once and cached. Every Arrow batch is validated against the ``sentencepiece`` library, which
also supplies the model's own text normalisation. A mismatch fails the job.
"""

import os
import sys
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import batched, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import lengths_to_offsets, raw, sliced_udf, to_python_list
from riskloom.llm.columns import sanitize_text, with_struct_fields
from riskloom.llm.vocabularies import (
    ID_BYTES,
    SENTENCE_PIECE_FILE,
    ChunkCache,
    pack_ids,
    read_vocabulary,
)

type ModelPath = str | os.PathLike | None

_SPACE_MARK = "▁"
_WORDS_PER_CHECK = 100

# A control id decodes to an empty string but separates the bytes around it. The decoder represents it with the
# sentinel 0xFF, which never occurs in UTF-8; the byte piece for 0xFF is remapped to 0xFE, which is also invalid.
_CONTROL = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: None}


def encode_pieces(
    docs: DataFrame,
    model: ModelPath = None,
    *,
    decode: bool = False,
    check_whole_texts: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full ``text``, without BOS or EOS tokens.

    A null or empty text has no ids. Rows are encoded independently, so duplicates get the same ids.
    Merging takes ``O(n log n)`` time for a word of any length. Other columns are preserved unless
    they share a name with an output column. Empty input returns an empty result.

    Args:
        model: Path to a SentencePiece model. Defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
        decode: Also add a ``decoded`` column with the text decoded from the ids.
        check_whole_texts: Validate every full text against the library, which doubles the cost.
            Otherwise only the words that missed the cache in each batch are validated.
    """

    def encode_texts(codec: PieceCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode_batch(to_python_list(texts), check_whole_texts)
        fields = (
            {"ids": ids, "decoded": codec.decode_batch(ids)} if decode else {"ids": ids}
        )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_struct_fields(
        docs,
        _make_codec_udf(docs, model, encode_texts, return_type)(sanitize_text()),
        "text",
    )


def decode_pieces(encoded_df: DataFrame, model: ModelPath = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    A null array is treated as empty. Null and out-of-vocabulary ids decode to the unknown piece,
    control ids to an empty string, and each invalid UTF-8 byte to the replacement character.
    """
    decode_udf = _make_codec_udf(encoded_df, model, PieceCodec.decode_batch, "string")
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array().cast("array<long>"))
    return with_struct_fields(
        encoded_df, F.struct(decode_udf(ids).alias("decoded")), "ids"
    )


def merge_by_agenda(word: str, costs: Mapping[str, float]) -> list[str]:
    """Merge the characters of a word into pieces using a min-heap, lowest cost first.

    Symbols are indexed by start offset. ``ends`` holds each symbol's end offset, or 0 once it has been
    merged into its predecessor. A heap entry is stale if its two symbols no longer span exactly its range.
    """
    size = len(word)
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pair_costs = map(costs.get, map(add, word, word[1:]))
    heap = [
        (cost, start, start + 2)
        for start, cost in enumerate(pair_costs)
        if cost is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := costs.get(word[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], end))
        if end < size and (cost := costs.get(word[start : ends[end]])) is not None:
            heappush(heap, (cost, start, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


class PieceCodec:
    """Executor-side encoder and decoder for one SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        byte_values = {
            i: int(piece[1:-1], 16)
            for i, piece in enumerate(pieces)
            if processor.is_byte(i)
        }

        self._costs = {
            piece: -processor.get_score(i) for piece, i in normal_pieces.items()
        }
        self._packed = {piece: pack_ids([i]) for piece, i in normal_pieces.items()}
        self._byte_ids = {value: i for i, value in byte_values.items()}
        self._letters, self._apart = _build_boundary_table(normal_pieces)
        self._memory = ChunkCache(self._merge, capacity=690_000)
        self._unchecked: list[str] = []

        # Surface forms: first each piece as decoded at the start of a text, then as decoded anywhere else.
        self._speaks = np.array(
            [not processor.is_control(i) for i in range(len(pieces))]
        )
        initial = [
            processor.decode([i]) if emits_text else _CONTROL
            for i, emits_text in enumerate(self._speaks)
        ]
        for i, value in byte_values.items():
            initial[i] = bytes([min(value, 0xFE)])
        inner = [
            piece.replace(_SPACE_MARK, " ") if piece in normal_pieces else form
            for piece, form in zip(pieces, initial)
        ]
        self._surfaces = pa.array(initial + inner, pa.large_binary())

    def encode_batch(
        self, texts: list[str], check_whole_texts: bool = False
    ) -> pa.Array:
        """Encode each text to ids. Raises ``ValueError`` if the library encodes differently."""
        packed = self._encode(texts)
        new_words = [
            "\n".join(("", *words))
            for words in batched(self._unchecked, _WORDS_PER_CHECK)
        ]
        to_validate = (
            (texts, packed)
            if check_whole_texts
            else (new_words, self._encode(new_words))
        )
        for text, ids in zip(*to_validate):
            if ids.as_py() != pack_ids(self._library.encode(text)):
                raise ValueError(
                    f"The library encodes {text[:80]!r} differently. Is this a merge-type model?"
                )
        self._unchecked.clear()
        data, offsets = raw(packed)
        return pa.ListArray.from_arrays(
            (offsets // ID_BYTES).astype(np.int32), data.view(np.int32)
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Raises ``ValueError`` if the library decodes differently."""
        vocab_size = len(self._speaks)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._library.unk_id()
        ).astype(np.int32)
        non_control_positions = np.append(np.flatnonzero(self._speaks[ids]), len(ids))
        surface_indices = np.append(ids + vocab_size, 0)
        surface_indices[
            non_control_positions[np.searchsorted(non_control_positions, offsets)]
        ] %= vocab_size
        data, byte_offsets = raw(self._surfaces.take(surface_indices[:-1]))
        texts = [
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in pairwise(byte_offsets[offsets].tolist())
        ]
        for text, (start, stop) in zip(texts, pairwise(offsets.tolist())):
            if start < stop and text != self._library.decode(ids[start:stop]):
                raise ValueError(
                    f"The library decodes the ids of {text[:80]!r} differently"
                )
        return pa.array(texts, pa.string())

    def _encode(self, texts: list[str]) -> pa.Array:
        normalised = list(map(self._library.normalize, texts))
        data, offsets = raw(pa.array(normalised, pa.string()))
        char_indices = self._letters.take(
            np.frombuffer("".join(normalised).encode("utf-32-le"), "<i4")
        )
        is_boundary = self._apart.take(
            char_indices[:-1] * len(self._apart) + char_indices[1:]
        )
        split_mask = np.zeros(len(data) + 1, bool)
        is_char_start = data & 0xC0 != 0x80
        split_mask[:-1][is_char_start] = np.append(True, is_boundary)
        return self._memory.encode_texts(data, offsets, split_mask)

    def _merge(self, word: str) -> bytes:
        self._unchecked.append(word)
        symbols = merge_by_agenda(word, self._costs)
        ids = list(map(self._packed.get, symbols))
        if None in ids:
            ids = [
                packed or self._unknown(symbol, prev)
                for symbol, packed, prev in zip(symbols, ids, [b"", *ids])
            ]
        return b"".join(ids)

    def _unknown(self, character: str, prev_ids: bytes | None) -> bytes:
        """Encode an out-of-vocabulary character with byte fallback or, if unavailable, one unknown piece per run."""
        if self._byte_ids:
            return pack_ids(self._byte_ids[value] for value in character.encode())
        return b"" if prev_ids is None else pack_ids([self._library.unk_id()])


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """Return the codec for a serialised model, cached per worker across tasks."""
    return PieceCodec(model)


def _build_boundary_table(pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a compact index for each code point, and a matrix marking the pairs never adjacent in any piece."""
    pairs = np.array(
        [(ord(a), ord(b)) for piece in pieces for a, b in pairwise(piece)], int
    ).reshape(-1, 2)
    code_points = np.unique(pairs)
    char_indices = np.zeros(sys.maxunicode + 1, np.int32)
    char_indices[code_points] = np.arange(1, len(code_points) + 1)
    is_boundary = np.ones((len(code_points) + 1, len(code_points) + 1), bool)
    is_boundary[char_indices[pairs[:, 0]], char_indices[pairs[:, 1]]] = False
    return char_indices, is_boundary


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _make_codec_udf(
    df: DataFrame,
    model: ModelPath,
    batch_fn: Callable[[PieceCodec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    spark = df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        read_vocabulary(model, SENTENCE_PIECE_FILE)
    )
    return sliced_udf(
        spark,
        lambda values: batch_fn(piece_codec(broadcast_model.value), values),
        return_type,
    )
