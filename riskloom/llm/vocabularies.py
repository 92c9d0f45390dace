"""Tokenizer file loading, and byte-pair encoding with a per-chunk cache."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.batches import binary_array_from_buffers, raw, to_python_list

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Ids are packed as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Longer chunks rarely recur, so their ids are not cached.
_MAX_CACHED_CHUNK_LENGTH = 64

# Character classes for Unicode White_Space, Latin-1 letters and common punctuation.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,;:!?#$%&*"

# A byte-level pre-tokenizer always splits before whitespace that follows non-whitespace, and between
# a letter and punctuation. These splits depend only on the two adjacent characters.
_CHUNK = re.compile(
    rf"[{_SPACE}]*+(?:[{_LETTERS}]++(?=[ {_PUNCTUATION}])|[^{_SPACE}]+)|[{_SPACE}]+"
)
_ONE_PRE_TOKEN = re.compile(f" ?[{_LETTERS}]+")

# A byte-level vocabulary maps each byte to its Latin-1 character, but non-printable bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_vocabulary(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read a tokenizer file, by default from ``TOKENIZER_DIR``. The file only needs to exist on the driver."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class ChunkCache(dict[str, bytes]):
    """A cache from text chunks to packed ids that encodes each chunk on first lookup.

    An entry takes about 150 bytes. At ``capacity`` the cache evicts the newest half of its entries,
    because frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[str], bytes], capacity: int) -> None:
        super().__init__()
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._capacity:
            for _ in range(len(self) // 2):
                self.popitem()
        ids = self._encode(chunk)
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = ids
        return ids

    def encode_texts(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Encode UTF-8 texts to packed ids, splitting before each flagged byte. Only distinct chunks reach Python."""
        split_mask[offsets] = True
        starts = np.flatnonzero(split_mask)
        chunks = (
            binary_array_from_buffers(data, starts)
            .view(pa.string())
            .dictionary_encode()
        )
        encoded_chunks = pa.array(
            list(map(self.__getitem__, to_python_list(chunks.dictionary))),
            pa.large_binary(),
        )
        ids, id_offsets = raw(encoded_chunks.take(chunks.indices))
        return binary_array_from_buffers(
            ids, id_offsets[np.searchsorted(starts, offsets)]
        )


class BytePairEncoder:
    """A wrapper around a ``tokenizers`` tokenizer that encodes text in context-independent chunks."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._splits = _is_plain_byte_level(json.loads(definition))
        self._memory = ChunkCache(self._encode, capacity=340_000)

    def chunks(self, text: str) -> list[str]:
        """Split text into runs of pre-tokens, usually one each, or one chunk if the tokenizer is not plain byte-level."""
        return _CHUNK.findall(text) if self._splits else [text]

    def encode_chunks(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Return the packed ids of each chunk."""
        return map(self._memory.__getitem__, chunks)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return packed ids matching the library's encoding of each full text, without added special tokens."""
        data, offsets = raw(texts)
        split_mask = (
            _find_safe_split_points(data)
            if self._splits
            else np.zeros(len(data) + 1, bool)
        )
        return self._memory.encode_texts(data, offsets, split_mask)

    def _encode(self, chunk: str) -> bytes:
        """Encode one chunk. Plain words go directly to the BPE model, which is much faster than the full pipeline."""
        if self._splits and _ONE_PRE_TOKEN.fullmatch(chunk):
            symbols = chunk.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            return pack_ids([token.id for token in self._merge(symbols)])
        return pack_ids(self._tokenizer.encode(chunk, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def byte_pairs(definition: bytes) -> BytePairEncoder:
    """Return the encoder for a tokenizer definition, cached per worker across tasks."""
    return BytePairEncoder(definition)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the surrounding bytes guarantee a pre-token boundary."""
    prev2 = data[:-2]
    prev = data[1:-1]
    byte = data[2:]
    # In non-ASCII whitespace, the second-to-last byte is either 0xC2 or below 0xA1.
    after_non_space = (prev > 0x20) & (
        (prev < 0x80) | ((prev2 > 0xA0) & (prev2 != 0xC2))
    )
    word_boundary = after_non_space & ((byte == ord(" ")) | (byte == ord("\n")))
    punctuation_boundary = _is_letter(prev) & reduce(
        or_, (byte == code for code in _PUNCTUATION.encode())
    )
    line_boundary = (
        (prev2 > 0x20) & (prev2 < 0x80) & (prev == ord("\n")) & _is_letter(byte)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[2:-1] = word_boundary | punctuation_boundary | line_boundary
    return split_mask


def _is_letter(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(
            _is_bracketed_token(token) for token in definition.get("added_tokens", [])
        )
    )


def _is_bracketed_token(token: dict) -> bool:
    """Check that an added token, like ``<|end|>``, is context-independent, never split and never in a plain word."""
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    content = token["content"]
    return not (
        depends_on_context
        or _ONE_PRE_TOKEN.fullmatch(content)
        or re.search(f"[{_SPACE}{_PUNCTUATION}]", content)
    )
