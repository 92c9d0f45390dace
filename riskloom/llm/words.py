"""Vectorised word splitting for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import (
    binary_array_from_buffers,
    lengths_to_offsets,
    raw,
    to_python_list,
)
from riskloom.llm.columns import WHITESPACE


def byte_classes(apart: str = "") -> np.ndarray:
    """Build a byte class lookup table: 0 for whitespace, 2 for the ASCII characters in ``apart``, otherwise 1."""
    classes = np.ones(256, np.uint8)
    classes[list(apart.encode("ascii"))] = 2
    classes[list(WHITESPACE.encode())] = 0
    return classes


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        data, offsets: The concatenated bytes of the texts, and each text's start offset.
        starts, stops: The byte range of each word.
        bounds: Text ``n`` contains the words from ``bounds[n]`` up to ``bounds[n + 1]``, exclusive.
        vocabulary, ids: The distinct words, and each word's index into them.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    ids: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_python_list(self.vocabulary)), np.uint64
        )[self.ids]


def split_words(
    texts: pa.Array | pa.ChunkedArray, classes: np.ndarray = byte_classes()
) -> TokenizedTexts:
    """Split texts into words: maximal runs of non-whitespace bytes of the same class. Null texts have no words."""
    data, offsets = raw(texts)
    class_ids = classes.take(data)
    is_word_byte = class_ids > 0
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    stops = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    encoded = binary_array_from_buffers(
        data[is_word_byte], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data,
        offsets,
        starts,
        stops,
        bounds,
        encoded.dictionary,
        encoded.indices.to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
