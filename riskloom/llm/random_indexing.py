"""Random-indexing word vectors (Kanerva et al., 2000) and document-level pooling.

Each word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours'
index vectors across the corpus. Words are hashed into a fixed number of slots, so the table size is
independent of the corpus and no word is out of vocabulary. A run of punctuation counts as a word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import SLICE_BYTES, rebatch, ship_library
from riskloom.llm.columns import sanitize_text
from riskloom.llm.words import byte_classes, mix64, split_words

_CLASSES = byte_classes(apart=string.punctuation)
_WORDS_PER_STEP = 2048

# Distances, in words, at which word vector similarity is measured.
_LAGS = (1, 2)

# Features appended to the mean vector: its L2 norm, the similarity at each lag, and the log word count.
NUM_SUMMARY_FEATURES = len(_LAGS) + 2


@dataclass(frozen=True)
class RandomIndex:
    """Configuration for random-indexing word vectors.

    Attributes:
        slots: Number of rows in the vector table, which uses ``4 * slots * dimensions`` bytes (16 MiB by default).
        nonzeros: Number of nonzero entries (1 or -1) per index vector.
        reach: Context window size, in words on each side.
    """

    slots: int = 1 << 16
    dimensions: int = 64
    nonzeros: int = 4
    reach: int = 2

    def slots_of(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash slot of each word and the word offsets that delimit each text."""
        words = split_words(texts, _CLASSES)
        return (words.hashes() % np.uint64(self.slots)).astype(np.intp), words.bounds

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-slot arrays of the dimension and sign of each nonzero index vector entry."""
        band_width = self.dimensions // self.nonzeros
        for entry_idx in range(self.nonzeros):
            hash_bits = (
                mix64(
                    np.arange(self.slots, dtype=np.uint64)
                    + np.uint64(entry_idx + 1 << 32)
                )
                >> 1
            ).astype(np.int64)
            yield entry_idx * band_width + (hash_bits >> 1) % band_width, 2 * (
                hash_bits & 1
            ) - 1

    def sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partial context vector sums for the slots that occur in one partition."""
        sums = np.zeros(self.slots * self.dimensions, np.int64)
        entries = list(self.entries())
        for batch in rebatch(batches, SLICE_BYTES, 1):
            slots, bounds = self.slots_of(batch["text"])
            text_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
            for distance in range(1, self.reach + 1):
                is_same_text = text_indices[:-distance] == text_indices[distance:]
                left = slots[:-distance][is_same_text]
                right = slots[distance:][is_same_text]
                for row_offsets, neighbours in (
                    (left * self.dimensions, right),
                    (right * self.dimensions, left),
                ):
                    for dimension, sign in entries:
                        np.add.at(
                            sums, row_offsets + dimension[neighbours], sign[neighbours]
                        )
        context_vectors = sums.reshape(self.slots, self.dimensions)
        used_slots = np.flatnonzero(context_vectors.any(axis=1))
        offsets = np.arange(len(used_slots) + 1, dtype=np.int32) * self.dimensions
        yield pa.record_batch(
            {
                "slot": used_slots,
                "context": pa.ListArray.from_arrays(
                    offsets, context_vectors[used_slots].ravel()
                ),
            }
        )


def learn_word_vectors(docs: DataFrame, index: RandomIndex) -> np.ndarray:
    """Learn a unit vector per slot from all words in ``text``, weighting its context and index vectors equally.

    The sums are integers, so the result does not depend on row order or partitioning.
    """
    ship_library(docs.sparkSession)
    partial_sums_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        index.sum_contexts, "slot long, context array<long>"
    )
    sum_expr = F.expr(
        f"array({', '.join(f'sum(context[{n}])' for n in range(index.dimensions))})"
    )
    context_sums = (
        partial_sums_df.groupBy("slot")
        .agg(sum_expr.cast("array<float>").alias("context"))
        .toArrow()
    )
    context_vectors = np.zeros((index.slots, index.dimensions), np.float32)
    values = context_sums["context"].combine_chunks().flatten().to_numpy()
    context_vectors[context_sums["slot"].to_numpy()] = values.reshape(
        -1, index.dimensions
    )
    index_vectors = np.zeros_like(context_vectors)
    for dimension, sign in index.entries():
        index_vectors[np.arange(index.slots), dimension] = sign
    return _l2_normalize(_l2_normalize(context_vectors) + _l2_normalize(index_vectors))


def pool_word_vectors(
    texts: pa.Array, index: RandomIndex, vectors: np.ndarray
) -> np.ndarray:
    """Return one row per text: its mean word vector followed by ``NUM_SUMMARY_FEATURES`` summary features.

    The mean vector represents the content. Its norm and the similarity of nearby words measure
    repetitiveness, which the mean alone does not expose. Texts without words get a row of zeros.
    """
    slots, bounds = index.slots_of(texts)
    vector_sums = np.zeros((len(texts), index.dimensions))
    similarity_sums = np.zeros((len(texts), len(_LAGS)))
    for text_idx, (text_start, text_stop) in enumerate(pairwise(bounds.tolist())):
        for chunk_start in range(text_start, text_stop, _WORDS_PER_STEP):
            chunk_vectors = vectors.take(
                slots[
                    chunk_start : min(
                        chunk_start + _WORDS_PER_STEP + max(_LAGS), text_stop
                    )
                ],
                axis=0,
            )
            vector_sums[text_idx] += chunk_vectors[:_WORDS_PER_STEP].sum(axis=0)
            for lag_idx, lag in enumerate(_LAGS):
                shifted_vectors = chunk_vectors[lag : lag + _WORDS_PER_STEP]
                similarity_sums[text_idx, lag_idx] += np.vdot(
                    chunk_vectors[: len(shifted_vectors)], shifted_vectors
                )
    word_counts = np.diff(bounds)[:, None]
    means = vector_sums / np.maximum(word_counts, 1)
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    return np.hstack(
        [
            means,
            norms,
            similarity_sums / np.maximum(word_counts - _LAGS, 1),
            np.log1p(word_counts),
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
