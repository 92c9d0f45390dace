"""Language identification using a byte-level bidirectional GRU.

Each text is split into consecutive windows. The network predicts language probabilities for every
byte in a window, and these are averaged over all bytes to get the document-level probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.adam import adam_optimize
from riskloom.llm.batches import lengths_to_offsets, concat_ranges, raw, sliced_udf
from riskloom.llm.byte_gru import PAD, ByteGru
from riskloom.llm.columns import sanitize_text, with_struct_fields
from riskloom.operators.joins import lookup_join

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_BYTES = 512
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 128
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the language for each class index, and the window size in bytes."""

    languages: tuple[str, ...]
    network: ByteGru
    window: int


def train_language_model(
    docs: DataFrame,
    *,
    max_excerpts: int = 16_000,
    units: int = 12,
    window: int = 64,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training is deterministic regardless of row order or partitioning. If no rows qualify, the
    model has no languages.

    Args:
        max_excerpts: Maximum number of distinct 512-byte excerpts in the training sample, split
            evenly across languages. Each text contributes at most one, from an arbitrary offset.
        units: Hidden state size per direction. Increase this and ``steps`` for many languages.
    """
    sample = _sample_excerpts(docs, max_excerpts, seed)
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(len(encoded_langs.dictionary), units, rng)
    data, offsets = raw(sample["excerpt"])
    labels = encoded_langs.indices.to_numpy()

    def compute_batch_gradients() -> list[np.ndarray]:
        sample_weights = 1 / np.bincount(labels)[labels]
        indices = rng.choice(
            len(labels), _TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        # Truncate some windows to mimic the partial window at the end of a text.
        lengths = np.minimum(
            np.diff(offsets)[indices],
            rng.integers(1, 4 * window, len(indices)).clip(max=window),
        )
        starts = rng.integers(offsets[indices], offsets[indices + 1] - lengths + 1)
        return network.gradients(
            _build_padded_batch(data, starts, lengths, window), labels[indices]
        )

    adam_optimize(
        network.weights,
        compute_batch_gradients,
        steps if len(encoded_langs.dictionary) > 1 else 0,
        _LEARNING_RATE,
    )
    return LanguageModel(tuple(encoded_langs.dictionary.to_pylist()), network, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by language sort order. Rows are scored independently, so
    duplicates get the same result, and working memory for a long text is bounded by its size in
    bytes. Other columns are preserved unless they share a name with an output column. Empty input
    returns an empty DataFrame.
    """
    classify_udf = sliced_udf(
        docs.sparkSession, partial(_classify, model), "lang_pred string, score double"
    )
    return with_struct_fields(
        docs, classify_udf(F.when(F.col("text").rlike(_LETTER), F.col("text"))), "text"
    )


def add_language_shares(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_shares``, a map from each language to the fraction of the text's bytes classified as it.

    This reveals mixed-language documents that a single label would hide. All shares are 0 for null
    or empty text.
    """
    shares = sliced_udf(
        docs.sparkSession, partial(_compute_language_shares, model), "array<double>"
    )(sanitize_text())
    languages = F.lit(list(model.languages)).cast("array<string>")
    return with_struct_fields(
        docs,
        F.struct(F.map_from_arrays(languages, shares).alias("lang_shares")),
        "text",
    )


def _sample_excerpts(docs: DataFrame, max_excerpts: int, seed: int) -> pa.Table:
    labelled_df = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    lang_counts_df = labelled_df.groupBy("lang").count()
    quota_per_lang = max_excerpts / max(lang_counts_df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) / 2**53
    start = F.pmod(
        F.hash("text"),
        F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0)) + 1,
    )
    excerpts_df = (
        lookup_join(labelled_df, lang_counts_df, ["lang"])
        .filter(
            (uniform_hash * F.col("count") < quota_per_lang)
            & F.col("text").rlike(_LETTER)
        )
        .select(
            "lang",
            F.substring(F.col("text").cast("binary"), start + 1, _EXCERPT_BYTES).alias(
                "excerpt"
            ),
        )
        .distinct()
    )
    sample = (
        excerpts_df.orderBy(F.xxhash64("excerpt", "lang")).limit(max_excerpts).toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])


def _build_padded_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    steps = np.arange(window)[:, None]
    return np.where(
        steps < lengths, data.take(starts + steps, mode="clip").astype(np.intp), PAD
    )


def _predict_byte_probabilities(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source text indices and per-byte language probabilities for each batch of windows."""
    window_counts = -(-np.diff(offsets) // model.window)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + model.window * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    lengths = offsets[text_indices + 1] - starts
    for batch_start in range(
        0, len(text_indices) if model.languages else 0, _INFERENCE_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        yield text_indices[batch], model.network.probabilities(
            _build_padded_batch(data, starts[batch], lengths[batch], model.window)
        )


def _classify(model: LanguageModel, texts: pa.Array) -> pa.Array:
    data, offsets = raw(texts)
    # Column 0 (undetermined) stays 0, so argmax selects it only for texts with no predictions.
    probability_sums = np.zeros((len(texts), 1 + len(model.languages)))
    for text_indices, probabilities in _predict_byte_probabilities(
        model, data, offsets
    ):
        np.add.at(probability_sums[:, 1:], text_indices, probabilities.sum(axis=1).T)
    scores = np.minimum(
        probability_sums.max(axis=1) / np.maximum(np.diff(offsets), 1), 1
    ).round(5)
    predicted_langs = pa.array([UNDETERMINED, *model.languages]).take(
        probability_sums.argmax(axis=1)
    )
    return pa.StructArray.from_arrays([predicted_langs, scores], ["lang_pred", "score"])


def _compute_language_shares(model: LanguageModel, texts: pa.Array) -> pa.Array:
    data, offsets = raw(texts)
    byte_counts = np.zeros((len(texts), len(model.languages)))
    for text_indices, probabilities in _predict_byte_probabilities(
        model, data, offsets
    ):
        np.add.at(
            byte_counts,
            (text_indices, probabilities.argmax(axis=0)),
            probabilities.any(axis=0),
        )
    shares = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(model.languages)] * len(texts)).astype(np.int32),
        shares.ravel(),
    )
