"""Latent Dirichlet allocation (LDA) using variational Bayes on binary hashed term vectors.

The model, initialisation and updates match MLlib's online optimiser. MLlib processes one document
at a time; here inference is vectorised, so each task handles thousands of documents at once.
"""

import base64
import io
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime.scratch import materialize_as_table
from riskloom.runtime.shipping import ship_library

# The learning rate at iteration t is (offset + t) ** -decay, which these values keep close to 1.
_LEARNING_OFFSET = 0.01
_LEARNING_DECAY = 0.01

# A document has converged when the mean absolute change in its topic counts is at most this value.
_TOLERANCE = 1e-3

# Approximate per-task limits on buffered words and on working array size (words times topics).
_MAX_BUFFERED_WORDS = 1 << 21
_CELLS_PER_BATCH = 1 << 20

# Lower bounds that keep every product within the normal float32 range.
_MIN_AFFINITY = 1e-20
_MIN_EXPONENT = -30.0

# Longer documents use float64, because float32 rounding errors could exceed the tolerance.
_SINGLE_PRECISION_WORDS = 256


class ThemeAllocation(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Infers ``theme_weights`` from binary term ``counts``. Weights sum to 1, or are all 0 for an empty document."""

    encoded_topics = Param(
        Params._dummy(), "encoded_topics", "the topics, as a NumPy archive in Base64"
    )

    @classmethod
    def of(cls, topics: np.ndarray) -> "ThemeAllocation":
        """Create a model from a :attr:`topics` matrix."""
        model, archive = cls(), io.BytesIO()
        np.savez_compressed(archive, topics=topics)
        model.set(model.encoded_topics, base64.b64encode(archive.getvalue()).decode())
        return model

    @property
    def topics(self) -> np.ndarray:
        """The term-topic count matrix of shape (features, topics), including the prior."""
        return np.load(
            io.BytesIO(base64.b64decode(self.getOrDefault(self.encoded_topics)))
        )["topics"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_library(dataset.sparkSession)
        affinities = _compute_affinities(self.topics)

        def infer_topic_weights(documents: pa.Array) -> pa.Array:
            weights = np.zeros((len(documents), len(affinities)))
            for rows, term_ids in _blocks(documents, affinities):
                gamma = _infer_document_topics(
                    affinities.take(term_ids, axis=1)
                ).astype(np.float64)
                weights[rows] = (gamma / gamma.sum(axis=0)).T
            return pa.FixedSizeListArray.from_arrays(
                weights.ravel(), len(affinities)
            ).cast(pa.list_(pa.float64()))

        return dataset.withColumn(
            "theme_weights",
            array_to_vector(
                F.arrow_udf(infer_topic_weights, "array<double>")(
                    _active_feature_indices()
                )
            ),
        )


def fit_lda(
    documents: DataFrame,
    num_features: int,
    num_topics: int,
    num_iterations: int,
    topic_word_prior: float,
) -> ThemeAllocation:
    """Fit LDA on binary term ``counts`` of length ``num_features``. Each iteration is one pass over all documents."""
    spark = documents.sparkSession
    ship_library(spark)
    term_ids_df = materialize_as_table(
        documents.select(_active_feature_indices().alias("slots"))
    )
    schema = ", ".join(
        ["slot BIGINT", *(f"theme_{topic} DOUBLE" for topic in range(num_topics))]
    )
    topics = _initial_topics(spark, num_features, num_topics)
    for iteration in range(1, num_iterations + 1):
        counts_df = term_ids_df.mapInArrow(
            partial(_compute_expected_counts, _compute_affinities(topics)), schema
        )
        active_ids, *totals = (
            counts_df.groupBy("slot").sum(*counts_df.columns[1:]).toArrow().columns
        )
        estimate = np.full_like(topics, topic_word_prior)
        estimate[active_ids.to_numpy()] += np.column_stack(totals)
        topics += (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY * (
            estimate - topics
        )
    return ThemeAllocation.of(topics)


def _active_feature_indices() -> Column:
    return F.unwrap_udt("counts")["indices"]


def _initial_topics(
    spark: SparkSession, num_features: int, num_topics: int
) -> np.ndarray:
    """Return MLlib's seeded random initial topics, which depend only on the model dimensions."""
    dummy_df = spark.createDataFrame(
        [(Vectors.sparse(num_features, {}),)], ["features"]
    ).coalesce(1)
    return (
        LDA(k=num_topics, maxIter=0, seed=0)
        .fit(dummy_df)
        .topicsMatrix()
        .toArray()
        .copy()
    )


def _compute_affinities(topics: np.ndarray) -> np.ndarray:
    """Return topic-by-term affinities, scaled to a maximum of 1 per term, plus a last column of zeros for padding."""
    log_beta = _digamma(topics) - _digamma(topics.sum(axis=0))
    affinities = np.exp(log_beta - log_beta.max(axis=1, keepdims=True))
    affinities[affinities < _MIN_AFFINITY] = 0
    return np.ascontiguousarray(np.pad(affinities.T, ((0, 0), (0, 1))), np.float32)


def _compute_expected_counts(
    affinities: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the expected term-topic counts for the documents in one partition."""
    totals = np.zeros(affinities.shape)
    for documents in _coalesce_batches(batches):
        for _, term_ids in _blocks(documents, affinities):
            word_affinities = affinities.take(term_ids, axis=1)
            topic_weights = _exp_digamma(_infer_document_topics(word_affinities))
            normalizer = _word_normalizer(word_affinities, topic_weights)
            flat_ids = term_ids.ravel()
            for total, weights in zip(totals, topic_weights):
                total += np.bincount(
                    flat_ids, (normalizer * weights).ravel(), len(total)
                )
    totals = totals[:, :-1] * affinities[:, :-1]
    active_ids = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        {"slot": active_ids}
        | {f"theme_{topic}": total[active_ids] for topic, total in enumerate(totals)}
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch["slots"])
        buffer_size += len(batch) + len(buffer[-1].values)
        if buffer_size >= _MAX_BUFFERED_WORDS:
            yield pa.concat_arrays(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _blocks(
    documents: pa.ListArray, affinities: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket non-empty documents by length, yielding row indices and padded term ids (one column per document)."""
    num_topics = len(affinities)
    padding_id = affinities.shape[1] - 1
    offsets = documents.offsets.to_numpy()
    values = documents.values.to_numpy().astype(np.intp)
    lengths = np.diff(offsets)
    pad_multiple = 1 << np.maximum(np.frexp(lengths)[1] - 2, 2)
    widths = -(-lengths // pad_multiple) * pad_multiple
    for width in np.unique(widths[lengths > 0]).tolist():
        bucket = np.flatnonzero(widths == width)
        positions = np.arange(width)[:, None]
        for rows in np.array_split(
            bucket,
            min(len(bucket), 1 + len(bucket) * width * num_topics // _CELLS_PER_BATCH),
        ):
            yield rows, np.where(
                positions < lengths[rows],
                values.take(offsets[rows] + positions, mode="clip"),
                padding_id,
            )


def _infer_document_topics(word_affinities: np.ndarray) -> np.ndarray:
    """Infer gamma (per-document topic counts plus a uniform prior) from (topic, word, document) affinities."""
    num_topics, width, num_documents = word_affinities.shape
    if width > _SINGLE_PRECISION_WORDS:
        word_affinities = word_affinities.astype(np.float64)
    gamma, result = np.ones((2, num_topics, num_documents), word_affinities.dtype)
    doc_indices, pending = np.arange(num_documents), np.ones(num_documents, bool)
    while len(doc_indices):
        topic_weights = _exp_digamma(gamma)
        previous_gamma = gamma
        gamma = (
            topic_weights
            * np.einsum(
                "twd,wd->td",
                word_affinities,
                _word_normalizer(word_affinities, topic_weights),
            )
            + 1 / num_topics
        )
        unconverged = (
            np.abs(gamma - previous_gamma).sum(axis=0) > _TOLERANCE * num_topics
        )
        if len(converged := np.flatnonzero(pending & ~unconverged)):
            result[:, doc_indices[converged]] = gamma[:, converged]
            pending &= unconverged
            # Compacting copies the arrays, so it only pays off once many documents have converged.
            if 2 * np.count_nonzero(pending) <= len(pending):
                remaining = np.flatnonzero(pending)
                word_affinities, gamma, doc_indices, pending = (
                    a.take(remaining, axis=-1)
                    for a in (word_affinities, gamma, doc_indices, pending)
                )
    return result


def _word_normalizer(
    word_affinities: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Return the factors that make each word's topic probabilities sum to 1. They are finite even for padding."""
    sums = np.einsum("twd,td->wd", word_affinities, topic_weights)
    sums += 1e-30
    return np.reciprocal(sums, out=sums)


def _digamma(x: np.ndarray) -> np.ndarray:
    factor, exponent = _digamma_parts(x)
    return np.log(factor) + exponent


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    factor, exponent = _digamma_parts(x)
    return factor * np.exp(np.maximum(exponent, _MIN_EXPONENT))


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``exp(digamma(x + 3))`` (a series accurate to five digits) and ``digamma(x) - digamma(x + 3)``."""
    shifted = x + 2.5
    inverse, x_plus_1 = 1 / shifted, x + 1
    factor = shifted + inverse * (1 / 24 - 37 / 5760 * inverse * inverse)
    return factor, (1 - 3 * x_plus_1 * x_plus_1) / (x * x_plus_1 * (x + 2))
