"""Document quality classification using a calibrated two-layer network on pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import binary_array_from_buffers, raw, sliced_udf
from riskloom.llm.columns import PassthroughColumns, sanitize_text, with_struct_fields
from riskloom.llm.random_indexing import (
    NUM_SUMMARY_FEATURES,
    RandomIndex,
    learn_word_vectors,
    pool_word_vectors,
)
from riskloom.llm.two_layer import TwoLayerNetwork, fit_calibrated

# Below 0.5 because dropping a high-quality document costs more than keeping a low-quality one.
KEEP_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, standardization parameters for the pooled features, and the classifier network."""

    index: RandomIndex
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    network: TwoLayerNetwork

    def scores(self, texts: pa.Array) -> pa.Array:
        features = pool_word_vectors(texts, self.index, self.vectors)
        probabilities = self.network.probabilities(
            (features - self.centre) / self.scale
        )
        return pa.array(np.where(features.any(axis=1), probabilities, 0).round(9))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    index: RandomIndex = RandomIndex(),
    units: int = 32,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from every ``text`` in ``docs`` and train a classifier on the labelled documents.

    Args:
        labels: ``doc_id`` and ``quality`` (1 for high, 0 for low). Other values and null IDs are
            ignored. Duplicate labels resolve to the lowest value, and only one text is used per ID.
            If there are no valid labels, the model scores every text 0.5.
        max_examples: Maximum size of the training sample, which is selected by a hash of ``doc_id``.
    """
    spark = docs.sparkSession
    vectors = learn_word_vectors(docs, index)
    broadcast_vectors = spark.sparkContext.broadcast(vectors)
    num_features = index.dimensions + NUM_SUMMARY_FEATURES

    def extract_features(texts: pa.Array) -> pa.Array:
        return binary_array_from_buffers(
            pool_word_vectors(texts, index, broadcast_vectors.value),
            np.arange(len(texts) + 1) * num_features,
        )

    sampled_labels_df = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            "draw",
            "quality",
            sliced_udf(spark, extract_features, "binary")(sanitize_text()).alias(
                "features"
            ),
        )
        .groupBy("draw", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    broadcast_vectors.destroy()

    features = raw(sample["features"])[0].view(np.float64).reshape(-1, num_features)
    has_words = features.any(axis=1)
    features = features[has_words]
    targets = sample["quality"].to_numpy()[has_words]
    centre, scale = _fit_scaler(features, index.dimensions)
    network = fit_calibrated((features - centre) / scale, targets, units, steps, seed)
    return QualityModel(index, vectors, centre, scale, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full ``text``.

    Null texts and texts without words score 0. Identical texts get the same score, and long texts
    are pooled in chunks. An existing ``score`` column is overwritten and other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return with_struct_fields(
        docs, F.struct(score_udf(sanitize_text()).alias("score")), "text"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with the same columns as ``docs``."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        score_quality(passthrough.rows, model).filter(F.col("score") >= threshold), []
    )


def _fit_scaler(features: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and scale used to standardize the features.

    The mean word vector is scaled as a group so its many dimensions do not dominate the summary features.
    """
    if not len(features):
        return np.zeros(features.shape[1]), np.ones(features.shape[1])
    variances = features.var(axis=0)
    variances[:dimensions] = variances[:dimensions].sum() / (2 * NUM_SUMMARY_FEATURES)
    return features.mean(axis=0), np.where(variances > 1e-12, np.sqrt(variances), 1)
