"""Tests for quality scoring: brute-force word vector checks, numerical gradient checks and held-out scores."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from riskloom.llm.random_indexing import (
    RandomIndex,
    learn_word_vectors,
    pool_word_vectors,
)
from riskloom.llm.two_layer import TwoLayerNetwork, fit_temperature, fit_calibrated
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows

SMALL_INDEX = RandomIndex(slots=4096, dimensions=32)


def make_quality_sample(seed):
    """Return synthetic prose: clean for even seeds, and corrupted in one of three ways for odd seeds."""
    words = make_random_text(20 + seed % 200, seed).split()
    if seed % 2 == 0:
        return " ".join(words)
    corrupted_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:6] for _ in range(20)),
    )
    return corrupted_texts[seed % 3]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [(n, make_quality_sample(n)) for n in range(100, 400)] + make_edge_case_rows(),
    )
    labels = [(n, 1 - n % 2) for n in range(100, 400)] + [
        (None, 1),
        (0, 1),
        (3, None),
        (4, 7),
        (101, 1),
        (9999, 0),
    ]
    return train_quality_model(
        add_colliding_columns(docs_df, "quality"),
        make_labels_df(spark, labels),
        max_examples=250,
        index=SMALL_INDEX,
    )


def test_word_vectors_sum_neighbour_index_vectors(spark):
    texts = [
        make_random_text(50, 1),
        "same red, same",
        "same blue, same",
        None,
        "alone",
    ]
    index_vectors = np.zeros((SMALL_INDEX.slots, SMALL_INDEX.dimensions))
    for dimension, sign in SMALL_INDEX.entries():
        index_vectors[np.arange(SMALL_INDEX.slots), dimension] = sign
    context_vectors = np.zeros_like(index_vectors)
    for text in texts:
        slots, _ = SMALL_INDEX.slots_of(pa.array([text], pa.string()))
        for position, slot in enumerate(slots):
            context_vectors[slot] += (
                index_vectors[slots[max(position - 2, 0) : position + 3]].sum(axis=0)
                - index_vectors[slot]
            )
    expected = (
        context_vectors
        / np.maximum(np.linalg.norm(context_vectors, axis=1, keepdims=True), 1)
        + index_vectors / 2
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    vectors = learn_word_vectors(
        make_documents_df(spark, enumerate(texts)), SMALL_INDEX
    )
    assert np.allclose(vectors, expected, atol=1e-6)
    red, blue = vectors[SMALL_INDEX.slots_of(pa.array(["red blue"]))[0]]
    assert red @ blue > 0.3


def test_pooling_includes_every_word_of_long_text():
    vectors = np.random.default_rng(0).normal(
        size=(SMALL_INDEX.slots, SMALL_INDEX.dimensions)
    )
    texts = pa.array([make_random_text(5_000, 0), ""])
    word_vectors = vectors[SMALL_INDEX.slots_of(texts)[0]]
    similarities = [
        (word_vectors[:-lag] * word_vectors[lag:]).sum(axis=1).mean() for lag in (1, 2)
    ]
    long_features, empty_features = pool_word_vectors(texts, SMALL_INDEX, vectors)
    assert long_features == pytest.approx(
        [
            *word_vectors.mean(axis=0),
            np.linalg.norm(word_vectors.mean(axis=0)),
            *similarities,
            np.log(5_001),
        ]
    )
    assert not empty_features.any()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TwoLayerNetwork(*(rng.normal(size=shape) for shape in ((3, 5), 5, 5, 1)))
    features = rng.normal(size=(20, 3))
    labels = rng.integers(0, 2, 20)

    def compute_loss():
        logits = network.logits(features)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(features, labels, decay=0)
    ):
        step = 1e-8 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_temperature_scaling_corrects_overconfidence_and_calibrates_on_noisy_labels():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.logistic(size=20_000) < logits).astype(int)
    ) == pytest.approx(3, rel=0.1)
    features = rng.choice([-1.0, 1.0], (4_000, 2))
    true_probabilities = np.where(features.prod(axis=1) > 0, 0.8, 0.2)
    network = fit_calibrated(
        features,
        (rng.random(4_000) < true_probabilities).astype(float),
        units=16,
        steps=300,
        seed=0,
    )
    assert np.abs(network.probabilities(features) - true_probabilities).max() < 0.06


def test_drops_low_quality_held_out_documents(spark, model):
    held_out_df = add_colliding_columns(
        make_documents_df(
            spark, [(n, make_quality_sample(n)) for n in range(1000, 1100)]
        ),
        "score",
    )
    filtered_df = drop_low_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "score")) == [
        (n, "score") for n in range(1000, 1100, 2)
    ]


def test_edge_case_rows_have_valid_scores(spark, model):
    scored_rows = score_quality(
        add_colliding_columns(make_documents_df(spark, make_edge_case_rows()), "score"),
        model,
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(row.score == 0 for row in scored_rows if not (row.text or "").strip())
    assert len({row.text for row in scored_rows}) == len(
        {(row.text, row.score) for row in scored_rows}
    )
    assert_colliding_columns_preserved(scored_rows)


def test_score_defaults_to_one_half_without_training_data(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, []), index=SMALL_INDEX
    )
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "text", 0.5)]
    assert not score_quality(make_documents_df(spark, []), model).collect()
