"""Test GRU gradients against finite differences, and language identification on held-out texts."""

import random

import numpy as np
import pytest

from riskloom.llm.byte_gru import PAD, ByteGru
from riskloom.llm.language_id import (
    identify_languages,
    add_language_shares,
    train_language_model,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_colliding_columns,
)
from tests.support import collect_sorted_rows

# Synthetic languages. The first two have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "bcd", "cda", "dab"],
    "down": ["cba", "dcb", "adc", "bad"],
    "rare": ["жи", "ло", "му"],
}


def make_language_text(language, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def training(spark):
    counts = {"up": 300, "down": 100, "rare": 5}
    rows = [
        (make_language_text(lang, 5 + n % 150, n), lang)
        for lang, count in counts.items()
        for n in range(count)
    ]
    return make_labelled_df(
        spark, rows + [(None, "up"), ("123", "digits"), ("unlabelled", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_excerpts=120, steps=80)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weight.astype(np.float64) for weight in ByteGru.untrained(3, 4, rng).weights)
    )
    symbols = rng.integers(0, 5, (7, 3))
    labels = np.array([2, 0, 1])
    symbols[4:, 1] = PAD

    def compute_loss():
        target_probs = network.probabilities(symbols)[labels, :, range(3)].T
        return -np.log(target_probs[symbols != PAD]).mean()

    for weight, gradient in zip(network.weights, network.gradients(symbols, labels)):
        step = 1e-6 * rng.normal(size=weight.shape)
        weight += step
        loss_plus = compute_loss()
        weight -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )
        weight += step


def test_network_is_bidirectional_and_ignores_padding():
    network = ByteGru.untrained(2, 4, np.random.default_rng(0))
    sequences = np.array(
        [[1, 2, 3, PAD, PAD], [9, 2, 3, PAD, PAD], [1, 2, 9, PAD, PAD]]
    ).T
    probs = network.probabilities(sequences)
    assert (
        probs[:, :3] == pytest.approx(network.probabilities(sequences[:3]))
        and not probs[:, 3:].any()
    )
    assert len(set(probs[0, 1])) == 3


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == ("down", "rare", "up")
    rows = [
        (make_language_text(lang, 2 + n, 1000 + n), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows.append(
        (
            make_language_text("down", 200, 0)
            + " "
            + make_language_text("up", 30_000, 0),
            "up",
        )
    )
    predictions = identify_languages(make_labelled_df(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.6 for row in predictions)


def test_language_shares_match_mixed_text_proportions(spark, model):
    mixed_text = (
        make_language_text("up", 300, 0) + " " + make_language_text("down", 100, 0)
    )
    shares = dict(
        add_language_shares(
            make_documents_df(spark, [(1, mixed_text), (2, None)]), model
        )
        .drop("text")
        .collect()
    )
    assert shares[1] == pytest.approx(
        {"up": 0.75, "down": 0.25, "rare": 0}, abs=0.03
    ) and not any(shares[2].values())


def test_handles_edge_cases_and_empty_input(spark, model):
    predictions = identify_languages(
        add_colliding_columns(make_documents_df(spark, make_edge_case_rows()), "score"),
        model,
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages and 0 < row.score <= 1)
            if has_letters
            else row[-2:] == ("und", 0)
        )
    assert len({row.text for row in predictions}) == len(
        {(row.text, *row[-2:]) for row in predictions}
    )
    assert_colliding_columns_preserved(predictions)
    assert not identify_languages(make_documents_df(spark, []), model).collect()


def test_training_is_independent_of_partitioning(training):
    first_model, second_model = (
        train_language_model(training.repartition(n), max_excerpts=50, steps=2)
        for n in (1, 3)
    )
    assert all(
        map(np.array_equal, first_model.network.weights, second_model.network.weights)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("word", "only")], ("only", 1))]
)
def test_fewer_than_two_languages_yield_trivial_model(spark, rows, expected):
    result_df = identify_languages(
        make_documents_df(spark, [(1, "text")]),
        train_language_model(make_labelled_df(spark, rows)),
    )
    assert collect_sorted_rows(result_df) == [(1, "text", *expected)]
