"""Test that the language model has exact counts and normalized probabilities, and learns from context."""

from collections import Counter
from dataclasses import replace
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, prose, table, with_clashing_columns, words_of
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.log_bilinear import LogBilinear
from tillhouse.llm.words import split_words


@pytest.fixture
def network():
    initial_network = LogBilinear.initial(
        np.array([0.4, 0.3, 0.2, 0.1]), context=2, dimensions=3
    )
    return replace(
        initial_network,
        weights=np.random.default_rng(1).normal(0, 0.7, len(initial_network.weights)),
    )


def test_next_symbol_probabilities_sum_to_one(network):
    examples = np.array(
        [
            (first, second, target)
            for first in range(4)
            for second in range(4)
            for target in range(4)
        ]
    )
    assert np.exp(network.log_probabilities(examples)).reshape(16, 4).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences(network):
    examples = np.array([[0, 1, 2], [1, 1, 1], [3, 0, 2]])
    noise_samples = np.array([0, 0, 2])

    def nce_loss(weights):
        input_embeddings, projection, output_embeddings, biases = network.parts(weights)
        logits = (
            input_embeddings[examples[:, :2]].reshape(3, -1)
            @ projection
            @ output_embeddings.T
            + biases
            - np.log(3 * network.noise)
        )
        return (
            np.logaddexp(0, -logits[range(3), examples[:, 2]]).sum()
            + np.logaddexp(0, logits[:, noise_samples]).sum()
        ) / 3

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (nce_loss(network.weights + step) - nce_loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(examples, noise_samples) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_counts_are_exact_whether_broadcast_or_joined(spark):
    train_texts = [
        *(prose(seed, seed * 3) for seed in range(60)),
        None,
        "",
        "Mixed CASE É\v" + "w" * 99,
    ]
    rows = [
        *enumerate([*train_texts, "unseen Words", prose("long", 250_000)]),
        (None, "mixed"),
        (0, ""),
    ]
    counts = Counter(token for text in train_texts for token in (*words_of(text), ""))
    smoothed_total = counts.total() + len(counts) + 1
    model = LanguageModel.fit(documents(spark, train_texts), own_words=10, classes=20)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def encode_symbols(text):
        return model.symbols.of_texts(split_words(pa.array([text or ""])))

    # A symbol's mass is the sum of its words' smoothed counts, plus one unseen word for class symbols.
    masses = np.bincount(
        encode_symbols(" ".join(counts))[0],
        [counts[word] + 1 for word in (*filter(None, counts), "")],
        32,
    )
    assert (model.masses - masses).tolist() == [0] * 11 + [1] * 21

    expected = []
    for doc_id, text in rows:
        token_counts, (tokens, offsets) = np.array(
            [counts[token] for token in (*words_of(text), "")]
        ), encode_symbols(text)
        conditional_probs = np.exp(
            model.network.log_probabilities(model.network.examples(tokens, offsets))
        )
        scores = (
            np.log10((token_counts + 1) / smoothed_total).sum(),
            np.log10(
                conditional_probs * (token_counts + 1) / model.masses[tokens]
            ).sum(),
        )
        expected.append(
            (
                -1 if doc_id is None else doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                *scores,
            )
        )
    for max_broadcast_words in (0, 50, 10**6):
        scored_df = model.score(
            with_clashing_columns(table(spark, rows)), max_broadcast_words
        ).fillna(-1)
        assert np.array(sorted(collect_rows(scored_df))) == pytest.approx(
            np.array(sorted(expected)), rel=1e-6
        )


def test_learns_word_order(spark):
    cycle = "red green blue black white".split()
    model = LanguageModel.fit(
        documents(spark, [" ".join(cycle * (20 + seed)) for seed in range(240)])
    )
    scored_df = model.score(
        documents(spark, [" ".join(cycle * 9), " ".join(cycle[::-1] * 9)])
    )
    (_, base_score, forward_score), (_, reversed_base_score, reversed_score) = sorted(
        collect_rows(scored_df.select("doc_id", "base_score", "score"))
    )
    assert (
        base_score == pytest.approx(reversed_base_score)
        and reversed_score < base_score < forward_score - 20
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    [(_, n_tokens, n_known, base_score, score)] = collect_rows(
        model.score(documents(spark, ["two words"]))
    )
    assert (
        (n_tokens, n_known, base_score) == (3, 0, 0)
        and isfinite(score)
        and score == pytest.approx(3 * log10(0.5))
    )
    assert_rows(model.score(documents(spark, [])), [])
