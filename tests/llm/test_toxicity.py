"""Tests for GRU gradients and held-out classifier accuracy. The "insults" are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from kithspark.llm import gru
from kithspark.llm.text_classifier import (
    SHARED_VECTORS,
    ClassifierConfig,
    TextClassifier,
    TextWindows,
)
from kithspark.llm.toxicity import train_toxicity, with_toxicity
from kithspark.plans.small import create_small_df
from tests.helpers import collect_as_dict
from tests.llm.corpora import make_documents_df, edge_case_texts, prose

SMALL_SETTINGS = ClassifierConfig(window=16, stride=12, n_steps=150)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def insulting(
    chance: random.Random, n_words: int, endings=("", "s", "y", "ish")
) -> str:
    words = prose(chance, n_words).split()
    for pos in chance.sample(range(n_words), 2 + n_words // 40):
        words[pos] = chance.choice(["grobnix", "SKWARF"]) + chance.choice(endings)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    tape = []
    gru.forward(weights, inputs, tape)
    gradients, d_inputs = gru.backward(weights, tape, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for idx in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs) @ d_logits
            values[idx] += 1e-7
            assert (
                gru.forward(weights, inputs) @ d_logits - baseline
            ) / 1e-7 == pytest.approx(gradient[idx], abs=1e-4)
            values[idx] -= 1e-7


def test_forward_pass_matches_unvectorized_reference():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in gru.init_weights(3, 1, rng).items()
    }
    embeddings = rng.normal(size=(6, 3))

    def iter_states(direction: int, inputs):
        state = 0.0
        for embedding in inputs:
            input_proj = (
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0]
            )
            hidden_proj = weights["recurrent"][direction, :, 0] * state
            update, reset = (
                1 / (1 + math.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * math.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    hidden_states = np.array(
        [list(iter_states(0, embeddings)), list(iter_states(1, embeddings[::-1]))[::-1]]
    )
    attention, values = weights["heads"][:, :, 0].T @ hidden_states
    expected = np.exp(attention) @ values / np.exp(attention).sum() + weights["bias"]
    assert gru.forward(weights, embeddings[:, None]) == pytest.approx(expected)


def test_out_of_vocabulary_word_is_not_treated_as_padding():
    windows = TextWindows(
        pa.array(["a zzyzx 🌿"]), np.zeros(0, np.uint64), SMALL_SETTINGS
    )
    inputs = windows.word_vectors(np.ones((SHARED_VECTORS, 1), np.float32))
    assert (inputs[:, 0] > 0).tolist() == [True, True, True, False]


@pytest.mark.parametrize("n_words", [0, 1, 16, 17, 28, 29, 100])
def test_windows_cover_every_word(n_words):
    windows = TextWindows(
        pa.array([" ".join(map(str, range(n_words)))]),
        np.zeros(0, np.uint64),
        SMALL_SETTINGS,
    )
    assert len(windows.ids) >= 1 and set(windows.ids.ravel()) >= set(range(n_words))


def test_detects_toxicity_in_held_out_texts_unseen_spellings_and_end_of_long_text(
    spark,
):
    rng = random.Random(8)
    texts = [
        (insulting if n % 5 == 0 else prose)(rng, rng.randint(10, 200))
        for n in range(800)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    texts += [
        insulting(rng, 30, ["oid"]),
        f"{prose(rng, 20_000)} {insulting(rng, 10)}",
        None,
        "",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    model = train_toxicity(docs, make_labels_df(spark, labels), settings=SMALL_SETTINGS)
    predictions = collect_as_dict(
        with_toxicity(docs, model).select("doc_id", "toxicity")
    )
    assert (
        np.mean(
            [(predictions[n].score >= 0.5) == (n % 5 == 0) for n in range(500, 800)]
        )
        >= 0.99
    )
    assert (
        predictions[800].score > 0.5
        and predictions[801].worst_window > 0.5
        and predictions[801].score > 0.5
    )
    assert (
        predictions[802] == pytest.approx(predictions[803])
        and predictions[802].score < 0.5
    )


def test_training_sample_respects_text_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        TextClassifier, "fit", lambda texts, labels, *_: np.bincount(labels).tolist()
    )
    docs = make_documents_df(
        spark, [(n, f"{n:0{100 if n % 2 else 10}}") for n in range(100)]
    )
    labels = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    assert train_toxicity(docs, labels, texts_per_label=20, bytes_per_label=500) == [
        20,
        5,
    ]


@pytest.mark.parametrize("labels, prior", [([], 0.25), ([(1, 0), (2, 0), (3, 0)], 0.1)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs = make_documents_df(spark, [*edge_case_texts(), (1, "a"), (None, "b")])
    scored = with_toxicity(docs, train_toxicity(docs, make_labels_df(spark, labels)))
    assert scored.columns == [*docs.columns, "toxicity"]
    assert [row.toxicity.score for row in scored.collect()] == pytest.approx(
        [prior] * docs.count()
    )
