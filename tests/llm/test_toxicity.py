"""The insults in this module are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from tests.support import assert_rows
from tillhouse.llm.convnet import EncodedTexts, NetworkSettings, TextNetwork, train
from tillhouse.llm.toxicity import (
    TrainingSampleLimits,
    calibrate_thresholds,
    score_toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumbok", "snarfle", "wortwig", "blargen"]


def generate_text_with_phrases(seed, phrases):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 100).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_unlabelled_documents_are_scored_by_text_only(docs, no_broadcast):
    insults = {
        n: random.Random(n).choices(INSULTS, k=2 * (n % 5 == 0)) for n in range(900)
    }
    rows = [
        (n, generate_text_with_phrases(n, words), ("aa", "bb", None)[n % 3])
        for n, words in insults.items()
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (5000, 1),
        (None, 1),
    ]
    long_text = generate_text(0, 100_000)
    edge_cases = [
        (900, None, "aa"),
        (901, "", None),
        (902, long_text, "aa"),
        (905, f"{long_text} Grumbok, snarfle!", "aa"),
    ]
    edge_cases += [rows[700], (None, rows[705][1], "other")]

    scored = score_toxicity(
        docs(rows + edge_cases, SCHEMA),
        docs(labels, LABEL_SCHEMA),
        TrainingSampleLimits(texts=300),
    ).collect()
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert [n for n in range(600, 906) if n in by_id and by_id[n].rejected] == [
        *range(600, 900, 5),
        905,
    ]
    assert by_id[None].score == by_id[705].score
    assert by_id[900].score == by_id[901].score


def test_wide_conv_filters_learn_word_order():
    texts = pa.array(
        [
            generate_text_with_phrases(
                n, ["rotten turnip" if n % 2 else "turnip rotten"]
            )
            for n in range(800)
        ]
    )
    labels = np.arange(800) % 2
    settings = NetworkSettings(table_rows=1 << 16)
    network = train(EncodedTexts.of(texts[:600], settings), labels[:600], settings)
    assert ((network.scores(texts[600:]) >= 0.5) == labels[600:]).mean() > 0.95


def test_gradients_match_finite_differences():
    settings = NetworkSettings(table_rows=64)
    network = TextNetwork.untrained(settings)
    network.table[1:] = np.random.default_rng(0).normal(0, 0.3, network.table[1:].shape)
    texts = pa.array(["one two three four", "", "five six"])
    labels = np.array([1, 0, 0])
    dense_grads, row_indices, row_grads = network.gradients(
        EncodedTexts.of(texts, settings), labels
    )
    embedding_grad = np.zeros_like(network.table)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_perturbed_loss(weights, step):
        weights += step
        loss = -np.log(np.abs(1 - labels - network.scores(texts))).mean()
        weights -= step
        return loss

    for weights, gradient in [
        (network.table, embedding_grad),
        (network.filters, dense_grads[0]),
        (network.output, dense_grads[2]),
    ]:
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (
            compute_perturbed_loss(weights, step)
            - compute_perturbed_loss(weights, -step)
        ) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_calibrated_thresholds_minimize_errors_per_language(table):
    scores = {"low": (0.105, 0.305), "high": (0.705, 0.905), "clear": (0.0, 1.0)}
    rows = [
        (lang, score, toxic)
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 20
    rows += [("clear", 0.055, 1), ("rare", 0.2, 1), ("rare", 0.1, 0)]
    labelled = table(rows, "lang string, score double, toxic int")
    assert_rows(
        calibrate_thresholds(labelled), [("low", 0.3), ("high", 0.71), ("clear", 0.5)]
    )


def test_rejects_nothing_without_both_label_classes(docs):
    scored = score_toxicity(
        docs([(1, "grumbok", "aa")], SCHEMA), docs([], LABEL_SCHEMA)
    )
    assert [(round(row.score, 4), row.rejected) for row in scored.collect()] == [
        (0.01, False)
    ]


def test_empty_input_returns_no_rows(docs):
    assert score_toxicity(docs([], SCHEMA), docs([(1, 1)], LABEL_SCHEMA)).count() == 0
