"""Tests for the quality classifier: word vectors, the neural network and probability calibration."""

import numpy as np
import pyarrow as pa
import pytest

from keytrail.llm import network
from keytrail.llm.classifier import QualityClassifier
from keytrail.llm.network import Network
from keytrail.llm.random_indexing import (
    DIMENSIONS,
    document_vectors,
    fit_context_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_other_columns,
    random_words,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_synthetic_text(seed):
    """Generate clean text for even seeds, and symbol-heavy or repetitive text for odd seeds."""
    tokens = random_words(seed, 60 + seed % 50)
    return " ".join(
        {1: [f"{word}$$" for word in tokens], 3: sorted(tokens[:4] * 20)}.get(
            seed % 4, tokens
        )
    )


def test_classifies_unlabelled_texts_and_scores_edge_cases(spark):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, make_synthetic_text(2)),
        (4, make_synthetic_text(4)),
    ]
    spam_suffix_row = (1100, " ".join(random_words(0, 2000)) + " buy$$" * 30_000)
    docs = documents(
        spark,
        [
            *((n, make_synthetic_text(n)) for n in range(400)),
            *edge_cases,
            spam_suffix_row,
        ],
    )
    label_rows = [
        *((n, 1 - n % 2) for n in range(300)),
        (4, 1),
        (5, None),
        (None, 1),
        (5000, 0),
        (1000, 0),
    ]
    scored = (
        QualityClassifier.fit(docs, labels(spark, label_rows), training_rows=200)
        .score(docs)
        .collect()
    )

    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 401 + len(edge_cases) and keeps_other_columns(scored)
    assert all(0 <= value <= 1 for value in scores.values())
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(300, 400))
    assert scores[1100] < 0.5
    assert scores[None] == pytest.approx(scores[2]) and scores[1000] == pytest.approx(
        scores[1001]
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_default_to_half_without_labels(spark, rows):
    docs = documents(spark, rows)
    scored = QualityClassifier.fit(docs, labels(spark, [])).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([0.5] * len(rows))


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    rows = list(
        enumerate(["the cat sleeps", "the dog sleeps", "one invoice overdue"] * 20)
    )
    context_vectors = fit_context_vectors(documents(spark, rows, partitions=1))
    assert np.array_equal(
        context_vectors, fit_context_vectors(documents(spark, rows, partitions=5))
    )
    cat, dog, invoice = document_vectors(
        pa.array(["cat", "dog", "invoice"]), context_vectors
    )[:, DIMENSIONS : 2 * DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ invoice < 0.8


def test_network_learns_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (8000, 2)) + rng.normal(0, 0.1, (8000, 2))
    true_probs = np.where(features[:, 0] * features[:, 1] > 0, 0.85, 0.15)
    model = Network.fit(
        features[:6000], (rng.random(6000) < true_probs[:6000]).astype(float)
    )
    assert (
        np.abs(model.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert network._fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.06)
