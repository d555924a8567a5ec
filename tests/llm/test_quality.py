"""Tests for the quality classifier: word vectors, the neural network and its calibration."""

import random

import numpy as np
import pytest

from boxwatch.llm.optimizing import sigmoid
from boxwatch.llm.quality import fit_temperature, fit_network, fit_quality
from boxwatch.llm.queries import quality_scores
from boxwatch.llm.random_indexing import fit_word_vectors
from tests.llm.corpus import (
    bag,
    documents,
    generate_random_words,
    build_rows_with_edge_cases,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["my small cat sleeps well", "my small dog sleeps well", "pay no tax on it"]
            * 9
        ),
    )
    vectors = fit_word_vectors(docs_df, width=32)
    cat, dog, tax = vectors.pooled([b"cat", b"DOG", b"tax"])[:, :32]
    assert cat @ dog == pytest.approx(1) and abs(cat @ tax) < 0.6
    assert np.array_equal(
        fit_word_vectors(docs_df.repartition(5), width=32).table, vectors.table
    )


def test_hidden_layer_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(1500, 2))
    labels = inputs[:, 0] * inputs[:, 1] > 0
    network = fit_network(inputs[:1000], labels[:1000], n_hidden=8)
    assert np.mean((network.probabilities(inputs[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.05)


def test_accuracy_and_brier_score_on_held_out_documents(spark, small_fleet):
    scored_df = quality_scores(spark, small_fleet).join(
        spark.read.parquet(f"{small_fleet}/labels.parquet"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.96
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03


def test_edge_case_rows_and_labels_yield_valid_probabilities(spark):
    rng = random.Random(0)
    texts = [
        (
            " ".join(generate_random_words(rng, 50))
            if doc_id % 2
            else f"buy {doc_id} !!! " * 20
        )
        for doc_id in range(60)
    ]
    docs_df = documents(
        spark,
        [
            *build_rows_with_edge_cases(texts),
            (100, " ".join(generate_random_words(rng, 150_000))),
        ],
    )
    labels_df = create_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(61)),
            (1, 0),
            (3, None),
            (None, 1),
            (999, 0),
        ],
    )
    scored_rows = fit_quality(docs_df, labels_df).score(docs_df).collect()
    scores = {row.text: row.quality_score for row in scored_rows}
    assert bag(row[:-1] for row in scored_rows) == bag(docs_df)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert scores[texts[10]] < 0.3 < 0.7 < scores[texts[11]]


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality(documents(spark, []), create_labels_df(spark, []))
    assert model.score(
        documents(spark, [(1, "any text")])
    ).first().quality_score == pytest.approx(0.5)
    assert model.score(documents(spark, [])).count() == 0
