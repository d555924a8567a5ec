"""Tests for the ordinal toxicity model on held-out texts. The 'insults' are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from boxwatch.llm.rows import sample_labelled_docs
from boxwatch.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_random_words,
    word,
)

INSULTS_BY_GRADE = {
    0: [],
    1: ["blorp", "snarg"],
    2: ["grumwit", "zonk"],
    3: ["vexmaw", "Krull!"],
}


def generate_graded_texts(seed, n_texts):
    rng = random.Random(seed)
    for doc_id in range(n_texts):
        grade = rng.choice([0, 0, 0, 0, 1, 2, 3])
        words = generate_random_words(rng, rng.randint(30, 200))
        words += INSULTS_BY_GRADE[grade] * (len(words) // 30)
        rng.shuffle(words)
        yield doc_id, " ".join(words), grade


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_graded_texts(0, 900))
    labels_df = create_labels_df(spark, [(doc_id, grade) for doc_id, _, grade in rows])
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows]), labels_df, max_examples=500
    )


def test_predicts_four_grades_on_one_ordinal_scale(spark, model):
    rows = list(generate_graded_texts(1, 300))
    scored_rows = (
        model.score(documents(spark, [row[:2] for row in rows]))
        .orderBy("doc_id")
        .collect()
    )
    probabilities = np.array([row.grade_probabilities for row in scored_rows])
    grades = [row[2] for row in rows]
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert np.mean(probabilities.argmax(axis=1) == grades) > 0.9
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert [row.severity for row in scored_rows] == pytest.approx(
        probabilities @ [0, 1, 2, 3]
    )
    assert [row.toxic_probability for row in scored_rows] == pytest.approx(
        1 - probabilities[:, 0]
    )


def test_learns_weight_for_every_word_in_large_toxic_vocabulary(spark):
    # Each of the 2,500 insults is synthetic and is the entire text of two examples.
    insults = [f"{word(i)}x" for i in range(2500)]
    texts = [*insults, *insults, *[""] * 5000]
    labels_df = create_labels_df(
        spark, [(doc_id, int(text != "")) for doc_id, text in enumerate(texts)]
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert (model.weights > 0).sum() == len(insults)
    assert [
        row.text
        for row in model.drop_toxic(
            documents(spark, enumerate([*insults, "fine"]))
        ).collect()
    ] == ["fine"]


def test_only_toxic_rows_are_dropped(spark, model):
    long_text = " ".join(generate_random_words(random.Random(2), 150_000))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (None, "same"),
        (0, long_text),
    ]
    docs_df = documents(
        spark, [*clean_rows, (0, long_text + " vexmaw krull" * 5000), (None, "ZONK")]
    )
    assert bag(model.drop_toxic(docs_df)) == bag(documents(spark, clean_rows))
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "severity"),
    [([], 0), ([(1, None), (None, 1), (9, 1)], 0), ([(1, 2), (1, 0)], 2)],
)
def test_severity_is_constant_with_fewer_than_two_grades(spark, labels, severity):
    docs_df = documents(spark, [(1, "some words"), (1, "more"), (2, None)])
    scored_df = fit_toxicity(docs_df, create_labels_df(spark, labels)).score(docs_df)
    assert [row.severity for row in scored_df.collect()] == [severity] * 3


def test_learns_only_class_priors_from_empty_texts(spark):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(4)])
    model = fit_toxicity(
        docs_df, create_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert model.score(docs_df).first().severity == pytest.approx(0.25)


def test_sampling_respects_size_limit_and_balances_classes(spark):
    docs_df = documents(spark, [(doc_id % 1000, "text") for doc_id in range(3000)])
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(5000)]
    )
    sample = sample_labelled_docs(
        docs_df, labels_df, "toxic", 100, "doc_id", "text", balanced=True
    ).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 100
    assert 35 < sum(row.label for row in sample) < 65
    assert {(row.label, row.n_labelled) for row in sample} == {(0, 900), (1, 100)}


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_fleet):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_fleet}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 5 == 0
    scored_df = fit_toxicity(docs_df, labels_df.filter(~is_held_out)).score(
        docs_df.join(labels_df.filter(is_held_out), "doc_id")
    )
    confusion_matrix = bag(scored_df.select("toxic", col("toxic_probability") >= 0.5))
    assert confusion_matrix[1, True] > 4 * confusion_matrix[1, False]
    assert confusion_matrix[0, True] < 0.005 * confusion_matrix[0, False]
