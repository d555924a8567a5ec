"""Tests for PII detection: patterns against reference regexes, and the CRF against brute force and held-out examples.

All names, addresses and numbers here are synthetic test data.
"""

import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwatch.llm.crf import Crf, fit_crf
from boxwatch.llm.patterns import matches, redacted
from boxwatch.llm.pii import PATTERNS, fit_pii_tagger
from boxwatch.llm.pii_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, bag, documents

FRAGMENTS = [
    *"a@._-+ ()10é🐈",
    "b@c.d",
    "1.2.",
    "0255",
    "256",
    "4111 1111-11111111",
    "+49 30",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(generate_synthetic_examples(spark))


def find_pii_reference(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, regex, is_valid in rules
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_patterns_match_reference_implementation(fragments):
    text = "".join(fragments)
    assert [
        (kind, *match.span()) for _, kind, match in matches([text.encode()], PATTERNS)
    ] == find_pii_reference(text)


@pytest.mark.parametrize("lead_of_background", [0, 3])
def test_crf_decoding_matches_brute_force(lead_of_background):
    rng = np.random.default_rng(lead_of_background)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    emissions = 2 * rng.normal(size=(offsets[-1], 3)) + [lead_of_background, 0, 0]
    crf = Crf(emissions, rng.normal(size=(3, 3)))

    def find_best_path(scores):
        def score_path(labels):
            transition_score = sum(
                crf.transitions[transition] for transition in pairwise([0, *labels, 0])
            )
            return transition_score + sum(
                row[label] for row, label in zip(scores, labels)
            )

        return max(product(range(3), repeat=len(scores)), key=score_path)

    expected = [
        label
        for start, end in pairwise(offsets)
        for label in find_best_path(emissions[start:end])
    ]
    assert crf.decode(emissions, np.arange(offsets[-1]), offsets).tolist() == expected


def test_crf_learns_labels_determined_only_by_transitions():
    features = np.tile([0, 0, 1, 0, 0], 300)[:, None]
    labels = np.tile([0, 0, 1, 2, 0], 300)
    crf = fit_crf(features, labels, np.arange(0, 1501, 5), n_features=2, n_labels=3)
    assert crf.decode(
        crf.weights, np.array([1, 0, 0, 0, 1, 0]), np.array([0, 6])
    ).tolist() == [1, 2, 0, 0, 1, 2]


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = tagger.find(generate_synthetic_examples(spark, 600, seed=1)).collect()
    expected, predicted = (
        {
            (row_index, *span[:3])
            for row_index, row in enumerate(rows)
            for span in row[column]
            if span.kind in tagger.kinds
        }
        for column in ("spans", "pii_spans")
    )
    assert len(expected & predicted) > 0.92 * len(expected)
    assert len(expected & predicted) > 0.9 * len(predicted)


def test_tagger_uses_context_and_returns_code_point_offsets(tagger):
    text = "Café 🐈 note: ask Dr. Vera Quill, born 1984-03-09, on 2020-01-02 at the Old Town Hall via vq@example.org"
    actual = [
        (kind, text[start:end])
        for kind, start, end, _ in tagger.spans([text.encode()])[0]
    ]
    assert actual == [
        ("email", "vq@example.org"),
        ("name", "Vera Quill"),
        ("birth_date", "1984-03-09"),
    ]


def test_crf_has_no_false_positives_on_sample_documents(spark, tagger, small_fleet):
    tagged_df = tagger.find(spark.read.parquet(f"{small_fleet}/documents.parquet"))
    assert (
        tagged_df.filter(
            "size(pii_spans) > 0 and not text rlike '[0-9]{3}|@|[0-9][.][0-9]+[.][0-9]'"
        ).count()
        == 0
    )


def test_redaction_preserves_all_rows_and_columns(spark, tagger):
    long_text = "word " * 200_000 + "a" * 200_000 + " " + "1" * 200_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "from 10.0.0.1 on"),
        (None, "from 10.0.0.1 on"),
        (0, f"{long_text} x@y.zz"),
    ]
    docs_df = documents(spark, rows)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "from <IP> on"),
        (None, "from <IP> on"),
        (0, f"{long_text} <EMAIL>"),
    ]
    assert bag(tagger.redact(docs_df)) == bag(documents(spark, expected))
    assert tagger.redact(documents(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans():
    assert (
        redacted("0123456789", [("ip", 2, 5), ("phone", 1, 4), ("name", 7, 8)])
        == "0<PHONE>56<NAME>89"
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("some words", [None, (None, 0, 4)]), ("", [])]]
)
def test_tagger_falls_back_to_patterns_without_labelled_spans(spark, examples):
    pattern_tagger = fit_pii_tagger(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert pattern_tagger.spans([b"Dr. Vera Quill a@b.cd", b""]) == [
        [("email", 15, 21, True)],
        [],
    ]
