"""Tests for secret detection and guess cost estimation. All credentials here are synthetic test data."""

import math
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwatch.llm.guess_cost import GuessEstimator
from boxwatch.llm.secret_scan import fit_guess_estimator, find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, bag, documents

GUESSER = GuessEstimator()
FRAGMENTS = [b"pass", b"word", b"T3st", b"19", b"99", b"asdf", b"x", b"!", b"\xc3\xa9"]


def extract_secrets(spark, texts, guesser=None):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), guesser)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, row.text[span.value_start : span.end])
            for span in row.secret_spans
        ]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("value", "cover"),
    [
        (b"", []),
        (b"P@ssw0rd1987", [("word", b"P@ssw0rd"), ("date", b"1987")]),
        (b"zxcvbn24.12.1999", [("keyboard_walk", b"zxcvbn"), ("date", b"24.12.1999")]),
        (
            b"kqkqkqkq#J7dragon",
            [("repeat", b"kqkqkqkq"), ("brute_force", b"#J7"), ("word", b"dragon")],
        ),
    ],
)
def test_password_is_segmented_into_patterns(value, cover):
    assert [
        (segment.kind, value[segment.start : segment.end])
        for segment in GUESSER.cheapest_cover(value)
    ] == cover


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=6))
def test_guess_cost_is_minimum_over_all_segmentations(fragments):
    value = b"".join(fragments)
    patterns = GUESSER.patterns(value)

    @cache
    def compute_min_cost(start, end):
        charset_sizes = [
            10 if byte in b"0123456789" else 26 if bytes([byte]).isalpha() else 33
            for byte in value[start:end]
        ]
        pattern_costs = [
            pattern.cost
            for pattern in patterns
            if (pattern.start, pattern.end) == (start, end)
        ]
        split_costs = [
            compute_min_cost(start, split)
            + math.log10(5)
            + compute_min_cost(split, end)
            for split in range(start + 1, end)
        ]
        return min([math.log10(math.prod(charset_sizes)), *pattern_costs, *split_costs])

    assert GUESSER.cost(value) == pytest.approx(compute_min_cost(0, len(value)))


def test_patterns_enforce_minimum_lengths(spark):
    texts = [
        "é API_KEY' : 'aaaabbbbcccx' token=xxxxxxxxxxx",
        "AKIAAAAABBBBCCCCDD AKIAAAAABBBBCCCCD",
        "secret=0123456789abcdef 0123456789abcde",
    ]
    assert extract_secrets(spark, texts) == [
        [("assign", "aaaabbbbcccx")],
        [("access", "AKIAAAAABBBBCCCCDD")],
        [("assign", "0123456789abcdef"), ("hex", "0123456789abcdef")],
    ]


def test_only_hard_to_guess_values_are_flagged_as_credentials(spark):
    positives = [
        "pwd: x7#Kq!2vZ",
        'passphrase = "x7#Kq!2vZ"',
        "db://app:x7#Kq!2vZ@host",
    ]
    negatives = ["pwd: changeme", "password=Summer2019", "pwd=qwertyuiop"]
    negatives += ["pwd=${DB_PASS_MAIN}", "pwd=read_line()", "x7#Kq!2vZ"]
    assert extract_secrets(spark, positives + negatives) == [
        [("credential", "x7#Kq!2vZ")]
    ] * len(positives) + [[]] * len(negatives)


def test_fitted_estimator_treats_corpus_words_as_easy_to_guess(spark):
    estimator = fit_guess_estimator(
        documents(spark, enumerate(["Katzenklo und Streu"] * 5 + [None]))
    )
    assert extract_secrets(spark, ["pwd=katzenklo"]) == [[("credential", "katzenklo")]]
    assert extract_secrets(spark, ["pwd=katzenklo"], estimator) == [[]]


def test_edge_case_rows_are_preserved_and_long_texts_are_fully_scanned(spark):
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    assert bag(
        find_secrets(docs_df).filter("size(secret_spans) = 0").drop("secret_spans")
    ) == bag(docs_df)
    assert extract_secrets(spark, ["word " * 200_000 + "ab" * 30_000]) == [
        [("hex", "ab" * 30_000)]
    ]
    assert extract_secrets(spark, [], fit_guess_estimator(documents(spark, []))) == []
