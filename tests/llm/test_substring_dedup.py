"""Tests for substring deduplication, checked against a brute-force count of every sliding window."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from boxwatch.llm import substring_dedup
from boxwatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    bag,
    documents,
    generate_random_words,
    split,
    build_rows_with_edge_cases,
)


def brute_force(rows, window):
    tokenized_texts = [split(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_texts, ngrams_per_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def generate_overlapping_texts(rng, window, vocab_size):
    """Generate texts with overlapping excerpts of one source, from just under one window to several windows long."""
    source = generate_random_words(rng, 12 * window, vocab_size)
    texts = []
    for _ in range(40):
        words = generate_random_words(rng, rng.randrange(2 * window), vocab_size)
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([window - 1, window, window + 1, 4 * window])
            ]
            words += generate_random_words(rng, rng.randrange(window), vocab_size)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    shared_words = generate_random_words(rng, 6 * window, vocab_size)
    return [
        *texts,
        " ".join(["before", *shared_words]),
        " ".join([*shared_words, "after"]),
        "ha " * (window + 1),
        "ho " * window,
    ]


@pytest.mark.parametrize(
    ("window", "kmer", "vocabulary"),
    [(35, 12, 2000), (12, 3, 2), (6, 1, 5), (3, 12, 20)],
)
def test_deduplication_matches_brute_force(spark, window, kmer, vocabulary):
    rows = build_rows_with_edge_cases(
        generate_overlapping_texts(random.Random(window), window, vocabulary)
    )
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window, kmer)
    assert bag(deduplicated_df.drop("removed")) == bag(brute_force(rows, window))


def test_result_is_independent_of_shuffle_order(spark, monkeypatch):
    original_digests = substring_dedup._digests

    def digest_in_random_order(batches, window):
        row_batches = [
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ]
        random.Random(TaskContext.get().taskAttemptId()).shuffle(row_batches)
        return original_digests(
            (
                pa.concat_batches(row_batches[i : i + 9])
                for i in range(0, len(row_batches), 9)
            ),
            window,
        )

    monkeypatch.setattr(substring_dedup, "_digests", digest_in_random_order)
    rows = build_rows_with_edge_cases(
        generate_overlapping_texts(random.Random(1), 35, 2000)
    )
    assert bag(remove_repeated_passages(documents(spark, rows)).drop("removed")) == bag(
        brute_force(rows, 35)
    )


def test_removed_ranges_are_merged_and_matching_is_case_sensitive(spark):
    rows = [(1, "x a b c d y a b c"), (2, "b c d"), (3, "A b c")]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), window=3).collect()
    }
    assert [tuple(span) for span in results_by_id[1].removed] == [(1, 5), (6, 9)]
    assert [results_by_id[doc_id].kept_text for doc_id in (1, 2, 3)] == [
        "x y",
        "",
        "A b c",
    ]


def test_detects_duplicate_at_end_of_long_text(spark):
    words = generate_random_words(random.Random(0), 200_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[-40:]))]
    assert bag(
        remove_repeated_passages(documents(spark, rows)).select("n_words", "n_removed")
    ) == bag([(200_000, 40), (40, 40)])


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
