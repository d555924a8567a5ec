"""Tests for the suffix tree language model: exact unigram counts, normalized distributions and context pruning."""

import math
import random
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import pytest

from boxwatch.llm import suffix_tree_lm
from boxwatch.llm.suffix_tree_lm import fit_suffix_tree
from tests.llm.corpus import (
    documents,
    generate_random_words,
    split,
    build_rows_with_edge_cases,
)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def generate_phrase_texts(rng, n_texts):
    """Generate texts that require two-word contexts: the word after 'of' depends on the word before it."""
    phrases = ["cup of tea", "bag of sand", "red", "blue", "green"]
    return [
        " ".join(rng.choices(phrases, k=rng.randint(5, 30))) for _ in range(n_texts)
    ]


def get_max_plan_row_count(node):
    """Return the maximum number of rows output or shuffled by any node of an executed plan."""
    metrics = node.metrics()
    children = node.children()
    metric_names = [
        name
        for name in ("numOutputRows", "shuffleRecordsWritten")
        if metrics.contains(name)
    ]
    child_counts = [
        get_max_plan_row_count(children.apply(i)) for i in range(children.size())
    ]
    return max(
        [0, *child_counts, *(metrics.apply(name).value() for name in metric_names)]
    )


def test_base_score_uses_add_one_smoothed_unigram_counts(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            generate_random_words(rng, 40, 20) + generate_random_words(rng, 20)
        ).title()
        for _ in range(30)
    ]
    rows = [
        *build_rows_with_edge_cases(texts),
        (99, " ".join(generate_random_words(rng, 150_000))),
    ]
    train_rows = rows[10:-1]
    counts = Counter(
        token for _, text in train_rows for token in [*split(text, lower=True), None]
    )
    model = fit_suffix_tree(documents(spark, train_rows))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split(text, lower=True), None]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (
                str(doc_id),
                len(token_counts),
                sum(n > 0 for n in token_counts),
                base_score,
            )
        )
    scored_rows = model.score(documents(spark, rows)).collect()
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score)
        for row in scored_rows
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in sorted(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_longest_context_is_used_and_improves_held_out_scores(spark):
    rng = random.Random(2)
    model = fit_suffix_tree(
        documents(spark, enumerate(generate_phrase_texts(rng, 400)))
    )
    assert model.n_contexts()[1:] == [2, 0]
    seen_score, unseen_score = score_texts(
        spark, model, ["red cup of tea", "red cup of sand"]
    )
    assert seen_score > unseen_score + 2
    held_out_rows = model.score(
        documents(spark, enumerate(generate_phrase_texts(rng, 50)))
    ).collect()
    assert sum(row.score for row in held_out_rows) > 0.6 * sum(
        row.base_score for row in held_out_rows
    )


def test_scores_match_smoothed_probabilities(spark):
    model = fit_suffix_tree(
        documents(spark, enumerate(["a b"] * 100)), max_depth=1, prior_weight=10
    )
    p_unigram, p_oov = 101 / 304, 1 / 304
    p_bigram = (100 + 10 * p_unigram) / 110
    backoff = (1 - p_bigram) / (1 - p_unigram)
    assert p_bigram + backoff * (2 * p_unigram + p_oov) == pytest.approx(1)
    expected = [
        p_bigram**3,
        backoff * p_unigram,
        p_bigram * backoff * p_oov * p_unigram,
        (backoff * p_unigram) ** 3,
    ]
    assert score_texts(spark, model, ["A B", None, "a new", "b a"]) == pytest.approx(
        [math.log10(p) for p in expected]
    )


def test_rare_ngram_is_not_pruned_in_large_corpus(spark):
    texts = ["cup tea"] * 5 + ["bag sand"] * 5 + ["x " * 100_000] * 60
    model = fit_suffix_tree(documents(spark, enumerate(texts)), max_depth=1)
    p_unigram = 6 / (model.n_tokens + model.n_distinct + 1)
    seen_score, unseen_score = score_texts(spark, model, ["cup tea", "cup sand"])
    assert seen_score - unseen_score == pytest.approx(
        math.log10((5 + 20 * p_unigram) / (20 * p_unigram))
    )


def test_scores_are_independent_of_broadcast_size(spark, monkeypatch):
    docs_df = documents(
        spark, build_rows_with_edge_cases(generate_phrase_texts(random.Random(4), 200))
    )

    def collect_scores(model):
        return sorted(
            (str(row.doc_id), row.n_tokens, row.n_known, row.score)
            for row in model.score(docs_df).collect()
        )

    expected = collect_scores(fit_suffix_tree(docs_df.filter("doc_id < 150")))
    monkeypatch.setattr(suffix_tree_lm, "_BROADCAST_RUNS", 3)
    monkeypatch.setattr(suffix_tree_lm, "_SIEVE_SLOTS", 1)
    model = fit_suffix_tree(docs_df.filter("doc_id < 150"))
    assert len(model.common.runs) <= 3 < model.runs.count()
    assert collect_scores(model) == [
        (*row[:3], pytest.approx(row[3], abs=1e-7)) for row in expected
    ]


def test_non_broadcast_ngrams_are_scored_without_one_row_per_ngram(
    spark, configure, monkeypatch
):
    rng = random.Random(7)
    texts = [" ".join(generate_random_words(rng, 500)) for _ in range(400)]
    docs_df = documents(spark, enumerate(texts))
    monkeypatch.setattr(suffix_tree_lm, "_BROADCAST_RUNS", 0)
    model = fit_suffix_tree(docs_df, max_depth=0)
    configure("spark.sql.adaptive.enabled", "false")
    scored_df = model.score(docs_df)
    assert [row.n_known for row in scored_df.collect()] == [501] * 400
    n_ngrams = sum(len(set(split(text))) for text in texts)
    assert (
        0
        < get_max_plan_row_count(scored_df._jdf.queryExecution().executedPlan())
        < n_ngrams / 10
    )


def test_scoring_is_complete_when_partition_exceeds_batch_size(
    spark, configure, monkeypatch
):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(40_000)]
    counts = Counter(token for text in texts[:200] for token in [*split(text), None])
    monkeypatch.setattr(suffix_tree_lm, "_BROADCAST_RUNS", 1)
    monkeypatch.setattr(suffix_tree_lm, "_SIEVE_SLOTS", 1)
    model = fit_suffix_tree(documents(spark, enumerate(texts[:200])), max_depth=0)
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    scored_rows = sorted(
        model.score(documents(spark, enumerate(texts)).coalesce(1)).collect()
    )
    counts_per_doc = [
        [counts[token] for token in [*split(text), None]] for text in texts
    ]
    smoothed_total = counts.total() + len(counts) + 1
    assert [row.n_known for row in scored_rows] == [
        sum(n > 0 for n in token_counts) for token_counts in counts_per_doc
    ]
    expected = [
        sum(math.log10((n + 1) / smoothed_total) for n in token_counts)
        for token_counts in counts_per_doc
    ]
    assert [row.base_score for row in scored_rows] == pytest.approx(expected, abs=1e-7)


def test_scoring_reads_each_document_once(spark, monkeypatch):
    docs_df = documents(
        spark, enumerate(generate_phrase_texts(random.Random(5), 50))
    ).select("doc_id", "text")
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(suffix_tree_lm, "_BROADCAST_RUNS", 3)
    scored_rows = (
        fit_suffix_tree(docs_df, max_depth=0)
        .score(docs_df.mapInArrow(count_rows, docs_df.schema))
        .collect()
    )
    assert [row.n_known for row in scored_rows] == [row.n_tokens for row in scored_rows]
    assert n_read.value == len(scored_rows) == 50


def test_ngram_counts_are_exact_without_shuffling_one_row_per_ngram(spark, configure):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(5000)) for _ in range(60)]
    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in pairwise([None, *split(text, lower=True), None])
    )
    docs_df = documents(spark, enumerate(texts)).select("text").coalesce(2)
    unigram_filter = fit_suffix_tree(docs_df, max_depth=0).common.sieve
    configure("spark.sql.adaptive.enabled", "false")
    counts_df = suffix_tree_lm._count_ngrams(docs_df, 0, unigram_filter)
    assert sorted(row.n for row in counts_df.collect()) == sorted(
        n for n in bigram_counts.values() if n >= 5
    )
    node = counts_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert (
        0
        < node.metrics().apply("shuffleRecordsWritten").value()
        < len(bigram_counts) / 10
    )


def test_ngram_counts_are_complete_when_partition_exceeds_batch_size(spark):
    docs_df = (
        documents(spark, enumerate(["a b " * 100_000] * 7)).select("text").coalesce(1)
    )
    counts_df = suffix_tree_lm._count_ngrams(
        docs_df, 0, fit_suffix_tree(docs_df, max_depth=0).common.sieve
    )
    assert sorted(row.n for row in counts_df.collect()) == [7, 7, 699_993, 700_000]


def test_skips_ngram_lookup_when_suffix_is_not_in_tree():
    (oov_hash, _), _ = suffix_tree_lm._hash_tokens([b"new"])
    membership_filter = SimpleNamespace(passes=lambda keys: keys != oov_hash)
    n_tokens, _, offsets = suffix_tree_lm._FrequentNgrams(
        3, membership_filter, None, None, None
    ).find([b"a b c", b"", b"a b new"])
    assert n_tokens.tolist() == [4, 1, 4]
    assert [end - start for start, end in pairwise(offsets)] == [
        2 + 3 + 4 + 4,
        2,
        2 + 3 + 0 + 4,
    ]


def test_independent_words_produce_no_contexts(spark):
    rng = random.Random(3)
    texts = [" ".join(generate_random_words(rng, 2000, 8)) for _ in range(20)]
    assert fit_suffix_tree(
        documents(spark, enumerate(texts)), max_depth=2
    ).n_contexts() == [0, 0]


def test_scores_are_zero_without_training_data(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert score_texts(spark, model, ["any words", None]) == [0, 0]
    assert model.score(documents(spark, [])).count() == 0
