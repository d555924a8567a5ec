"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from boxwatch.llm import jaccard_join
from boxwatch.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.crashing import with_failing_tasks
from tests.llm.corpus import (
    bag,
    documents,
    generate_random_words,
    get_min_reachable_ids,
    split,
    build_rows_with_edge_cases,
)


def brute_force(rows, similarity):
    n = similarity.ngram
    tokenized_texts = [split(text, lower=True) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized_texts
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= similarity.percent * (len(set_a) + len(set_b) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return zip(ids, map(len, shingle_sets), get_min_reachable_ids(ids, edges))


def generate_near_duplicate_texts(rng, n_texts, n_words, vocab_size):
    """Generate random texts and lightly edited copies, producing similarity chains and many pairs near the threshold."""
    texts = [generate_random_words(rng, n_words, vocab_size)]
    while len(texts) < n_texts:
        words = (
            list(rng.choice(texts))
            if rng.random() < 0.9
            else generate_random_words(rng, rng.randint(1, n_words), vocab_size)
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_random_words(
                rng, rng.randrange(3), vocab_size
            )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([str, str.upper])(" ".join(words)) for words in texts]


@pytest.mark.parametrize(
    ("similarity", "n_words", "vocabulary"),
    [(Similarity(), 70, 2000), (Similarity(1, 70), 10, 30)],
    ids=str,
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, n_words, vocabulary):
    monkeypatch.setattr(jaccard_join, "_MATCHES_PER_SALT", 10)
    rows = build_rows_with_edge_cases(
        generate_near_duplicate_texts(random.Random(n_words), 400, n_words, vocabulary)
    )
    assert bag(near_duplicate_groups(documents(spark, rows), similarity)) == bag(
        brute_force(rows, similarity)
    )


def test_threshold_is_inclusive_and_short_and_long_texts_are_compared_in_full(spark):
    long_doc_words = generate_random_words(random.Random(0), 150_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, "Two words"),
        (6, "two\nWORDS"),
        (7, " ".join(long_doc_words)),
        (8, " ".join(long_doc_words[37_000:])),
        (9, " ".join(long_doc_words[:100_000])),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [1, 1, 3, 4, 5, 5, 7, 7, 9]


def test_large_near_duplicate_group_needs_few_comparisons_and_tolerates_task_failures(
    spark, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_verify = jaccard_join._PrefixJoin._verify
    base_words = generate_random_words(rng, 120)
    edits = [rng.sample(range(120), doc_id % 3) for doc_id in range(6000)]
    rows = [
        (
            doc_id,
            " ".join(
                f"own{doc_id}" if pos in edited_positions else word
                for pos, word in enumerate(base_words)
            ),
        )
        for doc_id, edited_positions in enumerate(edits)
    ]

    def verify_spy(prefix_join, candidate_pairs):
        pair_counts.append(candidate_pairs.count())
        return original_verify(prefix_join, candidate_pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_verify", verify_spy)
    groups = near_duplicate_groups(
        with_failing_tasks(documents(spark, rows).select("doc_id", "text"))
    )
    assert bag(groups.groupBy("component_id").count()) == bag([(0, len(rows))])
    assert sum(pair_counts) < 50 * len(rows)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    expected = [(2, "A B C"), (2, "other"), (None, "alone"), (5, None), (6, "")]
    docs = documents(spark, [(3, "a b c"), (2, "A B C"), (None, "a b c"), *expected])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert bag(deduplicated.select("doc_id", "text")) == bag(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
