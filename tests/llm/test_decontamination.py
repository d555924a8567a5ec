"""Test the decontamination automaton against a brute-force search for every benchmark n-gram."""

import random
import re

import pytest

from boxwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    bag,
    documents,
    lower_ascii,
    generate_random_words,
    build_rows_with_edge_cases,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def normalise_and_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items, window):
    words, hit_positions, matched_ids = normalise_and_tokenize(text), set(), set()
    for item_id, item_words in (
        (item_id, normalise_and_tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(window, len(item_words))
        ngrams = (
            [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
            if item_words
            else []
        )
        for i in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            hit_positions |= set(range(i, i + n))
            matched_ids.add(item_id)
    n_spans = sum(i - 1 not in hit_positions for i in hit_positions)
    return (
        len(words),
        len(hit_positions),
        n_spans,
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(4, 1 << 22), (5, 1 << 22), (1, 1 << 22), (4, 150)]
)
def test_hits_match_brute_force_ngram_search(spark, window, part_bytes):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(generate_random_words(rng, rng.randint(2, 9), 5)))
        for item_id in range(20)
    ]
    items += [
        items[0],
        (None, "one"),
        (1, "été 猫"),
        (30, None),
        (31, "?!"),
        (32, "ne"),
    ]
    rows = build_rows_with_edge_cases(
        [
            rng.choice([" ", ", ", "-\n"])
            .join(generate_random_words(rng, 40, 5))
            .title()
            for _ in range(40)
        ]
    )
    result = find_contamination(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        window,
        part_bytes=part_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, len(row.hits), tuple(row.item_ids))
        for row in result.collect()
    ]
    assert bag(actual) == bag(
        (doc_id, *brute_force(text, items, window)) for doc_id, text in rows
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = spark.createDataFrame(
        [("q1", "Where is the café?", "Rue Haute")], ["name", "question", "answer"]
    )
    text = "🐈 filler " * 100_000 + "WHERE... is\tthe café! In the rue-haute."
    options = {"item_id_col": "name", "item_text_cols": ["question", "answer"]}
    result = find_contamination(
        documents(spark, [(1, text)]), benchmark, **options
    ).collect()[0]
    assert [text[hit.start : hit.end] for hit in result.hits] == [
        "WHERE... is\tthe café",
        "rue-haute",
    ]
    assert result.item_ids == ["q1"]


def test_preserves_uncontaminated_rows(spark):
    clean_rows = [(1, None), (2, "a b"), (2, "a b"), (None, "")]
    docs = documents(spark, [*clean_rows, (3, "so a b c")])
    benchmark = create_benchmark_df(spark, [(1, "A b, c")])
    assert bag(drop_contaminated(docs, benchmark)) == bag(documents(spark, clean_rows))
    assert bag(drop_contaminated(docs, create_benchmark_df(spark, []))) == bag(docs)
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0
