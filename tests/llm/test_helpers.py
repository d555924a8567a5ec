"""Test word hashing, corpus counts and connected components."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwatch.llm import components, counting
from boxwatch.llm.rows import select_keyed_texts
from boxwatch.llm.shingles import count_shared
from boxwatch.llm.words import LOWER_CASE, Words
from boxwatch.sources.scratch import Workspace
from tests.llm.corpus import (
    bag,
    documents,
    generate_random_words,
    get_min_reachable_ids,
    split,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aA \n\x00é\x85", "abcdefgh"]), max_size=12).map(
            "".join
        )
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts], LOWER_CASE)
    expected = [word for text in texts for word in split(text, lower=True)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.single_spaced()[0].decode() == "".join(f"{word} " for word in expected)
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def test_counts_shared_shingles_including_those_in_every_document(spark):
    rng = random.Random(1)
    shingles_by_doc = {
        doc_id: {"everywhere", *generate_random_words(rng, 40)}
        for doc_id in range(-30, 30)
    }
    texts = select_keyed_texts(
        documents(
            spark,
            [
                (doc_id, " ".join(shingles))
                for doc_id, shingles in shingles_by_doc.items()
            ],
        ),
        "doc_id",
        "text",
    )
    doc_freqs = Counter(
        word for shingles in shingles_by_doc.values() for word in shingles
    )
    expected = [
        (doc_id, sum(doc_freqs[word] > 1 for word in shingles))
        for doc_id, shingles in shingles_by_doc.items()
    ]
    sizes = spark.createDataFrame(
        [(doc_id, len(shingles)) for doc_id, shingles in shingles_by_doc.items()],
        "doc long, n_shingles long",
    )
    assert bag(count_shared(texts, 1, sizes)) == bag(expected)


def test_aggregates_key_counts_across_partitions(spark):
    rng = random.Random(0)
    keys_per_doc = [
        rng.choices([-(2**63), 2**63 - 1, *range(-200, 200)], k=30) for _ in range(50)
    ]
    docs = documents(
        spark, enumerate(" ".join(map(str, keys)) for keys in keys_per_doc)
    )
    counts = counting.count_keys(
        docs,
        lambda texts: np.fromiter(map(int, b" ".join(texts).split()), np.int64),
        least=3,
    )
    assert bag(counts) == bag(
        item for item in Counter(sum(keys_per_doc, [])).items() if item[1] >= 3
    )


def test_word_and_shingle_counts_use_hash_aggregate(spark, capsys):
    texts = select_keyed_texts(documents(spark, [(1, "two words")]), "doc_id", "text")
    counting.count_keys(
        texts, lambda batch: Words(batch, LOWER_CASE).hashes().view(np.int64)
    ).explain()
    assert "HashAggregate(keys=[key#" in capsys.readouterr().out
    count_shared(texts, 1, texts.selectExpr("doc", "2L AS n_shingles")).explain()
    assert "HashAggregate(keys=[fingerprint#" in capsys.readouterr().out


def test_connected_components_of_chains_and_stars_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    nodes = rng.sample(range(900), 900)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], node) for node in nodes[300:600]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)]
    with Workspace(spark, "test") as workspace:
        actual = bag(
            components.connected_components(
                spark.createDataFrame(edges, "a long, b long"), workspace
            )
        )
    assert actual == bag(
        pair
        for pair in enumerate(get_min_reachable_ids(list(range(900)), edges))
        if pair[0] != pair[1]
    )
