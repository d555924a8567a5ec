"""Tests for sequence packing: token IDs round-trip exactly, and packing plans outperform greedy packing."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxwatch.llm.cutting_stock import solve_cutting_stock
from boxwatch.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from boxwatch.llm.tokenizing import Encoder
from tests.llm.corpus import (
    bag,
    documents,
    generate_random_words,
    build_rows_with_edge_cases,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "猫",
    "🐈",
    " ",
    " ",
    "\x1c",
    "\x85",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both_ways(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(both_ways, texts):
    encoder, tokenizer = both_ways
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == expected


@settings(max_examples=40, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**11)))
def test_packing_plan_assigns_each_chunk_exactly_once(demand):
    assigned_counts = Counter()
    for pattern, n_uses in solve_cutting_stock(demand, 40).items():
        assert sum(pattern) <= 40 and n_uses > 0
        assigned_counts.update(
            {size: count * n_uses for size, count in Counter(pattern).items()}
        )
    assert assigned_counts == demand


def test_column_generation_finds_optimum_where_greedy_packing_is_suboptimal():
    assert solve_cutting_stock({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == {
        (51, 26, 23): 600,
        (27, 27, 23, 23): 300,
    }


@pytest.mark.parametrize("sequence_length", [128, 2050])
def test_sequences_contain_each_token_once_with_low_padding(spark, sequence_length):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = build_rows_with_edge_cases(
        [
            " ".join(generate_random_words(rng, size))
            for size in [*rng.choices(range(90), k=600), 30_000]
        ]
    )
    packed_df = pack_documents(documents(spark, rows), sequence_length)
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df, sequence_length).collect()
    }
    actual, token_counts = [], defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        assert ids == np.frombuffer(chunk.ids, "<u4").tolist()
        actual.append((chunk.doc_id, chunk.doc_tokens, chunk.start, *ids))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert bag(actual) == bag(
        (doc_id, len(ids), start, *ids[start : start + sequence_length])
        for doc_id, ids in encoded
        for start in range(0, len(ids), sequence_length)
    )
    assert max(token_counts.values()) <= sequence_length
    assert sum(token_counts.values()) > 0.98 * sequence_length * len(token_counts)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    for text, size in [("a b c", 4), ("a b", 16)]:
        assert (
            len(
                assemble_sequences(
                    pack_documents(documents(spark, [(1, text)]), 16), 16
                )
                .first()
                .input_ids
            )
            == size
        )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).count() == 0
