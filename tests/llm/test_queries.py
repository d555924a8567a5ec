"""Tests for full-table queries, checked against reference SQL where possible and hand-computed rows otherwise.

The addresses and credentials here are synthetic test data.
"""

import math
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from boxwatch.llm import queries, queries_sql
from boxwatch.llm.__main__ import main
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import documents


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_documents(*texts):
        documents(spark, enumerate(texts)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, small_fleet, name):
    result_df = getattr(queries, name)(spark, small_fleet)
    assert (
        assert_matches_sql(result_df, getattr(queries_sql, name.upper()), small_fleet)
        > 0
    )


def test_pii_spans_are_sorted_by_kind_then_start_offset(spark, folder_with):
    data_dir = folder_with(
        "Mr. Abe Lund has 1.2.3.4 and é a@b.cd or 4111111111111111 and e@f.gh", None
    )
    base_spans = "email:31:37,email:62:68,ip:17:24,card:41:57"
    assert collect_sorted_rows(queries.personal_data(spark, data_dir)) == [
        (0, 2, 1, 1, 0, digest(base_spans), f"{base_spans},name:4:12"),
        (1, 0, 0, 0, 0, digest(""), ""),
    ]


def test_secret_spans_are_sorted_by_start_offset(spark, folder_with):
    secrets_df = queries.secrets(
        spark, folder_with("pwd=x7#Kq!2vZ token=0123456789abcdef", None)
    )
    base_spans = "assign:14:36,hex:20:36"
    assert collect_sorted_rows(secrets_df.drop("max_log10_guesses")) == [
        (0, 1, 0, 1, digest(base_spans), f"credential:0:13,{base_spans}"),
        (1, 0, 0, 0, digest(""), ""),
    ]


def test_packed_chunk_includes_checksum_of_token_ids(spark, folder_with):
    checksum = crc32(np.array([15496, 995, 0], "<u4").tobytes())
    assert collect_sorted_rows(
        queries.packed_pieces(spark, folder_with("Hello world"))
    ) == [(0, 0, 3, checksum, 3, 0, 0)]


def test_language_model_excludes_held_out_split_from_training(spark, folder_with):
    held_out_mask = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(20)]
    scored_df = queries.language_model_scores(
        spark,
        folder_with(
            *["new" if is_held_out else "Old" for is_held_out in held_out_mask]
        ),
    )
    n_train = held_out_mask.count(False)
    known_log_prob = math.log10((n_train + 1) / (2 * n_train + 3))
    oov_log_prob = math.log10(1 / (2 * n_train + 3))
    assert any(held_out_mask) and collect_sorted_rows(scored_df.drop("score")) == [
        (
            doc_id,
            is_held_out,
            2,
            2 - is_held_out,
            2 * n_train,
            pytest.approx(
                known_log_prob + (oov_log_prob if is_held_out else known_log_prob)
            ),
        )
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]


def test_cli_writes_query_result(spark, folder_with, home):
    main(["repeated_passages", folder_with("ha " * 36), home])
    assert collect_sorted_rows(spark.read.parquet(home)) == [(0, 36, 36, digest(""))]
