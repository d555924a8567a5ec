"""The stages of the corpus pipeline, one after another. The 'insult' and the address are made up for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from boxwatch.llm.packing import DEFAULT_TOKENIZER
from tests.llm.corpus import bag, documents, generate_random_words

RNG = random.Random(0)
CLEAN_DOCS = [
    (doc_id, " ".join(generate_random_words(RNG, 60))) for doc_id in range(40)
]
TOXIC_DOCS = [
    (doc_id, " ".join(generate_random_words(RNG, 50) + ["zonk"] * 4))
    for doc_id in range(100, 120)
]
ODD = [
    (200, None),
    (201, ""),
    (None, "no id"),
    (202, " ".join(generate_random_words(RNG, 60_000))),
]
BENCHMARK_QUESTION = " ".join(generate_random_words(RNG, 15))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    duplicates = [
        CLEAN_DOCS[0],
        (300, CLEAN_DOCS[1][1].upper()),
        (301, CLEAN_DOCS[2][1] + " more"),
    ]
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *ODD,
            *duplicates,
            (400, f"See: {BENCHMARK_QUESTION}?"),
            (500, "write to a@b.cd now"),
        ],
    )
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS[5:] + TOXIC_DOCS[5:]
    ]
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_packed_tokens_decode_to_clean_documents_only(spark, corpus):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    expected = {
        doc_id: text or ""
        for doc_id, text in [*CLEAN_DOCS, *ODD, (500, "write to <EMAIL> now")]
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


def test_n_chars_is_recomputed_after_redaction(spark, corpus):
    docs_df = documents(spark, [(1, "a@b.cd"), (2, None)]).withColumn(
        "n_chars", lit(None).cast("long")
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs_df, corpus)
    assert bag(redacted_df.select("text", "n_chars")) == bag(
        [("<EMAIL>", 7), (None, None)]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, corpus, name, stage):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    result_df = stage(spark, docs_df, corpus)
    assert result_df.isEmpty() and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )
