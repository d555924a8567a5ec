"""Queries that run each operator with its production settings on a full table in `data_dir`.

Large outputs such as texts and token ids are reduced to digests, so that runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from boxwatch.llm import pii, secret_scan
from boxwatch.llm.decontamination import find_contamination
from boxwatch.llm.embedding_dedup import near_duplicate_vectors
from boxwatch.llm.jaccard_join import near_duplicate_groups
from boxwatch.llm.packing import pack_documents
from boxwatch.llm.patterns import Pattern
from boxwatch.llm.pii_examples import generate_synthetic_examples
from boxwatch.llm.quality import fit_quality
from boxwatch.llm.rows import table
from boxwatch.llm.substring_dedup import remove_repeated_passages
from boxwatch.llm.suffix_tree_lm import fit_suffix_tree
from boxwatch.llm.toxicity import fit_toxicity


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all detected spans."""
    tagged_docs = pii.fit_pii_tagger(generate_synthetic_examples(spark)).find(
        table(spark, data_dir, "documents")
    )
    kinds = lit([pattern.kind for pattern in pii.PATTERNS])

    def add_sort_key(span: Column) -> Column:
        kind_position = array_position(kinds, span["kind"])
        fields = [
            span[name].alias(name) for name in ("kind", "start", "end", "by_pattern")
        ]
        return struct(kind_position == 0, kind_position, *fields)

    return _build_span_report(
        tagged_docs, sort_array(transform("pii_spans", add_sort_key)), pii.PATTERNS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and report each document's word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity on the `labels.toxic` scale, flagging it as toxic at probability >= 0.5."""
    docs = table(spark, data_dir, "documents")
    scored = fit_toxicity(docs, table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id",
        "severity",
        "toxic_probability",
        (col("toxic_probability") >= 0.5).alias("toxic"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the regex matches, all spans, and the maximum log10 guesses."""
    docs = table(spark, data_dir, "documents")
    tagged_docs = secret_scan.find_secrets(docs, secret_scan.fit_guess_estimator(docs))
    max_log10_guesses = array_max("secret_spans.log10_guesses").alias(
        "max_log10_guesses"
    )
    return _build_span_report(
        tagged_docs, col("secret_spans"), secret_scan.PATTERNS, max_log10_guesses
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out the labels of one of five folds."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scored = fit_quality(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    score = col("quality_score")
    return scored.select(
        "doc_id",
        held_out,
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at cosine similarity >= 0.95."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(table(spark, data_dir, "documents")).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at Jaccard similarity >= 0.75 on five-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching item ids."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under a suffix tree language model trained on six of seven folds."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a `held_out` flag for rows whose `doc_id` hashes to `fold`. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _build_span_report(
    docs: DataFrame, spans: Column, patterns: Sequence[Pattern], *extra_cols: Column
) -> DataFrame:
    def format_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = docs.withColumn("spans", spans).withColumn(
        "base", F.filter("spans", lambda span: span["by_pattern"])
    )
    counts = [count_matches(pattern.kind) for pattern in patterns]
    digest = sha2(format_spans("base"), 256).alias("base_sha256")
    return docs.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans"), *extra_cols
    )
