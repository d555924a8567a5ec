"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve their input columns, including any extra ones.
Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from boxwatch.llm.decontamination import drop_contaminated
from boxwatch.llm.jaccard_join import drop_near_duplicates
from boxwatch.llm.packing import pack_documents
from boxwatch.llm.pii import fit_pii_tagger
from boxwatch.llm.pii_examples import generate_synthetic_examples
from boxwatch.llm.rows import table
from boxwatch.llm.toxicity import fit_toxicity
from boxwatch.session import build_session
from boxwatch.sources.scratch import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Duplicates score the same, and null text counts as empty.

    The model is trained on the `documents` table in `sf_dir`, since that is the table `labels` refers to.
    """
    return fit_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group and deduplicate repeated rows. Blank texts are not grouped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    redacted = fit_pii_tagger(generate_synthetic_examples(spark)).redact(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed chunks with token IDs, checksums and positions. Empty text yields one EOS token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus_pipeline") as workspace:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            materialize = (
                workspace.result if stage_number == len(STAGES) else workspace.step
            )
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
