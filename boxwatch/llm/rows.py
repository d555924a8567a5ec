"""Key, join and sampling helpers for tables with null or duplicate ids and heavily skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Rows with the same key have the same text. A key is small and compresses well, unlike a digest of the text.
KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant int"

_N_SALTS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the key columns: the id (or a text hash if null) and a checksum to distinguish texts sharing an id."""
    text = text_or_empty(text_col)
    return [
        coalesce(col(id_col).cast("long"), xxhash64(text)).alias("doc"),
        F.hash(text).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select doc_id, the key columns and text. Only doc_id can be null."""
    doc_id = col(id_col).cast("long").alias("doc_id")
    return docs.select(
        doc_id, *key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def deduplicate_by_key(df: DataFrame, order_by: Column | str) -> DataFrame:
    """Keep the first row per key. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(order_by))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def shuffle_hash_join(
    wide_df: DataFrame, narrow_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join with `narrow_df` as the build side, so wide rows are never sorted or spilled."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), keys, how)


def with_key_aggregates(
    df: DataFrame,
    keys: list[str],
    aggregates: list[Column],
    spread_by: str,
    only: Column | None = None,
) -> DataFrame:
    """Join per-key aggregates back to each row, dropping keys whose aggregates fail the `only` filter.

    Rows are salted on the `spread_by` column, and each key's aggregates are replicated to the salts it uses.
    Both sides are thus shuffled right before the join, which also lets Spark split partitions that remain skewed.
    `df` is evaluated twice, so materialize it first unless it is deterministic.
    """
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(_N_SALTS)))
    per_key = salted.groupBy(keys).agg(
        *aggregates, expr("bit_or(shiftleft(1, salt))").alias("salts")
    )
    per_salt = (
        per_key.filter(lit(True) if only is None else only)
        .withColumn("salt", explode(lit(list(range(_N_SALTS)))))
        .filter(getbit("salts", col("salt")) == 1)
    )
    return shuffle_hash_join(salted, per_salt, [*keys, "salt"]).drop("salt", "salts")


def hash_fraction(column: str) -> Column:
    """Hash the column to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(column), 12) / 2**52


def is_sample_candidate(column: str, size: int, n_rows: Column | int) -> Column:
    """Check whether a row's hash could be among the `size` lowest, to limit the input to the final top-k task."""
    return hash_fraction(column) * n_rows < 2 * size + 100


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    size: int,
    id_col: str,
    text_col: str,
    balanced: bool = False,
) -> DataFrame:
    """Sample up to `size` labelled documents by id hash, returning doc_id, label and text.

    If `balanced`, labels are sampled about equally. `n_labelled` is the total number of documents with the
    label. Labels with no matching document, a null id or a null value are ignored. Duplicate ids resolve to
    the highest label and the text with the lowest checksum.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    valid_labels = labels.select(
        col(id_col).alias("doc_id"), col(label_col).cast("int").alias("label")
    ).dropna()
    labelled = (
        valid_labels.unionByName(
            texts.select("doc_id", lit(True).alias("present")), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.max("present").alias("present"))
        .dropna()
    )
    label_counts = labelled.groupBy("label").agg(count("*").alias("n_labelled"))
    candidates = labelled.join(label_counts, "label").filter(
        is_sample_candidate("doc_id", size, col("n_labelled"))
    )
    top_k = candidates.orderBy(
        hash_fraction("doc_id") * (col("n_labelled") if balanced else 1), "doc_id"
    ).limit(size)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.hash("text"))
    )
    sample = texts.join(broadcast(top_k), "doc_id").withColumn("place", row_number)
    return sample.filter(col("place") == 1).select(
        "doc_id", "label", "n_labelled", "text"
    )
