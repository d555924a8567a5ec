"""Pack tokenized documents into training sequences with little padding and as few splits as possible.

A document is split only if it exceeds the sequence length. Each full-length piece forms its own sequence
and needs no shuffle. The remaining pieces are packed by solving a cutting-stock problem over their length
histogram, then ranking the pieces of each length and assigning them to the matching pattern slots.
"""

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from boxwatch.llm.batches import Columns, lists, map_partitions, text_batches
from boxwatch.llm.cutting_stock import Pattern, solve_cutting_stock
from boxwatch.llm.rows import shuffle_hash_join, text_or_empty
from boxwatch.llm.tokenizing import ID, Encoder
from boxwatch.llm.words import sizes_to_offsets
from boxwatch.sources.scratch import Workspace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Caps the number of rows in the linear program. For longer sequences, lengths are rounded up into coarser buckets.
_MAX_DISTINCT_SIZES = 1024
_PIECES_PER_SALT = 1 << 18
_MIN_SALTS = 64
_TOKENIZER_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and assign each resulting piece to a sequence and offset.

    The tokenizer file is read on the driver. It defaults to `DEFAULT_TOKENIZER` in the directory set by
    the TOKENIZER_DIR environment variable.

    Returns one row per piece: the document's id and `doc_tokens`, the piece's `start` within the document,
    its `length` and `ids` (little-endian 32-bit integers), and its `sequence_id` and `offset`. Pieces in a
    sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. A null or empty text
    yields one piece containing only `end_id`. Duplicate rows are packed separately, null ids are preserved,
    and other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    tokenize = partial(
        _tokenize_into_pieces,
        definition=definition,
        sequence_length=sequence_length,
        end_id=end_id,
    )
    pieces = map_partitions(
        texts,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
        tokenize,
    )
    bucket_width = math.ceil(sequence_length / _MAX_DISTINCT_SIZES)
    capacity = sequence_length // bucket_width
    is_full = col("length") == sequence_length
    with Workspace(docs.sparkSession, "packing") as workspace:
        pieces = workspace.result(
            pieces.withColumn("piece", monotonically_increasing_id())
        )
        size = least(ceil(col("length") / bucket_width), lit(capacity))
        short_pieces = pieces.filter(~is_full).select(
            "piece", "length", size.alias("size")
        )
        demand = dict(short_pieces.groupBy("size").count().collect())
        plan = solve_cutting_stock(demand, capacity)
        positions = workspace.result(
            _assign_sequence_positions(
                _rank_within_size(short_pieces, max(demand.values(), default=0)), plan
            )
        )
    full_piece_columns = {
        "sequence_id": col("piece") + sum(plan.values()),
        "offset": lit(0).cast("long"),
    }
    packed = shuffle_hash_join(pieces.filter(~is_full), positions, ["piece"])
    packed = packed.unionByName(pieces.filter(is_full).withColumns(full_piece_columns))
    return packed.drop("piece").withColumnRenamed("doc_id", id_col)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one training row per `sequence_id`, with its `input_ids` and the `lengths` of its pieces in order.

    Sequences are padded to `sequence_length`, unless their own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", "pieces.length", "pieces.ids")
    )

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            rows = [
                np.frombuffer(b"".join(parts), ID) for parts in batch["ids"].to_pylist()
            ]
            sizes = [
                len(ids) if len(ids).bit_count() == 1 else sequence_length
                for ids in rows
            ]
            padded = [
                np.pad(ids, (0, size - len(ids)), constant_values=pad_id)
                for ids, size in zip(rows, sizes)
            ]
            yield batch["sequence_id"], lists(
                np.concatenate(padded), sizes_to_offsets(sizes)
            ), batch["length"]

    return map_partitions(
        sequences,
        "sequence_id long, input_ids array<int>, lengths array<long>",
        pad_sequences,
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    sequence_length: int,
    end_id: int,
) -> Iterator[Columns]:
    encoder = None
    for batch, texts in text_batches(batches, _TOKENIZER_BYTES):
        encoder = encoder or Encoder(definition)
        pieces = []
        for row, ids in enumerate(encoder.encode(texts)):
            ids = np.append(ids, ID.type(end_id))
            for start in range(0, len(ids), sequence_length):
                piece = ids[start : start + sequence_length]
                pieces.append((row, len(ids), start, len(piece), piece.tobytes()))
        row_indices, *columns = zip(*pieces)
        yield batch["doc_id"].take(list(row_indices)), *columns


def _rank_within_size(pieces: DataFrame, max_pieces_per_size: int) -> DataFrame:
    """Assign each piece a zero-based rank within its size. The size key is salted because it can be heavily skewed."""
    n_salts = max(_MIN_SALTS, math.ceil(max_pieces_per_size / _PIECES_PER_SALT))
    salted = pieces.withColumn("salt", pmod(xxhash64("piece"), lit(n_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("size", "salt")
        .count()
        .select("size", "salt", preceding_count.alias("earlier"))
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("size", "salt").orderBy("piece"))
        - 1
    )
    return salted.join(salt_offsets, ["size", "salt"]).select(
        "piece", "length", "size", rank.alias("rank")
    )


def _assign_sequence_positions(
    ranked_pieces: DataFrame, plan: dict[Pattern, int]
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. The plan is small: at most a few patterns per size."""
    allocations = defaultdict(list)
    assigned_counts = Counter()
    n_sequences = 0
    for pattern, pattern_count in sorted(plan.items()):
        for size, per_sequence in Counter(pattern).items():
            allocations[size].append(
                {
                    "first_rank": assigned_counts[size],
                    "first_sequence": n_sequences,
                    "each": per_sequence,
                }
            )
            assigned_counts[size] += pattern_count * per_sequence
        n_sequences += pattern_count
    allocations_type = pa.list_(
        pa.struct(
            {"first_rank": pa.int64(), "first_sequence": pa.int64(), "each": pa.int64()}
        )
    )
    lookup_table = pa.table(
        {
            "size": pa.array(allocations, pa.int64()),
            "shares": pa.array(allocations.values(), allocations_type),
        }
    )
    allocation = element_at(
        F.filter("shares", lambda entry: entry["first_rank"] <= col("rank")), -1
    )
    sequence_id = expr(
        "share.first_sequence + (rank - share.first_rank) div share.each"
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("length"), "piece")
    )
    return (
        ranked_pieces.join(
            broadcast(ranked_pieces.sparkSession.createDataFrame(lookup_table)), "size"
        )
        .withColumn("share", allocation)
        .withColumn("sequence_id", sequence_id)
        .select(
            "piece", "sequence_id", (cumulative_length - col("length")).alias("offset")
        )
    )
