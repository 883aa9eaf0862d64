"""Pack documents into fixed-capacity training sequences, using patterns fitted to the length histogram.

Only the histogram is collected for planning. Pieces of each length are numbered across the cluster, and that row
number determines a piece's sequence and offset.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.documents import (
    Batches,
    as_binaries,
    lengths_to_offsets,
    enumerate_runs,
    map_texts,
    select_texts,
)
from marketbars.llm.length_patterns import Plan, plan_packing
from marketbars.llm.spreading import uniform
from marketbars.llm.vocabulary import Encoder, Vocabulary
from marketbars.operators.running import CHUNK, with_running_sums
from marketbars.sources.scratch import materialize

_PLACEMENT_COLUMNS = [
    "length",
    "first_number",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    Only documents longer than ``capacity`` are split, and only the first piece may be shorter than ``capacity``. Null
    or empty text yields one piece containing just the end id. Every row is treated as a document, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_split(batches: Batches) -> Batches:
        encode = Encoder(vocabulary, end_id)
        for batch in batches:
            token_ids, doc_offsets = encode(batch["text"])
            n_full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_index, piece_index = enumerate_runs(n_full_pieces + 1)
            lengths = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_index],
                    "length": lengths,
                    "ids": as_binaries(token_ids, piece_offsets).cast(pa.binary()),
                }
            )

    return map_texts(
        select_texts(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple[int, ...]], columns: list[str]
) -> DataFrame:
    values = np.array(rows, np.int64).reshape(-1, len(columns))
    return F.broadcast(spark.createDataFrame(pa.table(list(values.T), columns)))


def _iter_placements(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_COLUMNS`` row per pattern and length, mapping piece numbers to sequences and offsets."""
    first_sequence, next_numbers = 0, {}
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_number = next_numbers.get(length, 1)
            yield length, first_number, per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_numbers[length] = first_number + per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    regardless of name. Pieces of equal length are assigned in hash order, and duplicates are placed separately.
    Empty input returns no rows. The broadcast tables have only a few rows per possible length.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array(
        [counts.get(length, 0) for length in range(capacity + 1)], np.int64
    )
    placements = _create_broadcast_table(
        pieces.sparkSession,
        list(_iter_placements(plan_packing(histogram))),
        _PLACEMENT_COLUMNS,
    )

    # Use sqrt(count) chunks per length to keep both the chunks and the list of chunk sizes small.
    chunk_counts = _create_broadcast_table(
        pieces.sparkSession,
        [(n, count**0.5) for n, count in counts.items()],
        ["length", "chunks"],
    )
    hashed = pieces.select(
        "length",
        F.struct("*").alias("carried"),
        uniform("doc_id", "piece").alias("lot"),
    )
    chunked = hashed.join(chunk_counts, "length").withColumn(
        CHUNK, F.floor(F.col("lot") * F.col("chunks"))
    )
    numbered = with_running_sums(chunked, ["length"], ["lot"], {"number": F.lit(1)})
    joined = numbered.join(placements, "length").withColumn(
        "nth", F.col("number") - F.col("first_number")
    )
    return joined.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "carried.*",
        "first_sequence + nth div per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return placed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )
