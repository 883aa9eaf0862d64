"""Tests that sharding balances load, co-locates groups that fit in one shard, and leaves few cross-shard edges."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import queries
from marketbars.llm.sharding import admit_moves, assign_shards
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    get_text_by_id,
    write_documents,
    generate_text,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def assert_balanced_and_contiguous(assignments, n_shards, max_imbalance):
    loads, slots = Counter(), defaultdict(list)
    for row in assignments:
        loads[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    mean_load = loads.total() / n_shards
    assert loads.keys() <= set(range(n_shards))
    assert max(loads.values()) <= mean_load + max(
        max_imbalance * mean_load, *(row["size"] for row in assignments)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_admit_moves_swaps_between_full_shards_without_exceeding_capacity():
    moves = {
        "shard": [0, 1, 2],
        "target": [1, 0, 0],
        "gain_class": [0, 1, 0],
        "ticket": [0] * 3,
        "size": [5, 5, 1],
    }
    admitted, loads = admit_moves(
        pa.table(moves), np.array([10.0, 10.0, 10.0]), capacity=10
    )
    assert (sorted(admitted["shard"].to_pylist()), loads.tolist()) == (
        [0, 1],
        [10, 10, 10],
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    duplicates = [
        generate_text(seed, 12) for seed in range(30) for _ in range(2 + seed % 4)
    ]
    texts = [
        *(generate_text(seed, seed % 30) for seed in range(100, 1_500)),
        *duplicates,
        None,
        "é😀",
        *["a flood " * 12] * 700,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ID_ROWS]
    result = queries.balanced_shards(spark, write_documents(tmp_path, rows)).toArrow()
    encoded = {doc_id: text.encode() for doc_id, text in get_text_by_id(rows).items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded.items()
    ]
    assert_rows_equal(result.drop_columns(["shard", "slot"]), expected)
    assert_balanced_and_contiguous(result.to_pylist(), 16, 0.01)
    shard_counts = Counter(
        checksum
        for checksum, _ in set(to_sorted_tuples(result.select(["text_crc32", "shard"])))
    )
    assert [checksum for checksum in shard_counts if shard_counts[checksum] > 1] == [
        zlib.crc32(b"a flood " * 12)
    ]


def test_label_propagation_finds_communities_without_isolated_documents(spark):
    rng = random.Random(0)
    edges = [
        (doc_id, doc_id // 20 * 20 + rng.randrange(20))
        for doc_id in range(600)
        for _ in range(5)
    ]
    docs_df = spark.range(600).selectExpr("id AS doc_id", "1 + id % 3 AS size")
    assignments = assign_shards(
        docs_df, spark.createDataFrame(edges, "doc_id long, neighbour long"), 4, 0.05, 5
    ).collect()
    assert_balanced_and_contiguous(assignments, 4, 0.05)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert (
        np.mean([shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges]) < 0.25
    )


@pytest.mark.usefixtures("many_partitions")
def test_assign_shards_handles_invalid_sizes_and_edges_deterministically(spark):
    rows = [
        (1, None, "x"),
        (2, -5, "x"),
        (3, 10**12, "x"),
        (4, 7, "x"),
        (4, 9, "x"),
        (None, 1, "x"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, size long, shard string")
    edges_df = spark.createDataFrame(
        [(1, 1), (2, None), (4, 99), (4, 99)], "doc_id long, neighbour long"
    )
    assignments = assign_shards(docs_df, edges_df, 3).toArrow()
    assert_rows_equal(
        assignments.select(["doc_id", "size"]), [(1, 0), (2, 0), (3, 10**12), (4, 9)]
    )
    assert_balanced_and_contiguous(assignments.to_pylist(), 3, 0)
    assert_rows_equal(
        assign_shards(docs_df.repartition(2), edges_df, 3),
        to_sorted_tuples(assignments),
    )
