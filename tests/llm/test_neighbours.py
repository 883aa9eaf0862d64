"""Approximate nearest neighbour search tests: results have high recall and exact distances."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketbars.llm import queries
from marketbars.llm.neighbours import LshConfig, build_index, search
from tests.support import assert_rows_equal, get_test_data_dir

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "score": pa.string()}
)


def embeddings(rows):
    return pa.Table.from_pylist(
        [
            dict(zip(EMBEDDING_SCHEMA.names, (*row, "clash"), strict=True))
            for row in rows
        ],
        EMBEDDING_SCHEMA,
    )


def compute_recall(results, vectors, query_ids, k):
    """Check each query's ranking and distances, then return the mean recall@k."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [
            rank for rank, *_ in sorted(neighbours, key=lambda row: row[1:])
        ] == list(range(1, k + 1))
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for _, score, vec_id in neighbours
        )
        hits += len(
            {vec_id for *_, vec_id in neighbours}
            & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / k / len(query_ids)


def test_recall_on_shared_embeddings(spark):
    data_dir = get_test_data_dir("sf0.1")
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 100),
            10,
        )
        >= 0.95
    )


@pytest.mark.usefixtures("many_partitions")
def test_recall_across_segments_with_multiscale_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    clusters = [rng.normal(scale, scale / 10, (300, 24)) for scale in (1e-6, 1.0, 1e6)]
    vectors = (
        np.vstack([*clusters, np.full((450, 24), 3.0)]).astype(np.float32).astype(float)
    )
    vectors_df = spark.createDataFrame(embeddings(enumerate(vectors)))
    lsh_config = LshConfig(segment_rows=400, block_rows=10)
    results = search(
        build_index(vectors_df, lsh_config),
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        lsh_config,
    ).collect()
    assert compute_recall(results, vectors, range(0, 900, 50), 5) >= 0.95
    assert compute_recall(results, vectors, range(900, 1_350, 50), 5) == 1


@pytest.mark.parametrize(
    ("precision", "scale"), [(np.float32, 1.0), (np.float64, 1.0), (np.float64, 1e60)]
)
def test_index_stores_vectors_in_smallest_lossless_dtype(spark, precision, scale):
    original_vectors = (
        np.random.default_rng(1).normal(0, scale, (200, 8)).astype(precision)
    )
    vectors = original_vectors.astype(float)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    index_df = build_index(vectors_df)
    assert index_df.first().vectors == original_vectors.tobytes()
    assert (
        compute_recall(
            search(index_df, vectors_df.filter("vec_id % 20 = 0"), 5).collect(),
            vectors,
            range(0, 200, 20),
            5,
        )
        >= 0.95
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1, 1]),
        (9, [1, 2]),
        (9, [1, 2]),
        (3, [2, 1]),
        (5, [1, 1]),
        (None, [1, 1]),
    ]
    rows += [
        (-100, [1, 1, 1]),
        (7, [4]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    pq.write_table(embeddings(rows), tmp_path / "embeddings.parquet")
    assert_rows_equal(
        queries.nearest_neighbours(spark, str(tmp_path)),
        [(0, 1, 5, 0.0), (0, 2, 3, 1.0), (0, 3, 9, 1.0)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(embeddings([]), tmp_path / "embeddings.parquet")
    assert queries.nearest_neighbours(spark, str(tmp_path)).collect() == []
