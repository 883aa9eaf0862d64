"""Tests that wavelet matrix queries match plain array operations and that token shards round-trip their data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from marketbars.llm import queries
from marketbars.llm.token_shards import write_shards
from marketbars.llm.wavelet import WaveletMatrix, encode_planes
from tests.llm.corpus import (
    get_text_by_id,
    write_documents,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("length", "depth"),
    [(0, 3), (1, 1), (63, 4), (64, 8), (65, 16), (1_000, 5), (70_000, 18)],
)
def test_wavelet_matrix_queries_match_source_array(length, depth):
    rng = np.random.default_rng(length)
    values = rng.choice(rng.integers(0, 2**depth, 20), length).astype(np.uint32)
    matrix = WaveletMatrix(list(encode_planes(values, depth)), length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {*values.tolist(), 0, 2**depth - 1, 2**depth, -1}:
        assert matrix.find(value).tolist() == np.flatnonzero(values == value).tolist()
        assert (
            matrix.count(value, length // 3, length // 2)
            == (values[length // 3 : length // 2] == value).sum()
        )


def test_documents_round_trip_with_offsets_in_doc_id_order(
    spark, tmp_path, library_ids
):
    rows = with_edge_case_rows(generate_text(seed, 50) for seed in range(20))[::-1]
    expected = []
    start = 0
    for doc_id, text in get_text_by_id(rows).items():
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(
        queries.wavelet_token_files(spark, write_documents(tmp_path, rows)), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_many_small_shards_are_ordered_compressed_and_searchable(
    spark, tmp_path, vocabulary, library_ids
):
    rows = [
        (doc_id * 37 % 101, generate_text(doc_id, doc_id * doc_id % 150))
        for doc_id in range(40)
    ]
    ids_by_doc = {doc_id: [*library_ids(text), 70_000] for doc_id, text in rows}
    shards = write_shards(
        documents(spark, rows),
        f"{tmp_path}/shards",
        vocabulary,
        70_000,
        shard_tokens=300,
    )

    files = [pq.ParquetFile(path) for path in tmp_path.glob("shards/*.parquet")]
    assert len(files) > 10
    assert {file.metadata.num_rows for file in files} == {1}
    assert {file.metadata.row_group(0).column(4).compression for file in files} == {
        "ZSTD"
    }
    assert sum(
        sorted(file.read()["doc_ids"][0].as_py() for file in files), []
    ) == sorted(ids_by_doc)

    [token] = library_ids(" the")
    occurrences = [
        (doc_id, position)
        for doc_id, ids in ids_by_doc.items()
        for position, value in enumerate(ids)
        if value == token
    ]
    assert occurrences
    assert_rows_equal(shards.occurrences(token), occurrences)
    assert_rows_equal(
        shards.counts([token, 70_000, 50_000]),
        [(token, len(occurrences)), (70_000, 40), (50_000, 0)],
    )
    assert_rows_equal(
        shards.document(74), [(74, np.array(ids_by_doc[74], "<u4").tobytes())]
    )
    end_offsets = np.cumsum(
        [len(ids_by_doc[doc_id]) for doc_id in sorted(ids_by_doc)]
    ).tolist()
    assert_rows_equal(
        shards.directory().selectExpr("doc_id", "start + n_tokens"),
        zip(sorted(ids_by_doc), end_offsets, strict=True),
    )
    with pytest.raises(AnalysisException):
        write_shards(documents(spark, rows), f"{tmp_path}/shards", vocabulary, 0)
