"""Tests that packing preserves every token, respects sequence capacity, and uses a near-minimal number of sequences."""

import bisect
import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import queries
from marketbars.llm.length_patterns import (
    best_fit,
    fit_repeats,
    enumerate_full_patterns,
    plan_packing,
)
from marketbars.llm.packing import split_into_pieces, assemble_sequences, place_pieces
from tests.llm.corpus import (
    write_documents,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


def generate_histogram(seed, capacity, n_pieces):
    lengths = (
        np.random.default_rng(seed)
        .lognormal(math.log(capacity / 2), 1, n_pieces)
        .astype(int)
        % capacity
        + 1
    )
    return np.bincount(lengths, minlength=capacity + 1)


def count_best_fit_bins(histogram):
    capacity, free_space = len(histogram) - 1, []
    for length in np.repeat(np.arange(capacity + 1), histogram)[::-1]:
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_tokens_per_sequence(placements, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    token_counts = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    assert max(token_counts.values()) <= capacity
    assert sorted(token_counts) == list(range(len(token_counts)))
    return token_counts


@pytest.mark.parametrize("seed", range(5))
def test_fit_repeats_satisfies_optimality_conditions(seed):
    histogram = generate_histogram(seed, 60, 300) + 9 * (np.arange(61) > 40)
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    matrix = np.stack(
        [np.bincount(pattern, minlength=61)[1:] for pattern in patterns.T], axis=1
    )
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (patterns.sum(axis=0) == 60).all()
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


@pytest.mark.parametrize("pieces", [0, 1, 40, 400, 20_000])
def test_plan_matches_histogram_with_sequence_count_close_to_best_fit(pieces):
    histogram = generate_histogram(pieces, 128, pieces)
    plan = plan_packing(histogram)
    planned_histogram = np.zeros(129, int)
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= 128
        np.add.at(planned_histogram, list(pattern), count)
    assert (planned_histogram == histogram).all()
    assert best_fit(histogram).total() == count_best_fit_bins(histogram)
    assert plan.total() <= 1.002 * count_best_fit_bins(histogram)


def test_plan_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([40, 30, 30], minlength=101) * 10**9
    assert plan_packing(histogram) == {(40, 30, 30): 10**9}
    assert best_fit(histogram).total() > 1.16 * 10**9


def test_pieces_cover_each_token_once_and_only_first_is_partial(
    spark, tmp_path, library_ids
):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, 7 * seed) for seed in range(90)),
            *(" a" * n for n in (1023, 1024, 2047)),
        ]
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 2], "<u4")
        for piece, stop in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(stop - 1024, 0)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    placements = queries.pattern_packing(
        spark, write_documents(tmp_path, rows)
    ).toArrow()
    assert_rows_equal(placements.drop_columns(["sequence_id", "offset"]), expected)
    token_counts = count_tokens_per_sequence(placements.to_pylist(), 1024)
    assert len(token_counts) <= count_best_fit_bins(
        np.bincount(placements["length"], minlength=1025)
    )


@pytest.mark.usefixtures("many_partitions")
def test_packing_skewed_lengths_preserves_token_ids(spark, vocabulary, library_ids):
    rows = [(1, "the same text")] * 200 + [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(2, 40)
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows), vocabulary, 16, end_id=0
    ).withColumn("number", F.lit("carried"))
    placements_df = place_pieces(pieces_df, 16)
    token_counts = count_tokens_per_sequence(
        placements_df.filter("number = 'carried'").collect(), 16
    )
    ids_by_doc = {doc_id: [*library_ids(text), 0] for doc_id, text in rows}
    assert sum(token_counts.values()) == sum(
        len(ids_by_doc[doc_id]) for doc_id, _ in rows
    )
    for sequence in assemble_sequences(placements_df).collect():
        packed_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(packed_ids) == token_counts[sequence.sequence_id]
        for offset, length, doc_id, piece in sequence.pieces:
            stop = (len(ids_by_doc[doc_id]) - 1) % 16 + 1 + 16 * piece
            assert (
                packed_ids[offset : offset + length]
                == ids_by_doc[doc_id][stop - length : stop]
            )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        place_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
