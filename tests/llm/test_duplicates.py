"""Tests for exact and near-duplicate detection against brute-force pairwise comparison."""

import hashlib
import random
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketbars.llm import jaccard_join, prefix_tree, queries, queries_sql
from marketbars.llm.documents import select_texts
from marketbars.llm.exact_dedup import find_exact_duplicates
from marketbars.llm.jaccard_join import cluster_near_duplicates
from marketbars.llm.prefix_tree import PrefixTree
from marketbars.llm.shingles import rank_slots, shingle_sets
from marketbars.llm.spreading import bloom_filter_rows
from tests.llm.corpus import (
    get_text_by_id,
    write_documents,
    documents,
    replace_random_words,
    lowered,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_test_data_dir, to_sorted_tuples


def cluster_by_brute_force(rows, shingle_size, threshold):
    shingles_by_id = {}
    for doc_id, text in get_text_by_id(rows).items():
        words = split_words(lowered(text))
        shingles_by_id[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    adjacency = {
        a: [
            b
            for b, set_b in shingles_by_id.items()
            if a != b and set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
        ]
        for a, set_a in shingles_by_id.items()
    }
    component_ids = {}
    for doc_id in shingles_by_id:
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = doc_id
                stack += adjacency[node]
    return [
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            component_ids[doc_id],
            len(adjacency[doc_id]),
        )
        for doc_id in shingles_by_id
    ]


@pytest.mark.parametrize("name", ["exact_duplicates", "jaccard_classes"])
def test_duplicate_queries_match_reference_sql(spark, name):
    data_dir = get_test_data_dir("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, data_dir).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(result, to_sorted_tuples(expected))


@pytest.mark.usefixtures("many_partitions")
def test_exact_duplicates_require_identical_normalized_text(spark, tmp_path):
    long_text = generate_text(1, 30_000)
    rows = with_edge_case_rows(
        [
            long_text + "a",
            long_text + "b",
            long_text.upper() + "A",
            "É",
            "é",
            "ÉA",
            "Éa",
            *["flood"] * 300,
        ]
    )
    normalized = {
        doc_id: lowered(text) for doc_id, text in get_text_by_id(rows).items()
    }
    expected = []
    for doc_id, text in normalized.items():
        duplicate_ids = [
            other_id for other_id in normalized if normalized[other_id] == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(duplicate_ids),
                len(duplicate_ids),
                doc_id == max(duplicate_ids),
                digest,
            )
        )
    assert_rows_equal(
        queries.exact_duplicates(spark, write_documents(tmp_path, rows)), expected
    )


def test_text_with_unique_length_or_prefix_is_not_read_in_full(spark):
    def raise_on_sentinel(text):
        return F.when(text.contains("!"), F.raise_error("read in full")).otherwise(text)

    docs_df = documents(
        spark, enumerate(["abcde", "abcde", "abcdX", "xbcd!", "abcde!"])
    )
    assert_rows_equal(
        find_exact_duplicates(docs_df, raise_on_sentinel, 4).select(
            "doc_id", "keep_id"
        ),
        enumerate([1, 1, 2, 3, 4]),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in bloom_filter_rows(
            spark.range(200_000), spark.range(0, 200_000, 50), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 200_000, 50))
    assert len(matched_ids) < 4_010


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_pairs_match_brute_force(monkeypatch, threshold):
    monkeypatch.setattr(prefix_tree, "_TABLE_CELLS", 300)
    rng = random.Random(1)
    indexed_sets, probe_sets = (
        [set(rng.sample(range(n), rng.randint(1, 8))) for _ in range(120)]
        for n in (9, 11)
    )
    tree = PrefixTree([np.array(sorted(tokens)) for tokens in indexed_sets])
    matches = tree.partners(
        [np.array(sorted(tokens)) for tokens in probe_sets], threshold
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, a in enumerate(indexed_sets)
        for probe_id, b in enumerate(probe_sets)
        if len(a & b) >= threshold * len(a | b)
    ]


def test_frequent_shingles_sort_last(spark):
    boilerplate = generate_text(0, 40)
    texts_df = select_texts(
        documents(
            spark,
            (
                (seed, f"{boilerplate} {generate_text(seed, 20)}")
                for seed in range(1, 50)
            ),
        )
    )
    doc_shingles, shared_shingles = shingle_sets(
        pa.array([f"{boilerplate} {generate_text(1, 20)}", boilerplate]),
        4,
        rank_slots(texts_df, 4),
    )
    assert doc_shingles[-len(shared_shingles) :].tolist() == shared_shingles.tolist()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark, tmp_path):
    def make_numbered_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    at_threshold = [make_numbered_text(0, 103), make_numbered_text(0, 88)]
    below_threshold = [make_numbered_text(200, 303), make_numbered_text(200, 287)]
    chain = [make_numbered_text(start, start + 60) for start in range(560, 400, -4)]
    long_text = generate_text(5, 20_000)
    rows = with_edge_case_rows(
        [
            *at_threshold,
            *below_threshold,
            *chain,
            long_text,
            replace_random_words(long_text, 1, 300),
            "a b c",
            "A  b\tC",
            "a b c a b c",
        ]
    )
    expected = cluster_by_brute_force(rows, 4, Fraction(85, 100))
    assert [row[2] for row in expected[1:45]] == [0, 0, 2, 3, *[4] * 40]
    assert_rows_equal(
        queries.jaccard_classes(spark, write_documents(tmp_path, rows)),
        [row[:3] for row in expected],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(5, Fraction(4, 5), False), (2, Fraction(7, 8), True)],
)
def test_splitting_large_group_preserves_all_edges(
    spark, width, threshold, count_links
):
    base_text = generate_text(0, 120)
    boilerplate = generate_text(1, 60)
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 5) for seed in range(150)
    ]
    near_duplicates += [
        replace_random_words(text, -seed, 1)
        for seed, text in enumerate(near_duplicates[:60], start=900)
    ]
    short_texts = [generate_text(seed, seed % 7, "a b") for seed in range(60)]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *short_texts,
                *(
                    f"{generate_text(seed, seed % 12)} {boilerplate}"
                    for seed in range(60)
                ),
            ]
        )
    )
    result_df = cluster_near_duplicates(
        documents(spark, rows),
        width,
        float(threshold),
        count_links,
        stripe_weight=9_000,
    )
    assert_rows_equal(
        result_df,
        [
            row[: 3 + count_links]
            for row in cluster_by_brute_force(rows, width, threshold)
        ],
    )


def test_large_near_duplicate_cluster_is_compared_only_against_sample(
    spark, monkeypatch
):
    words = generate_text(0, 400).split()
    original_seats = jaccard_join._seats
    comparison_counts = []

    def record_comparisons(*args):
        assignments_df = original_seats(*args)
        comparison_counts.extend(
            assignment.meets
            for row in assignments_df.collect()
            for assignment in row.seats
        )
        return assignments_df

    monkeypatch.setattr(jaccard_join, "_seats", record_comparisons)
    docs_df = documents(
        spark, ((n, " ".join([*words, f"page{n}"])) for n in range(1_000))
    )
    assert_rows_equal(
        cluster_near_duplicates(docs_df, stripe_weight=20_000)
        .groupBy("component_id")
        .count(),
        [(0, 1_000)],
    )
    assert sum(comparison_counts) < 3_000
