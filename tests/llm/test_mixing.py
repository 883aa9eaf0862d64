"""Source mixing tests: balanced sampling meets capped per-source targets and preserves inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import mixing, queries
from marketbars.llm.cube import (
    LANDING_UNITS,
    run_flight_phase,
    is_undecided,
    run_landing_phase,
)
from marketbars.llm.mixing import mix_sources
from tests.llm.corpus import (
    get_text_by_id,
    write_documents,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= {source: 2.0 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 60)
    sizes = rng.choice([0, 5, 5, 5, 40, 900], 60)
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1_500)]
    )
    assert is_undecided(trials).sum(axis=1).max() <= LANDING_UNITS
    assert np.allclose(trials.sum(axis=1), probabilities.sum()) and np.allclose(
        trials @ sizes, probabilities @ sizes
    )
    assert np.abs(trials.mean(axis=0) - probabilities).max() < 0.05


def test_landing_phase_resolves_all_units_with_closest_total():
    sizes = np.array([100, 1, 2, 4, 8, 16, 32])
    rng = np.random.default_rng(0)
    assert run_landing_phase(np.array([1, *[1 / 3] * 6]), sizes, rng).tolist() == [
        1,
        1,
        0,
        1,
        0,
        1,
        0,
    ]


def test_source_mix_meets_weighted_targets_within_tolerance(spark, tmp_path):
    source_names = ["a"] * 8 + [
        "B",
        "",
        "é",
        "\uffff",
        "😀",
        "src10",
        "src2",
        "src2",
        None,
    ]
    rows = [
        (
            100 + n,
            generate_text(n, 1 + n * n % 97),
            None,
            source_names[n % len(source_names)],
        )
        for n in range(900)
    ]
    rows += [*with_edge_case_rows([]), (99, " ", None, "wordless")]
    doc_sizes = {
        doc_id: len(split_words(text)) for doc_id, text in get_text_by_id(rows).items()
    }
    source_by_id = {row[0]: row[3] for row in rows if len(row) > 2}
    source_sizes = Counter()
    for doc_id in doc_sizes:
        source_sizes[source_by_id.get(doc_id)] += doc_sizes[doc_id]
    targets = compute_expected_targets(source_sizes)
    sampled_sizes = Counter()

    result = queries.source_mix(spark, write_documents(tmp_path, rows)).toArrow()
    expected = [
        (
            doc_id,
            doc_sizes[doc_id],
            source_sizes[source_by_id.get(doc_id)],
            targets[source_by_id.get(doc_id)],
        )
        for doc_id in doc_sizes
    ]
    assert_rows_equal(result.drop_columns(["taken", "copies"]), expected)
    for row in result.to_pylist():
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[source_by_id.get(row["doc_id"])] += row["taken"]
    assert all(abs(sampled_sizes[source] - targets[source]) <= 2 for source in targets)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_source_sample_is_balanced_across_blocks_and_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BLOCKS_PER_MERGE", 8)
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "id * id % 500 AS size", "if(id < 10, '', 'hot') AS source"
    )

    def run_mix(df):
        return mix_sources(
            df, lambda source, _: F.when(source == "hot", 1), budget=0.3, block_rows=100
        ).toArrow()

    result = run_mix(docs_df)
    sizes = result["size"].to_numpy()
    copies = result["copies"].to_numpy()
    assert sizes @ copies == pytest.approx(0.3 * sizes.sum(), abs=10)
    assert copies.sum() == pytest.approx(0.3 * 2_990, abs=3)
    assert not copies[result["doc_id"].to_numpy() < 10].any()
    assert_rows_equal(run_mix(docs_df.repartition(3)), to_sorted_tuples(result))
