"""Tests that each pipeline stage drops the expected rows and that every operator handles empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from marketbars.llm import queries
from marketbars.llm.__main__ import main
from marketbars.sources.scratch import materialize
from tests.llm.corpus import (
    get_text_by_id,
    write_documents,
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark, library_ids):
    valid_rows = [
        (n, generate_text(n, 100 + n), "en", f"source {n % 4}") for n in range(60)
    ]
    valid_rows += [
        (n, generate_text(n, 100, "sch ung ber ä keit tz"), "de", None)
        for n in range(60, 70)
    ]
    valid_rows += [(70, generate_text(70, 3_000), None, "source 0")]
    invalid_rows = [
        (100, None, "en"),
        (101, "", "en"),
        (102, "123 456 !!!", "de"),
        (None, generate_text(99, 100), "en"),
    ]
    duplicate_rows = [
        (-1, "T" + valid_rows[1][1]),
        (-2, "t" + valid_rows[1][1]),
        (103, replace_random_words(valid_rows[3][1], 0, 1)),
        valid_rows[5],
    ]
    docs_df, stage_outputs = (
        documents(spark, [*valid_rows, *invalid_rows, *duplicate_rows]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append(
            sorted((row.doc_id, row.text) for row in docs_df.collect())
        )
    known_language_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [doc_id for doc_id, _ in rows] for rows in stage_outputs
    )
    assert known_language_ids == [-2, -1, *range(71), 103]
    assert exact_dedup_ids == [-1, *range(71), 103]
    assert near_dedup_ids == [-1, 0, *range(2, 71)]
    assert set(Counter(mixed_ids).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in stage_outputs[2:]
    )
    assert (
        abs(words_after - 1.5 * words_before)
        < max(len(split_words(text)) for _, text in stage_outputs[2]) / 2
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").collect()
    packed_counts = Counter(
        (row.doc_id, token)
        for row in pieces
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert packed_counts == Counter(
        (doc_id, token)
        for doc_id, text in stage_outputs[-1]
        for token in [*library_ids(text), 2]
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2]),
        ("exact_dedup", [0]),
        ("jaccard_join", [5]),
        ("source_mixing", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, dropped):
    rows = [(*row, "en") for row in with_edge_case_rows([])]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), "unused"
    ).collect()
    expected = {
        (doc_id, text)
        for doc_id, text in get_text_by_id(rows).items()
        if doc_id not in dropped
    }
    assert {(row.doc_id, row.text or "") for row in result} == expected
    assert len(result) == len(expected) or name == "source_mixing"


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs_df = documents(spark, enumerate(["text", "123", None]))
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, "unused"
        ).collect()
    ] == [0]


def test_empty_input_produces_empty_output(spark, tmp_path):
    data_dir = write_documents(tmp_path, [])
    document_queries = [
        query for query in queries.QUERIES if query is not queries.nearest_neighbours
    ]
    with ThreadPoolExecutor(4) as pool:
        pipeline_future = pool.submit(
            corpus_pipeline.main,
            ["--data", data_dir, "--output", f"{data_dir}/sequences"],
        )
        assert not any(
            pool.map(lambda query: query(spark, data_dir).collect(), document_queries)
        )
        pipeline_future.result()
    assert spark.read.parquet(f"{data_dir}/sequences").isEmpty()


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "token_counts",
            "--data",
            write_documents(tmp_path, [(1, "two words")]),
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/counts"), [(1, 9, 2, False)])
