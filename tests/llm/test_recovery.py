"""Tests that queries return the same rows when recomputed after executor loss or run on a different cluster size."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketbars.llm import queries
from marketbars.session import scoped_settings
from tests.llm.corpus import DOCUMENT_SCHEMA, replace_random_words, generate_text
from tests.support import assert_rows_equal, to_sorted_tuples

LARGER_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_tables(data_dir, n_files):
    """Write fixed test tables in a row order seeded by ``n_files``. A third of the documents share the same text."""
    labelled = [(generate_text(n, 20 + 9 * n), "en") for n in range(50)]
    labelled += [
        (generate_text(n, 80, "sch ung ber ä keit tz"), "de") for n in range(15)
    ]
    labelled += [(replace_random_words(labelled[30][0], n, 1), "en") for n in range(10)]
    labelled += [labelled[7]] * 40 + [(None, None), ("", "en")]
    rows = [
        {"doc_id": n, "text": row[0], "lang": row[1], "source": f"s{n % 3}"}
        for n, row in enumerate(labelled)
    ]
    vectors = {
        "vec_id": range(500),
        "embedding": np.random.default_rng(0).normal(size=(500, 8)).tolist(),
    }
    for name, table in {
        "documents": pa.Table.from_pylist(rows, DOCUMENT_SCHEMA),
        "embeddings": pa.table(vectors),
    }.items():
        (data_dir / name).mkdir()
        row_order = np.random.default_rng(n_files).permutation(len(table))
        for file_index, row_indices in enumerate(np.array_split(row_order, n_files)):
            pq.write_table(
                table.take(row_indices), data_dir / name / f"{file_index}.parquet"
            )
    return str(data_dir)


def run_all_queries(spark, data_dir):
    """Run all queries and map each one to its DataFrame and the sorted rows from its first execution."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, to_sorted_tuples(result_df)

    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(queries.QUERIES, pool.map(run_query, queries.QUERIES), strict=True)
        )


def simulate_executor_loss(spark):
    """Discard executor-local state: shuffle output and cached blocks."""
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture(scope="module")
def first_runs(spark, tmp_path_factory):
    return run_all_queries(spark, write_tables(tmp_path_factory.mktemp("whole"), 1))


@pytest.fixture(scope="module")
def scattered_runs(spark, tmp_path_factory):
    with scoped_settings(spark, LARGER_CLUSTER_CONF):
        return run_all_queries(
            spark, write_tables(tmp_path_factory.mktemp("scattered"), 3)
        )


@pytest.mark.parametrize("query", queries.QUERIES)
def test_result_is_recomputed_after_executor_loss(spark, first_runs, query):
    result_df, expected_rows = first_runs[query]
    assert expected_rows
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_result_is_independent_of_input_order_and_partitioning(
    first_runs, scattered_runs, query
):
    assert scattered_runs[query][1] == first_runs[query][1]
