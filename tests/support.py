"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.cli import main
from marketbars.schemas import TABLES
from marketbars.sources.table import Table


class SimulatedCrashError(Exception):
    """Raised to simulate a process crash."""


def get_test_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run(command: str) -> None:
    """Run the CLI with the whitespace-separated arguments in ``command``."""
    main(command.split())


def with_crash_after_commit(table: Table) -> Table:
    """Return a new handle to the table that simulates a crash right after a commit that adds both rows and marks."""
    crashing_table = Table(
        table.spark, table.location, table.version.schema, table.version.layout
    )

    def commit_then_crash(added=None, removed=None, marks=None) -> None:
        Table.commit(crashing_table, added, removed, marks)
        if added and marks:
            raise SimulatedCrashError

    crashing_table.commit = commit_then_crash
    return crashing_table


def ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def at(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return datetime.fromtimestamp(epoch_ms / 1000, UTC).replace(tzinfo=None)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[table_name], rows), TABLES[table_name]
    )


def write_parquet_file(
    path: os.PathLike | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(make_arrow_table(TABLES[table_name], rows), path)


def write_data_dir(data_dir: os.PathLike | str, **tables: Iterable[dict]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in TABLES:
        write_parquet_file(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def drop_last_checkpoint_commit(checkpoint_root: Path) -> None:
    """Delete each stream's latest commit file to simulate a crash between writing a batch and checkpointing it."""
    for commits_dir in checkpoint_root.glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values, then by rounded floats, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            f"{value:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats within relative ``tolerance``."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, sql)
    assert table.schema.names == expected.schema.names
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema.types} are not {expected.schema.types}"
    assert_rows_equal(table, to_sorted_tuples(expected))
