"""Tests that table writes are atomic and compaction preserves all rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketbars.jobs.maintenance import compact_history
from marketbars.schemas import LONG, STOCK_BAR, struct
from marketbars.sources.compaction import (
    CompactionHeldError,
    RowMismatchError,
    verify_rows_match,
    compact,
    compaction_held,
    list_hold_owners,
)
from marketbars.sources.history import (
    build_symbol_layout,
    choose_layout,
    open_history,
    read_symbols,
)
from marketbars.sources.readers import read
from marketbars.sources.table import ConcurrentWriteError, TableLayout, Table
from tests.rows import DAY, NOON, bar
from tests.support import make_df, to_sorted_tuples, write_parquet_file

SYMBOLS = ["02", "2", "1E5", "NA", "NULL", ""]
PARITY_LAYOUT = TableLayout({"parity": "id % 2"}, ["id"])


def ids(table):
    return sorted(row.id for row in table.read().collect())


def get_odd_partition_paths(table):
    return table.version.folders_of(["/parity=1"])


@pytest.fixture
def numbers(spark, tmp_path):
    """Create a table with ids 0 to 3 and return a function that reopens it."""
    Table(spark, str(tmp_path), struct(id=LONG), PARITY_LAYOUT).append(
        spark.range(4), {"step": 1}
    )
    return lambda: Table(spark, str(tmp_path))


def test_rows_layout_and_marks_persist_after_reopening(numbers):
    table = numbers()
    assert (ids(table), table.mark("step")) == ([0, 1, 2, 3], 1)
    assert list(table.version.folders) == ["/parity=0", "/parity=1"]


def test_failed_write_leaves_table_unchanged(spark, numbers):
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    for write in (numbers().append, numbers().replace):
        with pytest.raises(PySparkException):
            write(failing_df, {"step": 2})
    assert (ids(numbers()), numbers().mark("step")) == ([0, 1, 2, 3], 1)


def test_replace_changes_schema_without_affecting_existing_readers(spark, numbers):
    snapshot_df = numbers().read()
    numbers().replace(spark.sql("SELECT 'x' AS name"), layout=TableLayout())
    assert to_sorted_tuples(numbers().read()) == [("x",)]
    assert snapshot_df.count() == 4


def test_concurrent_writes_to_different_partitions_do_not_conflict(spark, numbers):
    first_writer, second_writer = numbers(), numbers()
    first_writer.append(spark.range(4, 5))
    second_writer.rewrite(
        lambda df: df.filter("id > 1"), get_odd_partition_paths(second_writer)
    )
    assert ids(numbers()) == [0, 2, 3, 4]


def test_write_based_on_stale_rows_or_marks_is_rejected(spark, numbers):
    writer, stale_writer = numbers(), numbers()
    writer.append(spark.range(4, 6), {"step": 2})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.rewrite(lambda df: df, get_odd_partition_paths(stale_writer))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(4, 6), {"step": 2})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(1))
    assert ids(numbers()) == [0, 1, 2, 3, 4, 5]


def test_upsert_selects_only_files_with_matching_keys(spark, numbers):
    table = numbers()
    table.append(spark.range(4, 8))
    matching_paths = table.isolate(spark.range(7, 10), ["id"])
    assert to_sorted_tuples(table.read_folders(matching_paths)) == [(5,), (7,)]


@pytest.mark.parametrize("row_count", [0, 300, 1_000])
def test_append_writes_all_rows_sorted_regardless_of_row_count_hint(
    spark, tmp_path, row_count
):
    table = Table(
        spark, str(tmp_path), struct(id=LONG), TableLayout(order=["id"], file_rows=100)
    )
    table.append(spark.range(300).repartition(5), row_count=row_count)
    ids_per_file = [
        pq.read_table(path.removeprefix("file:"))["id"].to_pylist()
        for path in table.read().inputFiles()
    ]
    assert sum(sorted(ids_per_file), []) == list(range(300))
    assert len(ids_per_file) == max(row_count // 100, 3)


def test_table_opens_latest_version_after_many_commits(numbers):
    table = numbers()
    for step in range(2, 20):
        table.commit(marks={"step": step})
        assert numbers().mark("step") == step


def test_expired_paths_lists_only_superseded_dirs_without_deleting_them(numbers):
    table = numbers()
    old_paths = table.paths(get_odd_partition_paths(table))
    table.rewrite(lambda df: df, get_odd_partition_paths(table))
    *expired_dirs, metadata_path = table.expired_paths(1)
    assert (expired_dirs, table.expired_paths(2)) == (old_paths, [])
    assert Path(old_paths[0].removeprefix("file:")).exists()
    Path(metadata_path.removeprefix("file:")).unlink()
    assert table.expired_paths(1) == []


def test_writer_expires_only_its_own_files(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(3))
    table = Table(spark, str(tmp_path), kept_versions=2)
    for _ in range(5):
        snapshot_df = table.read()
        table.rewrite(lambda df: df)
    assert (snapshot_df.count(), ids(table)) == (3, [0, 1, 2])
    assert len(list(tmp_path.glob("_data/*"))) == 3
    assert table.expired_paths(2)[:-1] == table.paths(table.version_at(1).folders)


def test_compaction_is_blocked_until_all_holds_are_released(spark, numbers, caplog):
    table = numbers()
    table.append(spark.range(4, 5))
    with compaction_held(table, "first job"):
        with compaction_held(numbers(), "second job"):
            assert list_hold_owners(numbers()) == ["first job", "second job"]
        assert compact(numbers()) == []
        assert "held by: first job" in caplog.text
        with pytest.raises(CompactionHeldError, match="first job"):
            compact_history(spark, table.location)
    assert compact(table) == ["/parity=0"]
    assert (ids(table), compact(table)) == ([0, 1, 2, 3, 4], [])


def test_recent_only_compaction_skips_large_old_dir(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/50% é", struct(id=LONG))
    for row_count in (200_000, 5, 5):
        table.append(spark.range(row_count).select(F.xxhash64("id").alias("id")))
    large_dir = table.version.folders[""][0]
    compact(table, recent_only=True)
    assert (table.version.folders[""][:-1], table.read().count()) == (
        [large_dir],
        200_010,
    )


def test_compaction_is_not_committed_on_row_loss(spark, numbers, monkeypatch):
    table = numbers()
    table.append(spark.range(4, 6))
    original_stage = table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda df, **options: original_stage(df.filter("id > 0"), **options),
    )
    with pytest.raises(RowMismatchError):
        compact(table)
    assert ids(numbers()) == [0, 1, 2, 3, 4, 5]


def test_verify_rows_match_detects_changed_value(spark):
    with pytest.raises(RowMismatchError):
        verify_rows_match(spark.range(3), spark.range(1, 4))


def test_compact_history_merges_small_parquet_files_into_sorted_files(spark, tmp_path):
    for file_index in range(12):
        rows = [bar(symbol, NOON - file_index // 2 * DAY) for symbol in SYMBOLS]
        write_parquet_file(tmp_path / f"{file_index}.parquet", "stockdata_hist", rows)
    original_rows = to_sorted_tuples(spark.read.parquet(str(tmp_path)))
    history = compact_history(spark, str(tmp_path))
    assert to_sorted_tuples(history.read()) == original_rows
    assert len(history.read().inputFiles()) <= len(SYMBOLS)
    for path in history.read().inputFiles():
        parquet_file = pq.ParquetFile(path.removeprefix("file:"))
        keys = [
            (row["symbol"], row["time_end"]) for row in parquet_file.read().to_pylist()
        ]
        assert keys == sorted(keys)
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert compact_history(spark, str(tmp_path)).version == history.version
    assert len(list(tmp_path.glob("*.parquet"))) == 12
    assert history.expired_paths() == []


def test_compact_history_raises_for_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        compact_history(spark, f"{tmp_path}/misspelt")


def test_read_detects_format_from_content_not_filename(spark, tmp_path):
    write_parquet_file(tmp_path / "stored/000000_0", "stockdata_hist", [bar("A")])
    (tmp_path / "landed").write_text('{"symbol": "B"}')
    assert [
        read(spark, f"{tmp_path}/{name}", STOCK_BAR).first().symbol
        for name in ("stored", "landed")
    ] == ["A", "B"]


def test_read_symbols_scans_only_matching_bucket(spark, tmp_path):
    history = open_history(spark, str(tmp_path), build_symbol_layout(64, yearly=True))
    history.append(
        make_df(
            spark,
            "stockdata_hist",
            [
                bar(symbol, NOON - days_ago * DAY)
                for symbol in SYMBOLS
                for days_ago in (0, 365)
            ],
        )
    )
    result = read_symbols(history, spark.sql("SELECT '02' AS symbol"))
    assert [row.symbol for row in result.collect()] == ["02", "02"]
    assert len(result.inputFiles()) == 2


def test_partition_count_scales_with_history_size(spark, tmp_path):
    assert open_history(
        spark, str(tmp_path), coming_bytes=2**40
    ).version.layout == build_symbol_layout(64, yearly=True)
    assert choose_layout(2**20) == build_symbol_layout(8)
    assert choose_layout(100 * 2**40) == build_symbol_layout(1024, yearly=True)
