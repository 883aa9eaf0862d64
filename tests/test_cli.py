"""Tests for chaining CLI jobs through their input and output paths."""

import json

import pytest

from marketbars.cli import build_parser
from marketbars.queries import equities_sql, splits_sql
from marketbars.sources.readers import load
from tests.rows import NOON, bar, make_frame, make_stock_message, trade
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_test_data_dir,
    run,
    run_sql,
    write_parquet_file,
)


def test_path_arguments_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["full-reload", "--bars", "somewhere"])
    assert "--history" in capsys.readouterr().err


def test_query_writes_result(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    run(f"query history_daily_bars --data {data_dir} --output {tmp_path}/daily")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/daily"),
        data_dir,
        equities_sql.HISTORY_DAILY_BARS,
    )


def test_refreshes_and_exports_plain_parquet_history(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    history_arg = f"--history {tmp_path}/stockdata_hist"
    load(spark, data_dir, "stockdata_hist").write.parquet(f"{tmp_path}/stockdata_hist")
    input_args = f"--splits {data_dir}/stock_splits.parquet --bars {data_dir}/raw_bars.parquet --companies {data_dir}/companies.parquet"
    run(
        f"refresh-splits {input_args} {history_arg} --audit {tmp_path}/audit --since 2022-05-10 --as-of 2022-06-16"
    )
    run(f"export-text --table {tmp_path}/stockdata_hist --output {tmp_path}/text")
    expected_count = run_sql(data_dir, splits_sql.SPLIT_HISTORY_REFRESH).num_rows
    assert load(spark, str(tmp_path), "stockdata_hist").count() == expected_count
    assert spark.read.text(f"{tmp_path}/text").count() == expected_count


def test_rolls_up_json_frames_to_minute_bars(spark, tmp_path):
    (tmp_path / "frames").mkdir()
    (tmp_path / "frames/1.json").write_text(
        json.dumps(make_frame(1, "stock", [make_stock_message()]), default=str)
    )
    common_args = f"--data {tmp_path} --checkpoints {tmp_path}/checkpoints --once"
    run(
        f"capture-all --frames {tmp_path}/frames --queues {tmp_path}/queues {common_args}"
    )
    assert_rows_equal(
        load(spark, str(tmp_path), "stockdata").select("symbol", "time_beg"),
        [("AAA", NOON)],
    )
    run(f"query rollup_second_bars --data {tmp_path} --output {tmp_path}/minutes")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/minutes").select("time_beg", "bars"),
        [(NOON, 1)],
    )


def test_heartbeat_flushes_pending_rows_to_derived_table(spark, tmp_path):
    write_parquet_file(
        tmp_path / "optionstrades/1.parquet", "optionstrades", [trade(NOON)]
    )
    write_parquet_file(
        tmp_path / "stockdata/1.parquet", "stockdata", [bar("OTHER", NOON)]
    )
    checkpoint_arg = f"--checkpoints {tmp_path}/progress"
    derive_cmd = f"derive trades-with-bars --data {tmp_path} --output {tmp_path}/out --late {tmp_path}/late --shares 2"
    run(f"{derive_cmd} {checkpoint_arg} --once")
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()
    run(f"heartbeat {checkpoint_arg}")
    run(f"{derive_cmd} {checkpoint_arg} --once")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("trade_time", "bar_end"),
        [(NOON, None)],
    )
