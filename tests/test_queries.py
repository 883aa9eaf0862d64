"""Compare each named query with its reference SQL, if any, on the shared tables extended with edge-case rows."""

import importlib
import importlib.util
import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import NormalDist

import pytest

from marketbars.feeds import FEEDS
from marketbars.plans import backtest
from marketbars.queries import history_sql, options_sql
from marketbars.queries.catalog import QUERIES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    to_sorted_tuples,
    write_data_dir,
)


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def runs(request, spark, odd_folder):
    """Run the selected queries concurrently, since scheduling latency dominates their runtime on small tables."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]

    def run_query(name):
        return QUERIES[name](spark, odd_folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_its_sql(runs, odd_folder, name):
    result = runs[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, odd_folder, get_reference_sql(name))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    ["active_universe", "load_running_mean", "company_versions", "stale_history_check"],
)
def test_result_does_not_depend_on_chunk_bounds(spark, odd_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, get_reference_sql(name)
    )


@pytest.mark.usefixtures("many_partitions")
def test_backtest_matches_sql_when_blocks_are_shorter_than_lookback(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(backtest, "_BLOCK_BARS", 16)
    assert_matches_sql(
        QUERIES["breakout_backtest"](spark, odd_folder),
        odd_folder,
        get_reference_sql("breakout_backtest"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "after_close_run",
        "backfill_resume",
        "backfill_retry",
        "history_gap_repair",
        "quarantine_replay",
        "live_to_history_merge",
        "correlated_symbol_groups",
        "crypto_usd_valuation",
        "liquidity_clusters",
        "return_factor_model",
        "volume_forecast",
        "stream_stock_bars",
        "symbol_chunk_map",
    ],
)
def test_query_returns_empty_result_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_data_dir(tmp_path)).collect() == []


def test_grand_total_is_returned_when_there_are_no_trades(spark, tmp_path):
    data_dir = write_data_dir(tmp_path)
    assert_rows_equal(
        QUERIES["option_put_call_summary"](spark, data_dir),
        [(None, None, 0, 0, 0, None, None)],
    )
    assert_rows_equal(
        QUERIES["approx_distinct_contracts"](spark, data_dir), [(None, None, 0, 0)]
    )


def test_text_export_round_trips(spark, odd_folder):
    exported = QUERIES["history_text_export"](spark, odd_folder).toArrow()
    assert to_sorted_tuples(exported.drop_columns("line_text")) == to_sorted_tuples(
        run_sql(odd_folder, "FROM stockdata_hist")
    )
    lines = {row["symbol"]: row["line_text"] for row in exported.to_pylist()}
    timestamp_fields = "1652184000000|2022-05-10 12:00:00|2022-05-10 12:00:01"
    assert (
        lines["ZERO"]
        == r"ZERO|0|\N|\N|0.0|0.0|0.0|0.0|0.0|\N|\N|\N|" + timestamp_fields
    )
    assert lines[""].startswith("|100|")
    assert lines["\\N"].startswith(r"\\N|100|")
    assert lines["a|b\\|c"].startswith(r"a\|b\\\|c|100|")
    assert lines["line\nbreak\r\\n"].startswith(r"line\nbreak\r\\n|100|")


def test_chunk_map_matches_written_files(spark, odd_folder):
    chunk_map = QUERIES["symbol_chunk_map"](spark, odd_folder).toArrow()
    assert_matches_sql(
        chunk_map.drop_columns("file_count"), odd_folder, history_sql.SYMBOL_CHUNK_ROWS
    )
    assert all(
        1 <= row["file_count"] <= row["symbol_rows"] for row in chunk_map.to_pylist()
    )


def test_republished_messages_include_all_rows_and_fields(spark, odd_folder):
    expected = Counter()
    for feed in FEEDS:
        for row in run_sql(odd_folder, f"FROM {feed.table}").to_pylist():
            payload = {
                key: f"{value:%Y-%m-%d %H:%M:%S}" if hasattr(value, "year") else value
                for key, value in row.items()
            }
            null_count = sum(value is None for value in row.values())
            expected[
                feed.queue,
                row[feed.instrument],
                row[feed.event_ms],
                tuple(payload.items()),
                len(row),
                null_count,
            ] += 1
    messages = to_sorted_tuples(QUERIES["queue_republish"](spark, odd_folder))
    assert (
        Counter(
            (*row[:3], tuple(json.loads(row[3]).items()), *row[4:]) for row in messages
        )
        == expected
    )


def compute_option_price(trade: dict, volatility: float) -> float:
    std_dev = volatility * math.sqrt(trade["years_left"])
    d1 = math.log(trade["spot"] / trade["strike"]) / std_dev + std_dev / 2
    sign = 1 if trade["option_type"] == "C" else -1
    cdf = NormalDist().cdf
    return sign * (
        trade["spot"] * cdf(sign * d1) - trade["strike"] * cdf(sign * (d1 - std_dev))
    )


def solve_implied_volatility(trade: dict) -> float | None:
    low, high = 0.01, 5.0
    intrinsic = max(
        (trade["spot"] - trade["strike"]) * (1 if trade["option_type"] == "C" else -1),
        0,
    )
    is_bracketed = (
        compute_option_price(trade, low)
        <= trade["price"]
        <= compute_option_price(trade, high)
    )
    if trade["price"] - intrinsic < 0.005 or not is_bracketed:
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if compute_option_price(trade, mid) < trade["price"]
            else (low, mid)
        )
    return low


def test_implied_volatility_matches_reference_bisection(spark, odd_folder):
    trades = run_sql(odd_folder, options_sql.PRICEABLE_TRADES).to_pylist()
    expected = [
        (*list(trade.values())[:6], solve_implied_volatility(trade)) for trade in trades
    ]
    assert {row[-1] is None for row in expected} == {True, False}
    assert_rows_equal(QUERIES["option_implied_volatility"](spark, odd_folder), expected)
