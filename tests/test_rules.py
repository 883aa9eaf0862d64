"""Tests for tie-breaking, null handling and boundary conditions in the reports, using hand-computed results."""

from datetime import date
from itertools import accumulate
from operator import mul

import pytest

from marketbars.queries.catalog import QUERIES
from tests.rows import (
    DAY,
    MINUTE,
    NOON,
    bar,
    company,
    make_frame,
    make_response,
    split,
    trade,
    vendor_bar,
)
from tests.support import assert_rows_equal, at, ms, write_data_dir

MIDNIGHT = ms("2022-05-11")


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query against the given input tables."""
    return lambda name, **tables: QUERIES[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def date_in_may(day):
    return date(2022, 5, day)


def make_daily_bars(symbol, closes):
    return [
        bar(symbol, NOON + day * DAY, close)
        for day, close in enumerate(closes)
        if close is not None
    ]


def test_split_adjusts_only_bars_traded_and_saved_before_split_date(query):
    history = [
        bar("A", MIDNIGHT - 1, 12.0, 0, tick_vwap=None),
        bar("A", MIDNIGHT, 12.0),
        bar("A", NOON, 12.0, DAY),
    ]
    splits = [
        split("A", "2022-05-11"),
        split("A", "2022-05-11"),
        split("A", "2022-06-16", 2, 3),
        split("b"),
    ]
    splits += [
        split("A", "2022-06-17"),
        split("A", old=0),
        split("A", new=None),
        split("A", "2022-02-30"),
    ]
    result = query(
        "split_adjust_history", stockdata_hist=[*history, bar("B")], stock_splits=splits
    )
    assert_rows_equal(
        result.select(
            "symbol", "time_end", "factor", "tick_close", "tick_vwap", "tick_volume"
        ),
        [
            ("A", MIDNIGHT - 1, 3.0, 4.0, None, 300.0),
            ("A", MIDNIGHT, 1.5, 8.0, 8.0, 150.0),
            ("A", NOON, 1.5, 8.0, 8.0, 150.0),
            ("B", NOON, 1.0, 10.0, 10.0, 100.0),
        ],
    )


def test_history_is_stale_only_when_majority_of_closes_differ(query):
    history = make_daily_bars("HALF", [10.0, 10.0, 20.0, 40.0, 0.0]) + make_daily_bars(
        "MOST", [10.0, 20.0, 30.0]
    )
    vendor_bars = [
        vendor_bar(symbol, NOON + day * DAY, c=10.0)
        for symbol in ("HALF", "MOST")
        for day in range(5)
    ]
    vendor_bars += [
        vendor_bar("MOST", c=99.0, fetched_at=at(NOON)),
        vendor_bar("MOST", c=9.0),
        vendor_bar("MOST", c=None),
    ]
    result = query("stale_history_check", stockdata_hist=history, raw_bars=vendor_bars)
    assert_rows_equal(result, [("HALF", 4, 2, 1.5, False), ("MOST", 3, 2, 2.0, True)])


def test_beta_requires_twenty_returns_and_is_zero_for_constant_price(query):
    volatile_closes = list(accumulate([2.0, 0.5] * 10, mul, initial=8.0))
    history = (
        make_daily_bars("MOVES", volatile_closes)
        + make_daily_bars("FLAT", [5.0] * 21)
        + make_daily_bars("SHORT", [None] * 30 + [5.0] * 20)
    )
    history += make_daily_bars("ALONE", [None] * 60 + [5.0] * 21)
    expected = [
        ("MOVES", 20, 2.0, 1.0),
        ("FLAT", 20, 0.0, None),
        ("ALONE", 20, None, None),
    ]
    assert_rows_equal(query("market_beta", stockdata_hist=history), expected)


def test_top_movers_breaks_ties_by_symbol_and_keeps_top_ten(query):
    closes = {
        "Z": 16.0,
        **dict.fromkeys("aIHGFEDCBA", 8.0),
        "FLAT": 4.0,
        "DOWN": 3.0,
        "WORST": 1.0,
        "IDLE": 99.0,
    }
    history = [
        row
        for symbol, close in closes.items()
        for row in make_daily_bars(symbol, [4.0, close])
    ]
    companies = [company(symbol, symbol != "IDLE") for symbol in closes]
    result = query(
        "daily_top_movers",
        stockdata_hist=[*history, bar("Z", NOON + DAY + 1, 0.0)],
        companies=companies,
    )
    gainers = [
        ("gainer", 1, "Z", 3.0),
        *(("gainer", rank, symbol, 1.0) for rank, symbol in enumerate("ABCDEFGHI", 2)),
    ]
    losers = [("loser", 1, "WORST", -0.75), ("loser", 2, "DOWN", -0.25)]
    assert_rows_equal(
        result.drop("close_price"),
        [(date_in_may(11), *row) for row in gainers + losers],
    )


def test_crypto_gap_fill_spans_priced_bars_without_lookahead(query):
    step = 5 * MINUTE
    bars = [
        bar("X", NOON, 1.0),
        bar("X", NOON + step + 1, 2.0),
        bar("X", NOON + step + 1, 3.0),
    ]
    bars += [
        bar("X", NOON + 3 * step, 4.0),
        bar("X", NOON + 4 * step, 5.0),
        bar("X", NOON + 4 * step, 0.0, 2000),
    ]
    result = query(
        "crypto_gap_fill", crypto_min=[*bars, bar("OFF", NOON + 1), bar(None)]
    )
    assert_rows_equal(
        result.selectExpr(
            "pair", f"grid_ms - {NOON}", "close_price", f"source_ms - {NOON}", "carried"
        ),
        [
            ("X", 0, 1.0, 0, False),
            ("X", step, 1.0, 0, True),
            ("X", 2 * step, 3.0, step + 1, True),
            ("X", 3 * step, 4.0, 3 * step, False),
        ],
    )


def test_reverting_to_earlier_values_creates_new_company_version(query):
    responses = [
        make_response(9, "A", {"name": "x"}, 0),
        make_response(2, "A", {"name": "x", "active": "ill-typed"}, 1),
        make_response(3, "A", {"name": "X"}, 1),
        make_response(4, "A", None, 2),
        make_response(5, "A", {"name": "x"}, 3),
    ]
    first_ts, second_ts, last_ts = (at(NOON + minute * MINUTE) for minute in (0, 1, 3))
    assert_rows_equal(
        query("company_versions", company_details=responses).drop(
            "symbol", "active", "primary_exchange"
        ),
        [
            (1, "x", first_ts, second_ts, 2),
            (2, "X", second_ts, last_ts, 1),
            (3, "x", last_ts, None, 1),
        ],
    )


def test_company_is_changed_only_when_no_stored_row_matches(query):
    stored_companies = [
        company("SAME", None, name="x"),
        company("SAME", name="y"),
        company("CASE", None, name="X"),
    ]
    responses = [
        make_response(1, "SAME", {"name": "z"}, 9),
        make_response(5, "GONE", None),
    ]
    responses += [
        make_response(response_id, symbol, {"name": "x"})
        for response_id, symbol in enumerate(["SAME", "CASE", "NEW"], 2)
    ]
    result = query(
        "company_changes",
        companies=[*stored_companies, company("GONE"), company(None)],
        company_details=responses,
    )
    expected = [
        ("CASE", "changed", "x"),
        ("NEW", "added", "x"),
        ("GONE", "removed", None),
    ]
    assert_rows_equal(result, [(*row, None, None) for row in expected])


def test_live_bar_ending_on_minute_boundary_reconciles_with_previous_minute(query):
    live_bars = [
        bar("A", MIDNIGHT),
        bar("A", MIDNIGHT - 1000, tick_volume=None),
        bar("A", NOON + 1),
        bar(None, NOON + DAY),
    ]
    vendor_bars = [
        vendor_bar("A", MIDNIGHT - MINUTE, v=7.9),
        vendor_bar("A", NOON - MINUTE, v=1.9),
        vendor_bar("B"),
    ]
    result = query(
        "live_vendor_reconcile",
        stockdata=live_bars,
        raw_bars=[*vendor_bars, vendor_bar("A", MIDNIGHT)],
    )
    assert_rows_equal(
        result,
        [
            ("A", date_in_may(10), 1, 1, 1, 200, 8),
            ("B", date_in_may(10), 0, 0, 1, 0, 100),
        ],
    )


def test_option_chain_selects_last_trade_by_time_then_sequence_then_price(query):
    trades = [
        trade(price=9.0),
        trade(price=3.0, sequence=1),
        trade(price=2.0, sequence=1),
    ]
    trades += [
        trade(price=2.0, sequence=1, delay=5000),
        trade(NOON - 1, price=8.0, sequence=2),
    ]
    trades += [
        trade(NOON + 1, trade_size=0),
        trade(option_type="p"),
        trade(MIDNIGHT, option_type="P"),
    ]
    assert_rows_equal(
        query("option_chain_snapshot", optionstrades=trades).drop(
            "underlying_symbol", "expiry_date", "strike"
        ),
        [(date_in_may(10), 3.0, 8, None, 0), (date_in_may(11), None, 0, 1.0, 2)],
    )


def test_outage_requires_gap_over_two_minutes_within_feed(query):
    arrivals = [
        ("stock", 0),
        ("stock", 120_000),
        ("stock", 120_000),
        ("crypto", 180_000),
        ("stock", 240_001),
    ]
    frames = [
        make_frame(0, feed, None) | {"received_at": at(NOON + offset)}
        for feed, offset in arrivals
    ]
    assert_rows_equal(
        query("feed_outages", live_frames=frames),
        [("stock", at(NOON + 120_000), at(NOON + 240_001), 120.001)],
    )


def test_non_trading_day_is_not_missing_and_does_not_end_gap(query):
    market_bars = make_daily_bars("M", [1.0, 1.0, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0])
    sparse_bars = (
        make_daily_bars("A", [None, 1.0, None, None, None, 1.0, None, 1.0]) * 2
    )
    result = query("history_missing_days", stockdata_hist=market_bars + sparse_bars)
    assert_rows_equal(
        result,
        [
            ("A", date_in_may(12), date_in_may(14), 2),
            ("A", date_in_may(16), date_in_may(16), 1),
        ],
    )


def test_retry_list_uses_latest_attempt_per_symbol(query):
    def make_attempt(log_id, symbol, minute, failure=None):
        timings = {
            "started_at": at(NOON + minute * MINUTE),
            "fetch_ms": 1,
            "save_ms": 1,
        }
        return {
            "log_id": log_id,
            "run_id": 1,
            "symbol": symbol,
            "failure": failure,
            **timings,
        }

    load_log = [
        make_attempt(1, "TIE", 0),
        make_attempt(2, "TIE", 0, "timeout"),
        make_attempt(3, "OK", 1),
        make_attempt(4, "OK", 0, "timeout"),
    ]
    companies = [*map(company, ["TIE", "OK", "NEW", "NEW"]), company("IDLE", False)]
    result = query("load_retry_list", load_log=load_log, companies=companies)
    assert_rows_equal(
        result,
        [("TIE", 2, at(NOON), "timeout", at(NOON)), ("NEW", 0, None, None, None)],
    )


def test_split_refresh_window_bounds_are_inclusive(query):
    cases = [
        ("A", "2022-05-10", "due"),
        ("A", "2022-06-16", "due"),
        ("A", "2022-05-09", "before_window"),
    ]
    cases += [
        ("A", "2022-06-17", "upcoming"),
        ("A", "2022-5-20", "invalid_date"),
        ("", "2022-05-20", "no_ticker"),
    ]
    cases += [("a", "2022-05-20", "unknown_ticker"), ("B", "2022-05-20", "inactive")]
    splits = [split(*case[:2]) for case in cases] * 2 + [split("A", old=0)]
    result = query(
        "split_record_audit",
        stock_splits=splits,
        companies=[company("A"), company("B", None)],
    )
    expected = [(ticker, day, 2, outcome, 2.0) for ticker, day, outcome in cases]
    assert_rows_equal(
        result.drop("split_from", "split_to"),
        [*expected, ("A", "2022-05-20", 1, "due", None)],
    )


def test_breakout_trades_at_next_open_and_ignores_ties(query):
    def make_bars(symbol, closes):
        return [
            bar(symbol, day * DAY, float(close), tick_open=100.0 + day)
            for day, close in enumerate(closes, start=1)
        ]

    history = make_bars("A", [5] * 20 + [5, 6, 7, 5, 4, 4, 8, 9]) + make_bars(
        "EARLY", [5] * 19 + [6, 6, 6]
    )
    history += make_bars("LAST", [5] * 20 + [6]) + make_bars(
        "BRIEF", [5] * 20 + [6, 0, 61]
    )
    assert_rows_equal(
        query("breakout_backtest", stockdata_hist=history),
        [
            ("A", 1, 23 * DAY, 123.0, 26 * DAY, 126.0, False, 126 / 123, 126 / 123),
            (
                "A",
                2,
                28 * DAY,
                128.0,
                28 * DAY,
                9.0,
                True,
                9 / 128,
                126 / 123 * 9 / 128,
            ),
            ("BRIEF", 1, 23 * DAY, 123.0, 23 * DAY, 61.0, True, 61 / 123, 61 / 123),
        ],
    )


def test_csv_export_distinguishes_null_from_empty_and_uses_minimal_quoting(query):
    companies = [
        company(
            "", None, name=' a"b ', market_cap=0.1 + 0.2, description="x,\r\ny\\\n"
        ),
        company(None, None),
    ]
    result = query(
        "tables_csv_export",
        companies=companies,
        crypto_min=[bar("\ufeffé\x00", 1500, None, 1)] * 2,
    )
    company_csv = '""," a""b ",,,,0.30000000000000004,,,"x,\r\ny\\\n",,'
    crypto_csv = (
        "\ufeffé\x00,100.0,,,,,,,,1500,1970-01-01 00:00:01,1970-01-01 00:00:01.501"
    )
    assert_rows_equal(
        result,
        [
            ("companies", "", None, 0.1 + 0.2, "x,\r\ny\\\n", 7, company_csv),
            ("companies", None, None, None, None, 11, "," * 10),
            *[("crypto_min", "\ufeffé\x00", 1500, None, None, 7, crypto_csv)] * 2,
        ],
    )
