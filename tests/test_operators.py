"""Compare operators that chunk long sequences and large groups against plain Python reference implementations."""

import random
from datetime import date, timedelta
from itertools import combinations
from statistics import correlation as pearson

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketbars.functions.epoch import to_milliseconds
from marketbars.operators import correlation
from marketbars.operators.asof import asof_join_same_day
from marketbars.operators.components import connected_components
from marketbars.operators.lookup import join_lookup
from marketbars.operators.running import (
    CHUNK,
    assign_range_chunks,
    with_previous,
    with_running_sums,
)
from marketbars.operators.vendor_bars import REVISION, with_revision
from marketbars.operators.volume_groups import with_volume_groups
from marketbars.plans import crypto, intraday
from tests.rows import DAY, MINUTE, NOON, bar
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_df_with_columns(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows, strict=True), strict=True)))
    )


def generate_skewed_times(rng):
    """Return skewed timestamps: thousands within one week, plus a few spread over many weeks."""
    return sorted(
        {NOON + i * 1000 for i in range(2500)}
        | {NOON + rng.randrange(200 * DAY) for _ in range(90)}
    )


def find_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_running_values_carry_across_chunks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), step, rng.choice([None, -3, 5])) for step in range(300)
    ]
    chunked_df = assign_range_chunks(
        make_df_with_columns(spark, "key step amount", rows), "key", "step"
    )
    assert chunked_df.filter("key = 'a'").select(CHUNK).distinct().count() > 3
    running_sums_df = with_running_sums(
        with_previous(chunked_df, ["key"], ["step"], ["amount"]),
        ["key"],
        ["step"],
        {"sum": F.col("amount")},
    )
    expected = []
    for key in "ab":
        key_rows = [row for row in rows if row[0] == key]
        amounts = [row[2] or 0 for row in key_rows]
        expected += [
            (
                row[1],
                key_rows[i - 1][2] if i else None,
                sum(amounts[: i + 1]),
                sum(amounts),
            )
            for i, row in enumerate(key_rows)
        ]
    assert_rows_equal(
        running_sums_df.select("step", "previous.amount", "sum", "sum_total"), expected
    )


def test_asof_join_matches_latest_same_day_quote(spark):
    rng = random.Random(2)

    def generate_timestamp():
        return NOON + DAY // 2 + rng.randrange(-60, 60) * 10_000

    quotes = sorted({(rng.choice("ab"), generate_timestamp()) for _ in range(40)})
    events = [
        (rng.choice("abc"), generate_timestamp() + rng.choice([-1, 0, 1]))
        for _ in range(400)
    ]
    joined_df = asof_join_same_day(
        make_df_with_columns(spark, "key ms", events),
        make_df_with_columns(spark, "key seen", quotes),
        "key",
        "ms",
        "seen",
    )
    expected = [
        (
            key,
            ms,
            max(
                (
                    quote_ms
                    for quote_key, quote_ms in quotes
                    if quote_key == key and ms // DAY * DAY <= quote_ms <= ms
                ),
                default=None,
            ),
        )
        for key, ms in events
    ]
    assert_rows_equal(joined_df, expected)


def test_invalid_timestamps_for_one_symbol_are_spread_across_partitions_without_revisions(
    spark,
):
    epoch_second_bars = [
        {"symbol": "A", "t": NOON // 1000 + i, "c": float(i)} for i in range(200)
    ]
    versions = [
        {"symbol": "A", "t": NOON, "c": 1.0},
        {"symbol": "A", "t": NOON * 10**6, "c": 2.0},
    ]
    revisions_df = with_revision(
        make_df(spark, "raw_bars", [*epoch_second_bars, *versions]),
        to_milliseconds("t"),
    )
    assert_rows_equal(
        revisions_df.select("t", REVISION),
        [*((row["t"], 0) for row in epoch_second_bars), (NOON, 0), (NOON * 10**6, 1)],
    )
    assert (
        len(
            {
                row[0]
                for row in revisions_df.select(
                    F.spark_partition_id(), REVISION
                ).collect()
            }
        )
        > 3
    )


def test_ema_and_atr_match_sequential_reference(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for symbol, timestamps in (("BUSY", generate_skewed_times(rng)), ("ONE", [NOON])):
        close = fast_ema = slow_ema = atr = None
        for timestamp in timestamps:
            high, low = rng.uniform(9, 12), rng.uniform(8, 10)
            prev_close, close = close, rng.choice([1e4] + [10.0] * 99) * rng.uniform(
                0.9, 1.1
            )
            prices = [price for price in (high, low, prev_close) if price]
            true_range = max(prices) - min(prices)
            fast_ema, slow_ema = (
                (2 * close + (n - 1) * prev_ema) / (n + 1) if prev_close else close
                for n, prev_ema in ((12, fast_ema), (26, slow_ema))
            )
            atr = (13 * atr + true_range) / 14 if prev_close else true_range
            rows.append(bar(symbol, timestamp, close, tick_high=high, tick_low=low))
            expected.append((symbol, timestamp, fast_ema, slow_ema, atr))
    assert_rows_equal(
        intraday.compute_ema_and_atr(make_df(spark, "stockdata_hist", rows)),
        expected,
        tolerance=1e-12,
    )


@pytest.mark.parametrize("target", [1, 100, 30_000])
def test_volume_groups_match_sequential_reference(spark, target):
    rng = random.Random(target)
    expected = []
    for symbol in "AB":
        group_id, group_volume = 1, 0
        for timestamp in generate_skewed_times(rng):
            volume = rng.choice([1, 10, 25, 50, 100, 250])
            expected.append((symbol, group_id, timestamp, volume))
            group_id, group_volume = (
                (group_id + 1, 0)
                if group_volume + volume >= target
                else (group_id, group_volume + volume)
            )
    bars_df = make_df_with_columns(
        spark, "symbol expected time_end tick_volume", expected
    ).drop("expected")
    assert_rows_equal(with_volume_groups(bars_df, [], target), expected)


def test_drawdown_tie_breaking_matches_sequential_reference(spark):
    rng = random.Random(4)
    rows, expected = [], []
    for symbol in map(str, range(80)):
        points = [
            (NOON + i * DAY // 3, rng.choice([1.0, 2.0, 4.0, 8.0]))
            for i in range(rng.randrange(1, 12))
        ]
        peaks = [
            max(points[: i + 1], key=lambda point: point[1]) for i in range(len(points))
        ]
        ratio, trough, peak = min(
            (point[1] / peak[1], point, peak)
            for point, peak in zip(points, peaks, strict=True)
        )
        rows += [bar(symbol, *point) for point in points]
        expected.append((symbol, *peak, *trough, 1 - ratio))
    assert_rows_equal(
        intraday.compute_max_drawdowns(make_df(spark, "stockdata_hist", rows)), expected
    )


@pytest.fixture(scope="module")
def series():
    """Generate returns by symbol and day, with gaps, duplicate series, and series (nearly) constant on shared days."""
    rng = random.Random(5)
    trends = [[rng.gauss(0, 0.01) for _ in range(30)] for _ in range(4)]
    returns = {
        f"S{i}": {
            day: trends[i % 4][day] + rng.gauss(0, 0.007)
            for day in range(30)
            if rng.random() < 0.85
        }
        for i in range(40)
    }
    returns |= {
        "TWIN1": returns["S0"],
        "TWIN2": returns["S0"],
        "FLAT": dict.fromkeys(range(30), 0.1) | {31: 0.5},
    }
    return returns | {
        "OUTLIER": {day: value * 1e-4 for day, value in returns["S1"].items()}
        | {32: 900.0}
    }


def find_correlated_pairs(series):
    for a, b in combinations(series, 2):
        x, y = (
            [series[symbol][day] for day in series[a] if day in series[b]]
            for symbol in (a, b)
        )
        if len(x) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
            yield a, b, len(x), pearson(x, y)
            yield b, a, len(x), pearson(x, y)


def make_returns_and_groups(spark, series):
    rows = [
        (symbol, date(2022, 1, 1) + timedelta(day), value)
        for symbol in series
        for day, value in series[symbol].items()
    ]
    groups_df = make_df_with_columns(
        spark, "symbol group", [(symbol, "all") for symbol in series]
    )
    return (
        make_df_with_columns(spark, "symbol trade_date daily_return", rows),
        groups_df,
    )


@pytest.mark.parametrize("block_symbols", [2, 15, 1000])
def test_closest_peers_do_not_depend_on_block_size(spark, series, block_symbols):
    pairs = sorted(
        find_correlated_pairs(series), key=lambda pair: (-round(pair[3], 9), pair[1])
    )
    expected = [
        (symbol, rank, *pair[1:])
        for symbol in series
        for rank, pair in enumerate(
            [pair for pair in pairs if pair[0] == symbol][:3], start=1
        )
    ]
    assert_rows_equal(
        correlation.closest_peers(
            *make_returns_and_groups(spark, series), 3, 20, block_symbols
        ),
        expected,
    )


@pytest.mark.parametrize("block_symbols", [6, 1000])
def test_correlation_edges_yield_same_components_as_all_pairs(
    spark, series, block_symbols
):
    edges = correlation.build_correlation_edges(
        *make_returns_and_groups(spark, series), 0.75, 20, block_symbols
    ).collect()
    assert sorted(find_connected_components(edges)) == sorted(
        find_connected_components(
            pair[:2] for pair in find_correlated_pairs(series) if pair[3] >= 0.75
        )
    )


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((250, leaf) for leaf in range(200, 300)),
        (400, 401),
        (401, 400),
    ]
    assert_rows_equal(
        connected_components(make_df_with_columns(spark, "node neighbour", edges)),
        find_connected_components(edges),
    )


def test_usd_values_resolve_multi_hop_conversions(spark):
    currencies = ["USD", *(f"C{i}" for i in range(1, 9))]
    pairs = [
        bar(f"{currencies[hops]}-{currencies[hops - 1]}", NOON + MINUTE, 2.0)
        for hops in range(1, len(currencies))
    ]
    usd_values_df = crypto.compute_usd_values(make_df(spark, "crypto_min", pairs))
    assert_rows_equal(
        usd_values_df.select("currency", "hops", "usd_price"),
        [(currency, hops, 2.0**hops) for hops, currency in enumerate(currencies)],
    )


def test_join_lookup_returns_same_rows_above_broadcast_threshold(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS value")
    expected = [(i % 3, i, -(i % 3)) for i in range(100) if i % 3 < 2]
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], max_broadcast_bytes=1), expected
    )
