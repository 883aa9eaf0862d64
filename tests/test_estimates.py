"""Tests for sketch error bounds and out-of-sample model performance."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketbars.functions.epoch import start_ms, utc_date
from marketbars.models import bad_prints, factors, forecasts, liquidity, surface
from marketbars.plans import options, sketches
from marketbars.queries import estimates
from marketbars.queries.common_sql import CURRENT_HISTORY, DAILY_CLOSES
from marketbars.sources.readers import load
from tests.rows import DAY, MINUTE, NOON, bar
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_test_data_dir,
    make_df,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def data_dir():
    return get_test_data_dir("sf0.1")


def assert_quantiles(quantiles, probabilities, values):
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        assert quantile in values
        assert sum(value < quantile for value in values) <= (probability + 0.005) * len(
            values
        )
        assert sum(value <= quantile for value in values) >= (
            probability - 0.005
        ) * len(values)


def test_approx_distinct_contracts_are_within_five_percent(spark, data_dir):
    sql = """SELECT underlying_symbol, epoch_ms(trade_time)::DATE AS trade_date, count(*), count(DISTINCT symbol)
             FROM optionstrades GROUP BY CUBE (underlying_symbol, trade_date)"""
    approx_rows = to_sorted_tuples(estimates.approx_distinct_contracts(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, to_sorted_tuples(run_sql(data_dir, sql)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05)


def test_approx_rolling_symbols_are_within_five_percent(spark, data_dir):
    symbols_by_day = dict(
        to_sorted_tuples(
            run_sql(
                data_dir,
                "SELECT epoch_ms(time_end)::DATE, list(symbol) FROM stockdata_hist GROUP BY 1",
            )
        )
    )
    approx_rows = to_sorted_tuples(estimates.approx_rolling_symbols(spark, data_dir))
    assert len(approx_rows) == len(symbols_by_day)
    for day, row_count, daily_count, weekly_count in approx_rows:
        week_symbols = {
            symbol
            for lag in range(7)
            for symbol in symbols_by_day.get(day - timedelta(lag), [])
        }
        assert row_count == len(symbols_by_day[day])
        assert (daily_count, weekly_count) == pytest.approx(
            (len(set(symbols_by_day[day])), len(week_symbols)), rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    symbols = [f"rare{i}" for i in range(120_000)] + [
        f"S{frequency}" for frequency in range(100, 600, 10) for _ in range(frequency)
    ]
    rng.shuffle(symbols)
    trades_df = spark.createDataFrame(pa.table({"symbol": symbols})).withColumn(
        "trade_time", F.lit(NOON)
    )
    approx_counts = {
        row.symbol: row.est_trades
        for row in sketches.find_frequent_contracts(trades_df).collect()
    }
    exact_counts = Counter(symbols)
    threshold = len(symbols) / 1000
    assert {
        symbol for symbol, count in exact_counts.items() if count > 2 * threshold
    } <= approx_counts.keys()
    assert all(
        exact_counts[symbol] >= threshold >= abs(count - exact_counts[symbol])
        for symbol, count in approx_counts.items()
    )


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    latency_expr = "epoch_ms(save_date) - epoch_ms(tdate)"
    sql = " UNION ALL ".join(
        f"SELECT '{name}', date_trunc('hour', tdate), list({latency_expr}) FROM {name} GROUP BY 2"
        for name in ("stockdata", "crypto_min", "optionstrades")
    )
    approx_rows = to_sorted_tuples(estimates.approx_ingest_latency(spark, data_dir))
    for approx_row, (table, hour, latencies) in zip(
        approx_rows, to_sorted_tuples(run_sql(data_dir, sql)), strict=True
    ):
        assert approx_row[:4] == (table, hour, len(latencies), max(latencies))
        assert_quantiles(approx_row[4:], (0.5, 0.95, 0.99), latencies)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT symbol, list(change) FROM (
                  SELECT symbol, tick_close / lag(tick_close) OVER today - 1 AS change
                  FROM {CURRENT_HISTORY} WHERE tick_close > 0
                  WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY time_end))
              WHERE change IS NOT NULL GROUP BY symbol"""
    approx_rows = to_sorted_tuples(estimates.approx_return_quantiles(spark, data_dir))
    for approx_row, (symbol, returns) in zip(
        approx_rows, to_sorted_tuples(run_sql(data_dir, sql)), strict=True
    ):
        assert approx_row[:2] == (symbol, len(returns))
        assert_quantiles(approx_row[2:], (0.01, 0.5, 0.99), returns)


def test_volume_forecast_beats_previous_day_baseline(spark, data_dir):
    result = estimates.volume_forecast(spark, data_dir).toArrow()
    sql = f"""SELECT symbol, trade_date, ln(1 + sum(greatest(tick_volume, 0))) AS log_volume,
                     lag(log_volume) OVER days AS previous_log_volume
              FROM {CURRENT_HISTORY} GROUP BY symbol, trade_date
              WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
              QUALIFY row_number() OVER days > 5 AND trade_date >= '2022-04-25'"""
    assert_matches_sql(result.drop_columns("predicted"), data_dir, sql)
    pdf = result.to_pandas()
    assert math.dist(pdf.predicted, pdf.log_volume) <= 0.85 * math.dist(
        pdf.previous_log_volume, pdf.log_volume
    )


def test_large_moves_get_higher_probabilities(spark, data_dir):
    result = estimates.large_move_classifier(spark, data_dir).toArrow()
    sql = f"""SELECT symbol, trade_date, abs(daily_return) > 0.03 AS large_move
              FROM {DAILY_CLOSES} WHERE daily_return IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date) > 5 AND trade_date >= '2022-04-25'"""
    assert_matches_sql(result.drop_columns("probability"), data_dir, sql)
    pdf = result.to_pandas()
    pos_scores = pdf.probability[pdf.large_move].to_numpy()
    neg_scores = pdf.probability[~pdf.large_move].to_numpy()
    assert pdf.probability.between(0, 1).all()
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.6


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volume, forecasts.forecast_large_moves]
)
def test_forecast_has_no_lookahead_bias(spark, forecast):
    history_df = load(spark, get_test_data_dir("sf0.01"), "stockdata_hist")
    day = estimates.FORECAST_FROM
    multiplier = F.when(F.col("time_end") >= start_ms(day), 7).otherwise(1)
    scaled_df = history_df.withColumns(
        {name: F.col(name) * multiplier for name in ("tick_close", "tick_volume")}
    )
    baseline, scaled = (
        forecast(df, day).where(F.col("trade_date") == day).toArrow()
        for df in (history_df, scaled_df)
    )
    column_indices = [0, baseline.num_columns - 1]
    assert baseline.num_rows > 0
    assert_rows_equal(
        baseline.select(column_indices),
        to_sorted_tuples(scaled.select(column_indices)),
        tolerance=1e-6,
    )


def test_forecast_fits_on_thirty_training_rows(spark):
    alternating_bars = [
        bar("A", NOON + day * DAY, tick_volume=(10, 10_000)[day % 2])
        for day in range(37)
    ]
    rows = forecasts.forecast_volume(
        make_df(spark, "stockdata_hist", alternating_bars), at(NOON + 35 * DAY).date()
    ).collect()
    assert [row.predicted for row in rows] == pytest.approx(
        [row.log_volume for row in rows], abs=0.1
    )
    assert len(rows) == 2


def test_liquidity_tiers_have_low_within_cluster_variance(spark, data_dir):
    result = estimates.liquidity_clusters(spark, data_dir).toArrow()
    sql = f"""SELECT symbol, count(*) AS bars, avg(tick_volume) AS mean_volume, avg(tick_close) AS mean_close
              FROM {CURRENT_HISTORY} WHERE tick_volume > 0 AND tick_close > 0 GROUP BY symbol"""
    assert_matches_sql(result.drop_columns("cluster_no"), data_dir, sql)
    log_features = np.log(result.select([1, 2, 3]).to_pandas().to_numpy())
    tiers = result["cluster_no"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[tiers == tier].mean(axis=0) for tier in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == tiers
    ).mean() >= 0.97
    assert ((points - centroids[tiers]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_uses_as_many_tiers_as_distinct_points_allow(spark, distinct):
    rows = [bar(f"S{i}", close=1.0 + min(i, distinct - 1)) for i in range(200)]
    tiers = liquidity.liquidity_tiers(make_df(spark, "stockdata_hist", rows)).collect()
    assert {row.cluster_no for row in tiers} == set(range(distinct))


@pytest.mark.parametrize("max_direct_dates", [1, 1000])
def test_factor_explained_variance_matches_full_svd(
    spark, odd_folder, max_direct_dates
):
    returns_by_symbol = defaultdict(dict)
    for symbol, day, _, value in to_sorted_tuples(
        run_sql(odd_folder, f"FROM {DAILY_CLOSES} WHERE daily_return IS NOT NULL")
    ):
        returns_by_symbol[symbol][day] = value
    returns_by_symbol = {
        symbol: returns
        for symbol, returns in returns_by_symbol.items()
        if len(returns) >= 20
    }
    days = sorted({day for returns in returns_by_symbol.values() for day in returns})
    matrix = np.array(
        [
            [returns.get(day, 0) for day in days]
            for returns in returns_by_symbol.values()
        ]
    )
    u, singular_values, _ = np.linalg.svd(matrix)
    totals = (matrix**2).sum(axis=1).tolist()
    explained = ((u[:, :3] * singular_values[:3]) ** 2).sum(axis=1).tolist()
    model = factors.fit_factors(
        load(spark, odd_folder, "stockdata_hist"), max_direct_dates=max_direct_dates
    )
    expected = [
        (
            symbol,
            len(returns_by_symbol[symbol]),
            total_ss,
            explained_ss / total_ss if total_ss else None,
        )
        for symbol, total_ss, explained_ss in zip(
            returns_by_symbol, totals, explained, strict=True
        )
    ]
    assert_rows_equal(model.loadings.drop("loadings"), expected, tolerance=1e-7)
    assert model.factors.count() == len(days)


def test_surface_fit_recovers_known_coefficients_and_is_flat_for_single_trade(spark):
    grid_df = spark.range(400).selectExpr(
        "if(id = 0, 'LONE', 'AAA') AS underlying_symbol",
        f"{NOON} AS trade_time",
        "100D AS spot",
        "double(60 + id % 20 * 5) AS strike",
        "(1 + id DIV 20) / 10 AS years_left",
        "ln(strike / spot) AS x",
        "0.3 - 0.2 * x + 0.5 * x * x + 0.05 * sqrt(years_left) + 0.1 * x * sqrt(years_left) AS implied_vol",
    )
    surfaces = {
        row.underlying_symbol: row for row in surface.fit_surfaces(grid_df).collect()
    }
    assert [
        surfaces["AAA"][name] for name in [*surface.TERMS, "rmse"]
    ] == pytest.approx([0.3, -0.2, 0.5, 0.05, 0.1, 0], abs=1e-3)
    assert [surfaces["LONE"][name] for name in surface.TERMS] == pytest.approx(
        [grid_df.first().implied_vol, 0, 0, 0, 0], abs=1e-6
    )


def test_surface_fit_is_robust_to_outliers(spark):
    trades_df = spark.range(500).selectExpr(
        "'AAA' AS underlying_symbol",
        f"{NOON} AS trade_time",
        "100D AS spot",
        "double(80 + id % 9 * 5) AS strike",
        "(1 + id % 7) / 10 AS years_left",
        "if(id % 100 = 0, 2D, 0.3D) AS implied_vol",
    )
    atm_vol = (
        surface.fit_surfaces(trades_df)
        .select(surface.surface_value(F.lit(1.0), F.lit(0.4)))
        .first()[0]
    )
    assert atm_vol == pytest.approx(0.3, abs=1e-3)


def test_surfaces_beat_flat_volatility_baseline_on_held_out_trades(spark):
    trades_df, bars_df = (
        load(spark, get_test_data_dir("sf0.01"), name)
        for name in ("optionstrades", "stockdata")
    )
    implied_vol_df = options.with_implied_volatility(trades_df, bars_df).withColumn(
        "trade_date", utc_date("trade_time")
    )
    train_df, test_df = (
        implied_vol_df.where(f"implied_vol > 0 AND trade_time % 2 = {parity}")
        for parity in (0, 1)
    )
    join_keys = ["underlying_symbol", "trade_date"]
    baseline_df = train_df.groupBy(*join_keys).agg(
        F.median("implied_vol").alias("flat")
    )
    predictions = surface.surface_value(
        F.expr("strike / spot"), F.col("years_left")
    ), F.col("flat")
    eval_df = test_df.join(surface.fit_surfaces(train_df), join_keys).join(
        baseline_df, join_keys
    )
    surface_mae, baseline_mae = eval_df.agg(
        *(F.avg(F.abs(pred - F.col("implied_vol"))) for pred in predictions)
    ).first()
    assert surface_mae < baseline_mae


def test_flags_spikes_but_not_level_shifts_or_normal_volatility(spark):
    rng = random.Random(2)
    rows = []
    for symbol, volatility in (("CALM", 0.001), ("WILD", 0.05)):
        price = 50.0
        for minute in range(300):
            open_price = price
            price = (
                price
                * math.exp(rng.uniform(-volatility, volatility))
                * (1.2 if minute == 100 else 1)
            )
            close_price = price * (1.08 if minute in (200, 202, 299) else 1)
            high_low = {
                "tick_high": max(open_price, close_price),
                "tick_low": min(open_price, close_price),
            }
            rows.append(
                bar(
                    symbol,
                    NOON + minute * MINUTE,
                    close_price,
                    tick_open=open_price,
                    **high_low,
                )
            )
    rows += [bar("CALM", NOON + DAY, 0.0), bar("CALM", NOON + 2 * DAY, 30.0)]
    flagged_df = bad_prints.flag_bad_prints(
        {"history": make_df(spark, "stockdata_hist", rows)}
    )
    spikes = [
        ("CALM", NOON + minute * MINUTE, "price_spike") for minute in (200, 202, 299)
    ]
    assert_rows_equal(
        flagged_df.select("instrument", "time_end", "reason"),
        [*spikes, ("CALM", NOON + DAY, "bad_prices")],
    )
