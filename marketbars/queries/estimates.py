"""Queries using sketches and fitted models. Results are approximate, with error bounds or accuracy metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketbars.feeds import CRYPTO, FEEDS, STOCK
from marketbars.models import bad_prints, factors, forecasts, liquidity, surface
from marketbars.operators.ohlc import PRICES
from marketbars.operators.versions import current_history, current_live_bars
from marketbars.plans import options, sketches
from marketbars.queries._sandbox import create_temp_table
from marketbars.sources.readers import load

FORECAST_FROM = date(2022, 4, 25)


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contracts traded per underlying, per day and overall."""
    return sketches.estimate_distinct_contracts(load(spark, data_dir, "optionstrades"))


def approx_heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequently traded contracts (heavy hitters)."""
    return sketches.find_frequent_contracts(load(spark, data_dir, "optionstrades"))


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ingestion latency (event time to write time) per live table and hour."""
    return sketches.estimate_ingest_latency(
        {feed.table: load(spark, data_dir, feed.table) for feed in FEEDS}
    )


def approx_rolling_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols in the history for each day and its trailing week."""
    return sketches.estimate_rolling_distinct_symbols(
        load(spark, data_dir, "stockdata_hist")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles of each symbol's bar-to-bar returns."""
    return sketches.estimate_return_quantiles(load(spark, data_dir, "stockdata_hist"))


def volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_FROM
) -> DataFrame:
    """Train on data before ``as_of`` and forecast each symbol's daily volume from that date onward."""
    return forecasts.forecast_volume(load(spark, data_dir, "stockdata_hist"), as_of)


def large_move_classifier(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_FROM
) -> DataFrame:
    """Train on data before ``as_of`` and predict the probability of a daily move over 3% from that date onward."""
    return forecasts.forecast_large_moves(
        load(spark, data_dir, "stockdata_hist"), as_of
    )


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity tiers by activity, bar size and price."""
    return liquidity.liquidity_tiers(load(spark, data_dir, "stockdata_hist"))


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a three-factor model of daily returns, and return the share of variation explained per symbol."""
    model = factors.fit_factors(load(spark, data_dir, "stockdata_hist")).save(
        create_temp_table(spark), create_temp_table(spark)
    )
    return model.loadings.select(
        "symbol", "return_days", "total_square", "explained_share"
    )


def volatility_surface_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an implied volatility surface over strike and expiry for each underlying and day."""
    trades_df = load(spark, data_dir, "optionstrades")
    stock_bars_df = load(spark, data_dir, "stockdata")
    return surface.fit_surfaces(
        options.with_implied_volatility(trades_df, stock_bars_df)
    )


def bad_print_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored bars as likely feed errors when their price moves are outliers for the instrument."""
    live_bars_by_table = {
        feed.table: current_live_bars(
            load(spark, data_dir, feed.table), feed, "tick_volume", *PRICES
        )
        for feed in (STOCK, CRYPTO)
    }
    history_df = current_history(load(spark, data_dir, "stockdata_hist"))
    return bad_prints.flag_bad_prints(
        {"stockdata_hist": history_df, **live_bars_by_table}
    )
