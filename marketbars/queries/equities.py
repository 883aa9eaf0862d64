"""Analytics on stock bars."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.ohlc import BAR_VALUES
from marketbars.plans import backtest, bars, daily, intraday
from marketbars.sources.readers import load


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stockdata_hist")


def rollup_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll live second bars up into minute bars."""
    minute_bars_df = bars.minute_bars(load(spark, data_dir, "stockdata"))
    return minute_bars_df.select(
        "symbol", "time_beg", "time_end", *BAR_VALUES, "total_volume", "vwap", "bars"
    )


def history_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the minute history up into daily bars."""
    return bars.build_daily_bars(_load_history(spark, data_dir))


def equal_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the minute history into volume bars with a 10,000-share threshold."""
    return bars.build_volume_bars(_load_history(spark, data_dir))


def intraday_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative intraday volume and VWAP for each history bar."""
    return intraday.compute_running_vwap(_load_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown."""
    return intraday.compute_max_drawdowns(_load_history(spark, data_dir))


def minute_ema_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs and the 14-bar average true range (ATR) for each history bar."""
    return intraday.compute_ema_and_atr(_load_history(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying at a 20-bar high and selling at a 10-bar low, and return positions with compounded equity."""
    return backtest.compute_breakout_positions(_load_history(spark, data_dir))


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns with the 20-day rolling mean close and volatility."""
    return daily.compute_rolling_statistics(_load_history(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and losers among the active symbols."""
    return daily.find_top_movers(
        _load_history(spark, data_dir), load(spark, data_dir, "companies")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return."""
    return daily.compute_betas(_load_history(spark, data_dir))


def industry_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traded value per industry and day."""
    return daily.compute_industry_turnover(
        _load_history(spark, data_dir), load(spark, data_dir, "companies")
    )


def industry_peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's three most correlated peers in its industry."""
    return daily.find_industry_peers(
        _load_history(spark, data_dir), load(spark, data_dir, "companies")
    )


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of strongly correlated industry peers."""
    return daily.find_correlated_groups(
        _load_history(spark, data_dir), load(spark, data_dir, "companies")
    )
