"""Analytics on crypto minute bars."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.plans import bars, crypto
from marketbars.sources.readers import load


def crypto_multi_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll crypto minute bars up into five-minute, hourly and daily bars."""
    return bars.build_period_bars(load(spark, data_dir, "crypto_min"))


def crypto_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample close prices to five-minute intervals, forward-filling gaps."""
    return crypto.resample_closes(load(spark, data_dir, "crypto_min"))


def crypto_cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross pair's quoted rate with the rate implied by its two USD pairs."""
    return crypto.compare_cross_rates(load(spark, data_dir, "crypto_min"))


def crypto_usd_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD price, converting via intermediate currencies if it has no USD pair."""
    return crypto.compute_usd_values(load(spark, data_dir, "crypto_min"))
