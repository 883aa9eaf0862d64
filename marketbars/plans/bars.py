"""Resampling of bars to longer intervals, and aggregation of trades into bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import CRYPTO, STOCK
from marketbars.functions.epoch import (
    MINUTE_MS,
    last_covered_ms,
    period_start,
    utc_date,
)
from marketbars.operators import ohlc
from marketbars.operators.versions import (
    current_history,
    current_live_bars,
    distinct_trades,
)
from marketbars.operators.volume_groups import with_volume_groups


def build_daily_bars(history: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC ``trade_date`` from the current minute history, without filtering anomalies."""
    by_day = current_history(history).groupBy(
        "symbol", utc_date("time_end").alias("trade_date")
    )
    return by_day.agg(*ohlc.bar_aggregates())


def minute_bars(second_bars: DataFrame) -> DataFrame:
    """Aggregate live second bars into minute bars, with the daily statistics as of the end of each minute."""
    daily_columns = ["total_volume", "vwap", "opening_price"]
    current_bars = ohlc.complete_bars(
        current_live_bars(second_bars, STOCK, *ohlc.BAR_VALUES, *daily_columns)
    )
    resampled = current_bars.groupBy(
        "symbol", period_start(last_covered_ms(), MINUTE_MS).alias("time_beg")
    ).agg(
        *ohlc.bar_aggregates(),
        F.expr("max_by(total_volume, time_end) AS total_volume"),
        F.expr("max_by(vwap, time_end) AS vwap"),
        F.expr(
            "max_by(opening_price, time_end) FILTER (WHERE opening_price IS NOT NULL) AS opening_price"
        ),
    )
    return ohlc.with_minute_end(resampled)


def build_period_bars(
    crypto_bars: DataFrame, periods: Sequence[int] = (5, 60, 1_440)
) -> DataFrame:
    """Resample crypto minute bars to each interval in ``periods`` (minutes) in a single pass."""
    current_bars = ohlc.complete_bars(
        current_live_bars(crypto_bars, CRYPTO, *ohlc.BAR_VALUES)
    )
    start_ms = period_start(
        last_covered_ms(), F.col("period_minutes").cast("long") * MINUTE_MS
    )
    return (
        current_bars.withColumn("period_minutes", F.explode(F.lit(list(periods))))
        .groupBy("pair", "period_minutes", start_ms.alias("time_beg"))
        .agg(*ohlc.bar_aggregates())
    )


def trade_bars(trades: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated trades into minute bars per option contract."""
    by_minute = distinct_trades(ohlc.filter_valid_trades(trades)).groupBy(
        "symbol", period_start("trade_time", MINUTE_MS).alias("time_beg")
    )
    return ohlc.with_minute_end(by_minute.agg(*ohlc.trade_aggregates()))


def build_volume_bars(history: DataFrame, shares: int = 10_000) -> DataFrame:
    """Build bars that close once their volume reaches ``shares``. Only a symbol's last bar may not be ``complete``."""
    traded_bars = current_history(history).filter("tick_volume > 0")
    bars = (
        with_volume_groups(traded_bars, ohlc.PRICES, shares)
        .groupBy("symbol", F.col("group_no").alias("bar_no"))
        .agg(
            F.min("time_end").alias("first_ms"),
            F.max("time_end").alias("last_ms"),
            *ohlc.price_and_volume_aggregates(),
        )
    )
    return bars.withColumn("complete", F.col("tick_volume") >= shares)
