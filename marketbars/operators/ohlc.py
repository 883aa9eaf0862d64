"""OHLC bar aggregations shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import MINUTE_MS

PRICES = ["tick_open", "tick_close", "tick_high", "tick_low"]
BAR_VALUES = [*PRICES, "tick_volume", "tick_vwap"]


def complete_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that have all four OHLC prices and a volume."""
    return bars.dropna(subset=[*PRICES, "tick_volume"])


def price_and_volume_aggregates() -> list[Column]:
    """Return the OHLCV aggregates for resampling bars to a longer interval. Bars must have distinct ``time_end``."""
    return [
        F.expr("min_by(tick_open, time_end) AS tick_open"),
        F.expr("max_by(tick_close, time_end) AS tick_close"),
        F.expr("max(tick_high) AS tick_high"),
        F.expr("min(tick_low) AS tick_low"),
        F.expr("sum(tick_volume) AS tick_volume"),
    ]


def bar_aggregates() -> list[Column]:
    """Return the OHLCV, VWAP and bar count aggregates. VWAP uses only bars with positive volume and a non-null VWAP."""
    weight = "CASE WHEN tick_volume > 0 AND tick_vwap IS NOT NULL THEN double(tick_volume) END"
    return [
        *price_and_volume_aggregates(),
        F.expr(f"sum(tick_vwap * {weight}) / sum({weight}) AS tick_vwap"),
        F.expr("count(*) AS bars"),
    ]


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a positive price and size."""
    return trades.filter("price > 0 AND trade_size > 0")


def trade_order() -> Column:
    """Return a struct sort key with the fields ``trade_time``, feed ``sequence`` (nulls first) and ``price``."""
    return F.struct("trade_time", "sequence", "price")


def trade_aggregates() -> list[Column]:
    """Return the aggregates that build a bar from valid trades."""
    return [
        F.min(trade_order())["price"].alias("tick_open"),
        F.max(trade_order())["price"].alias("tick_close"),
        F.expr("max(price) AS tick_high"),
        F.expr("min(price) AS tick_low"),
        F.expr("count(*) AS trades"),
        F.expr("sum(trade_size) AS tick_volume"),
        F.expr("sum(price * trade_size) / sum(trade_size) AS tick_vwap"),
        F.expr("sum(trade_size) / count(*) AS avg_trade_size"),
    ]


def with_minute_end(bars: DataFrame) -> DataFrame:
    """Add a ``time_end`` column to minute bars, positioned after ``symbol`` and ``time_beg``."""
    value_cols = [name for name in bars.columns if name not in ("symbol", "time_beg")]
    return bars.select(
        "symbol",
        "time_beg",
        (F.col("time_beg") + MINUTE_MS).alias("time_end"),
        *value_cols,
    )
