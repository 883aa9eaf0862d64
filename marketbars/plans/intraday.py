"""Minute-level indicators. Windows over bars span at most one week of a symbol's deduplicated data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketbars.functions.epoch import utc_date
from marketbars.operators.smoothing import EmaSpec, exponential_averages
from marketbars.operators.versions import current_history
from marketbars.plans.daily import get_priced_bars


def _cumulative_day_window() -> WindowSpec:
    return (
        Window.partitionBy("symbol", "trade_date")
        .orderBy("time_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def compute_running_vwap(history: DataFrame) -> DataFrame:
    """Compute each bar's cumulative daily volume and VWAP, which the loader leaves null."""
    volume = F.greatest("tick_volume", F.lit(0))
    total_volume = F.sum(volume).over(_cumulative_day_window())
    turnover = F.sum(volume * F.coalesce("tick_vwap", "tick_close")).over(
        _cumulative_day_window()
    )
    bars = current_history(history).withColumn("trade_date", utc_date("time_end"))
    return bars.select(
        "symbol",
        "time_end",
        total_volume.alias("total_volume"),
        F.try_divide(turnover, total_volume).alias("vwap"),
    )


def _fall(trough: str, peak: str) -> str:
    """Build SQL for a struct that sorts by largest drawdown, earliest trough, then highest and earliest peak."""
    return f"""struct({trough}.price / {peak}.price AS ratio, {trough}.ms AS trough_ms, {trough}.price AS trough_price,
                      -{peak}.price AS minus_peak_price, -{peak}.minus_ms AS peak_ms)"""


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown.

    The maximum drawdown is either intraday, or runs from the peak of all prior days to a day's lowest close, so
    it can be computed from daily aggregates.
    """
    daily_stats = (
        get_priced_bars(history)
        .withColumn("point", F.expr("struct(tick_close AS price, time_end AS ms)"))
        .withColumn(
            "peak",
            F.expr("max(struct(tick_close AS price, -time_end AS minus_ms))").over(
                _cumulative_day_window()
            ),
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.max("peak").alias("high"),
            F.min("point").alias("low"),
            F.expr(f"min({_fall('point', 'peak')}) AS within"),
        )
    )
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_drawdowns = (
        daily_stats.withColumn("peak", F.max("high").over(prior_days_window))
        .groupBy("symbol")
        .agg(
            F.expr(
                f"min(if(peak IS NULL, within, least(within, {_fall('low', 'peak')}))) AS fall"
            )
        )
    )
    return max_drawdowns.selectExpr(
        "symbol",
        "fall.peak_ms",
        "-fall.minus_peak_price AS peak_price",
        "fall.trough_ms",
        "fall.trough_price",
        "1 - fall.ratio AS drawdown",
    )


def _close_price(bar: Column, _previous: Column) -> Column:
    return bar["tick_close"]


def _true_range(bar: Column, previous: Column) -> Column:
    prices = bar["tick_high"], bar["tick_low"], previous["tick_close"]
    return F.greatest(*prices) - F.least(*prices)


def compute_ema_and_atr(
    history: DataFrame, ema_periods: Sequence[int] = (12, 26), atr_period: int = 14
) -> DataFrame:
    """Compute EMAs of the close and Wilder's average true range (ATR) over each symbol's full history."""
    specs = [
        EmaSpec(f"ema_{period}", 2 / (period + 1), _close_price)
        for period in ema_periods
    ]
    specs.append(EmaSpec(f"atr_{atr_period}", 1 / atr_period, _true_range))
    return exponential_averages(
        get_priced_bars(history), ["tick_close", "tick_high", "tick_low"], specs
    )
