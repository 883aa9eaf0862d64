"""Backtesting of a breakout strategy, without processing all of a symbol's bars in a single task.

Signals have a fixed lookback, so they are computed in blocks that overlap by that many bars. Whether a position is
open depends only on the latest signal, so the trades are exactly the signals that differ from the previous signal.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import WEEK_MS, period_start, integer_divide
from marketbars.operators.running import CHUNK, with_previous, with_running_sums
from marketbars.operators.versions import current_history
from marketbars.sources.scratch import checkpoint

_BLOCK_BARS = 4_096
_ORDER = ["time_end", "forced"]


def _generate_orders(history: DataFrame, entry_bars: int, exit_bars: int) -> DataFrame:
    """Generate orders with a side (``buys``) and ``price``: the open after a signal, or last close if ``forced``."""
    bars = current_history(history).filter("tick_open > 0 AND tick_close > 0")
    bars = bars.select(
        "symbol",
        "time_end",
        "tick_open",
        "tick_close",
        period_start("time_end", WEEK_MS).alias(CHUNK),
    )
    numbered = with_running_sums(bars, ["symbol"], ["time_end"], {"bar_no": F.lit(1)})

    lookback = max(entry_bars, exit_bars) + 1
    block_id = integer_divide("bar_no", _BLOCK_BARS)
    overlapping_blocks = F.explode(
        F.sequence(block_id, integer_divide(F.col("bar_no") + lookback, _BLOCK_BARS))
    )
    block_window = Window.partitionBy("symbol", CHUNK).orderBy("bar_no")
    signal_close = F.lag("tick_close").over(block_window)
    entry_signal = signal_close > F.max("tick_close").over(
        block_window.rowsBetween(-entry_bars - 1, -2)
    )
    exit_signal = signal_close < F.min("tick_close").over(
        block_window.rowsBetween(-exit_bars - 1, -2)
    )
    is_buy = F.when(
        F.col("bar_no") > lookback, F.when(entry_signal, True).when(exit_signal, False)
    )
    signals = (
        numbered.withColumn(CHUNK, overlapping_blocks)
        .withColumn("buys", is_buy)
        .filter(F.col(CHUNK) == block_id)
    )

    signal_order = "struct(buys, tick_open AS price, false AS forced)"
    forced_exit = "struct(if(bar_no = bar_no_total, false, NULL) AS buys, tick_close AS price, true AS forced)"
    orders = signals.selectExpr(
        "symbol", CHUNK, "time_end", f"inline(array({signal_order}, {forced_exit}))"
    )
    return orders.filter("buys IS NOT NULL")


def compute_breakout_positions(
    history: DataFrame, entry_bars: int = 20, exit_bars: int = 10
) -> DataFrame:
    """Compute the positions from buying above the last ``entry_bars`` closes and selling below the last ``exit_bars``.

    Orders are filled at the next bar's open, with no transaction costs. A position that is ``still_open`` at the end
    is valued at the last close. ``equity`` is the cumulative product of ``growth`` per symbol.
    """
    orders = with_previous(
        checkpoint(_generate_orders(history, entry_bars, exit_bars)),
        ["symbol"],
        _ORDER,
        ["buys"],
    )
    trades = checkpoint(
        orders.filter("buys <> coalesce(previous.buys, false)").drop("previous")
    )
    increments = {
        "position_no": F.expr("bigint(buys)"),
        "log_equity": F.expr("if(buys, -1, 1) * ln(price)"),
    }
    positions = with_running_sums(trades, ["symbol"], _ORDER, increments).groupBy(
        "symbol", "position_no"
    )
    return positions.agg(
        F.expr("max(time_end) FILTER (WHERE buys) AS entry_ms"),
        F.expr("max(price) FILTER (WHERE buys) AS entry_price"),
        F.expr("max(time_end) FILTER (WHERE NOT buys) AS exit_ms"),
        F.expr("max(price) FILTER (WHERE NOT buys) AS exit_price"),
        F.expr("any(forced) AS still_open"),
        F.expr(
            "max(price) FILTER (WHERE NOT buys) / max(price) FILTER (WHERE buys) AS growth"
        ),
        F.expr("exp(max(log_equity) FILTER (WHERE NOT buys)) AS equity"),
    )
