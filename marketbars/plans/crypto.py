"""Crypto pair analytics: resampled price series, cross rates and USD valuations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import CRYPTO
from marketbars.functions.epoch import (
    DAY_MS,
    MINUTE_MS,
    last_covered_ms,
    period_start,
    utc_date,
)
from marketbars.operators.running import CHUNK, with_previous
from marketbars.operators.versions import greatest_per_key, live_closes
from marketbars.sources.scratch import checkpoint

USD = "USD"
# Long gaps are expanded in chunks of this many grid points, to limit the array size in any one row.
_POINTS_PER_CHUNK = 1_000


def _with_currencies(df: DataFrame) -> DataFrame:
    """Split ``pair`` into ``base`` and ``quote``, keeping only pairs of two different names joined by one hyphen."""
    well_formed = df.filter(F.col("pair").rlike(r"\A[^-]+-[^-]+\z"))
    currency_columns = {
        "base": F.substring_index("pair", "-", 1),
        "quote": F.substring_index("pair", "-", -1),
    }
    return well_formed.withColumns(currency_columns).filter("base <> quote")


def resample_closes(bars: DataFrame, step_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Forward-fill each pair's close onto every multiple of ``step_ms`` between its first and last bar.

    Each bar emits the grid points since the previous bar, so the work is distributed the same way as the bars.
    """
    closes = live_closes(bars, CRYPTO).withColumn(
        CHUNK, period_start("time_end", DAY_MS)
    )
    chunk_ms = _POINTS_PER_CHUNK * step_ms
    first_point = (
        period_start(F.coalesce("previous.time_end", last_covered_ms()), step_ms)
        + step_ms
    )
    return (
        with_previous(closes, ["pair"], ["time_end"], ["time_end", "tick_close"])
        .withColumn("first_point", first_point)
        .filter("first_point <= time_end")
        .selectExpr(
            "*", f"explode(sequence(first_point, time_end, {chunk_ms}L)) AS piece"
        )
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {chunk_ms - 1}, time_end), {step_ms}L)) AS grid_ms",
        )
        .selectExpr(
            "pair",
            "grid_ms",
            "if(grid_ms < time_end, previous.tick_close, tick_close) AS close_price",
            "if(grid_ms < time_end, previous.time_end, time_end) AS source_ms",
            "grid_ms < time_end AS carried",
        )
    )


def compare_cross_rates(bars: DataFrame) -> DataFrame:
    """Compare each cross pair's close with the rate implied by its two USD pairs in the same minute."""
    closes = _with_currencies(live_closes(bars, CRYPTO))
    usd_closes = closes.filter(F.col("quote") == USD)
    return (
        closes.filter(F.col("quote") != USD)
        .join(
            usd_closes.selectExpr("base", "time_end", "tick_close AS base_price"),
            ["base", "time_end"],
        )
        .join(
            usd_closes.selectExpr(
                "base AS quote", "time_end", "tick_close AS quote_price"
            ),
            ["quote", "time_end"],
        )
        .selectExpr(
            "pair",
            "time_end",
            "tick_close AS quoted_rate",
            "base_price / quote_price AS implied_rate",
        )
        .withColumn("rate_ratio", F.try_divide("quoted_rate", "implied_rate"))
    )


def _build_daily_rate_edges(bars: DataFrame) -> DataFrame:
    """Build an edge in each direction from each pair's daily close. An edge prices ``currency`` through ``via``."""
    priced_bars = bars.filter("tick_close > 0").withColumn(
        "trade_date", utc_date(last_covered_ms())
    )
    rates = greatest_per_key(
        priced_bars, ["trade_date", "pair"], ["time_end", "save_date", "tick_close"]
    )
    edges_expr = (
        "stack(2, base, quote, false, quote, base, true) AS (currency, via, inverted)"
    )
    return _with_currencies(rates).selectExpr(
        "trade_date", "tick_close AS rate", edges_expr
    )


def compute_usd_values(bars: DataFrame) -> DataFrame:
    """Compute each currency's daily USD price along its shortest conversion path, or null if there is no path.

    A breadth-first search from USD runs for all days at once, with one checkpoint per hop. Edges are bidirectional,
    so a step can only revisit the last two levels and no full set of visited currencies is needed.
    """
    edges = checkpoint(_build_daily_rate_edges(bars))
    keys = ["trade_date", "currency"]
    currencies = edges.select(*keys).distinct()
    source_nodes = currencies.filter(F.col("currency") == USD)
    levels = [
        checkpoint(
            source_nodes.selectExpr(
                *keys, "0 AS hops", "string(NULL) AS via", "1D AS usd_price"
            )
        )
    ]
    while not levels[-1].isEmpty():
        frontier = levels[-1].selectExpr("trade_date", "currency AS via", "usd_price")
        route = "struct(via, inverted, if(inverted, usd_price / rate, usd_price * rate) AS usd_price)"
        next_level = (
            edges.join(frontier, ["trade_date", "via"])
            .groupBy(*keys)
            .agg(F.expr(f"min({route}) AS route"))
            .join(reduce(DataFrame.union, levels[-2:]), keys, "left_anti")
            .selectExpr(*keys, f"{len(levels)} AS hops", "route.via", "route.usd_price")
        )
        levels.append(checkpoint(next_level))
    return currencies.join(reduce(DataFrame.union, levels), keys, "left")
