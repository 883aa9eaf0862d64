"""Single-pass approximate aggregations using mergeable sketches. Only a small summary per group is shuffled."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import (
    HOUR_MS,
    epoch_ms,
    period_start,
    utc_date,
    utc_time,
)
from marketbars.operators.totals import with_subtotals
from marketbars.plans.daily import get_priced_bars

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _build_distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS).alias("sketch")


def _approx_quantiles(
    column: str, aliases: Sequence[str], probabilities: Sequence[float]
) -> list[Column]:
    quantiles = F.percentile_approx(column, list(probabilities), _QUANTILE_ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(aliases)]


def estimate_distinct_contracts(trades: DataFrame) -> DataFrame:
    """Count trades and estimate distinct contracts per underlying and day, merging sketches for the subtotals."""
    daily_sketches = trades.groupBy(
        "underlying_symbol", utc_date("trade_time").alias("trade_date")
    ).agg(F.count("*").alias("trades"), _build_distinct_sketch("symbol"))
    return with_subtotals(
        daily_sketches,
        ["underlying_symbol", "trade_date"],
        F.expr("coalesce(sum(trades), 0) AS trades"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS contracts"),
    )


def estimate_rolling_distinct_symbols(history: DataFrame, days: int = 7) -> DataFrame:
    """Count rows per date and estimate distinct symbols for that date and its trailing window of ``days`` days."""
    daily_sketches = history.groupBy(utc_date("time_end").alias("day")).agg(
        F.count("*").alias("rows"), _build_distinct_sketch("symbol")
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(F.date_add("day", "age").alias("trade_date"))
        .agg(
            F.expr("sum(rows) FILTER (WHERE age = 0) AS row_count"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS symbols_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS symbols_week"),
        )
        .filter("row_count IS NOT NULL")
    )


def find_frequent_contracts(trades: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all contracts with more than ``share`` of a day's trades, excluding any below ``share / 2``.

    A frequent-items sketch with n counters has an error below 4 / n of the row count. It is sized for an error of
    ``share / 4``, and the threshold is the midpoint of the two bounds.
    """
    threshold = 0.75 * share
    max_items_tracked = round(16 / share)
    top_k = round(2 / share)
    daily_top_k = trades.groupBy(utc_date("trade_time").alias("trade_date")).agg(
        F.count("*").alias("day_trades"),
        F.expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked}) AS top"),
    )
    contracts = daily_top_k.select(
        "trade_date", F.inline("top").alias("symbol", "est_trades"), "day_trades"
    )
    return contracts.filter(F.col("est_trades") >= threshold * F.col("day_trades"))


def estimate_ingest_latency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the maximum and approximate quantiles of event-to-storage latency per live table and hour.

    ``tables`` is keyed by table name. Latencies are truncated to whole milliseconds.
    """
    latency = F.expr("(save_date - tdate) DIV INTERVAL 1 MILLISECOND AS delay")
    event_hour = period_start(epoch_ms("tdate"), HOUR_MS).alias("event_hour")
    latencies = (
        df.select(F.lit(name).alias("source_table"), event_hour, latency)
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, latencies)
        .groupBy("source_table", "event_hour")
        .agg(
            F.count("*").alias("row_count"),
            F.max("delay").alias("max_ms"),
            *_approx_quantiles(
                "delay", ["p50_ms", "p95_ms", "p99_ms"], [0.5, 0.95, 0.99]
            ),
        )
        .withColumn("event_hour", utc_time("event_hour"))
    )


def estimate_return_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of intraday bar-to-bar returns per symbol."""
    previous_close = F.lag("tick_close").over(
        Window.partitionBy("symbol", "trade_date").orderBy("time_end")
    )
    return (
        get_priced_bars(history)
        .withColumn("bar_return", F.col("tick_close") / previous_close - 1)
        .filter("bar_return IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            *_approx_quantiles("bar_return", ["p01", "p50", "p99"], [0.01, 0.5, 0.99]),
        )
    )
