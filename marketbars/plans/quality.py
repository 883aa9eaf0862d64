"""Data quality checks for the tables written by the live pipeline and the loaders."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.feeds import STOCK
from marketbars.functions.epoch import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    DateSpan,
    epoch_ms,
    last_covered_ms,
    microseconds,
    period_start,
    utc_date,
)
from marketbars.operators.ohlc import PRICES
from marketbars.operators.running import CHUNK, with_previous
from marketbars.operators.vendor_bars import latest_revisions
from marketbars.operators.versions import current_live_bars

# SQL predicates that identify invalid bars. A predicate that evaluates to null is not a violation.
VIOLATION_PREDICATES = {
    "null_values": " OR ".join(f"{name} IS NULL" for name in [*PRICES, "tick_volume"]),
    "bad_prices": " OR ".join(f"{name} <= 0" for name in PRICES),
    "high_below_low": "tick_high < tick_low",
    "outside_range": "greatest(tick_open, tick_close) > tick_high OR least(tick_open, tick_close) < tick_low",
    "negative_volume": "tick_volume < 0",
}


def union_bar_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union stock and crypto bar tables, keyed by name, adding ``source_table`` and ``instrument`` columns."""
    normalized_tables = [
        bars.select(
            F.lit(name).alias("source_table"),
            F.col("pair" if "pair" in bars.columns else "symbol").alias("instrument"),
            "time_end",
            F.col("tick_volume").cast("double"),
            *PRICES,
        )
        for name, bars in tables.items()
    ]
    return reduce(DataFrame.union, normalized_tables)


def count_quality_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, duplicates by ``time_end`` and each type of violation per table and instrument."""
    return (
        union_bar_tables(tables)
        .groupBy("source_table", "instrument")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(*) - count(DISTINCT time_end) AS extra_rows"),
            *(
                F.expr(f"count_if({predicate}) AS {violation}")
                for violation, predicate in VIOLATION_PREDICATES.items()
            ),
        )
    )


def find_volume_gaps(second_bars: DataFrame) -> DataFrame:
    """Find bars whose volume differs from the change in cumulative daily volume, indicating missing prior bars."""
    day_window = Window.partitionBy(
        "symbol", period_start(last_covered_ms(), DAY_MS)
    ).orderBy("time_end")
    bars = current_live_bars(second_bars, STOCK, "tick_volume", "total_volume").dropna()
    return bars.select(
        "symbol",
        "time_end",
        F.lag("time_end").over(day_window).alias("previous_end"),
        (
            F.col("total_volume")
            - F.lag("total_volume").over(day_window)
            - F.col("tick_volume")
        ).alias("missing_volume"),
    ).filter("missing_volume <> 0")


def find_outages(live_frames: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive frames of a feed.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival are sorted.
    """
    time_bucket = period_start(
        epoch_ms("received_at"), max_gap_seconds * SECOND_MS
    ).alias("slot")
    bucket_bounds = (
        live_frames.groupBy("feed", time_bucket)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .withColumn(CHUNK, period_start("slot", DAY_MS))
    )
    return (
        with_previous(bucket_bounds, ["feed"], ["slot"], ["last_at"])
        .selectExpr(
            "feed", "previous.last_at AS silent_from", "first_at AS silent_until"
        )
        .withColumn(
            "silent_seconds", microseconds(F.expr("silent_until - silent_from")) / 1e6
        )
        .filter(F.col("silent_seconds") > max_gap_seconds)
    )


def reconcile_live_with_vendor(
    second_bars: DataFrame, vendor_bars: DataFrame, span: DateSpan
) -> DataFrame:
    """Compare minute coverage and volume between live and vendor bars per symbol and captured day."""
    live = current_live_bars(second_bars, STOCK, "tick_volume").select(
        "symbol",
        period_start(last_covered_ms(), MINUTE_MS).alias("minute"),
        F.expr("coalesce(tick_volume, 0) AS live"),
    )
    # Broadcast the captured days (at most one row per date in the span) to avoid shuffling vendor bars of other days.
    captured_bars = second_bars.filter(
        F.isnotnull("symbol") & span.holds(last_covered_ms())
    )
    captured_days = F.broadcast(
        captured_bars.select(utc_date(last_covered_ms()).alias("day")).distinct()
    )
    filtered_vendor_bars = vendor_bars.join(
        captured_days, utc_date("t") == F.col("day"), "left_semi"
    )
    vendor = latest_revisions(filtered_vendor_bars, span, "v").select(
        "symbol",
        period_start("t", MINUTE_MS).alias("minute"),
        F.col("v").cast("long").alias("vendor"),
    )
    return (
        live.unionByName(vendor, allowMissingColumns=True)
        .groupBy("symbol", "minute")
        .agg(F.sum("live").alias("live"), F.sum("vendor").alias("vendor"))
        .groupBy("symbol", utc_date("minute").alias("trade_date"))
        .agg(
            F.expr("count(live, vendor) AS both_minutes"),
            F.expr("count_if(vendor IS NULL) AS live_only"),
            F.expr("count_if(live IS NULL) AS vendor_only"),
            F.expr("coalesce(sum(live), 0) AS live_volume"),
            F.expr("coalesce(sum(vendor), 0) AS vendor_volume"),
        )
    )
