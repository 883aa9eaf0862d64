"""Reports on the coverage, gaps and file distribution of the stored history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import utc_date
from marketbars.operators.universe import symbol_profiles
from marketbars.sources.scratch import materialize


def compute_symbol_coverage(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Report the listing status, history coverage and lag in days of every symbol in either table."""
    history_stats = (
        history.select("symbol", "time_end")
        .distinct()
        .groupBy("symbol", utc_date("time_end").alias("trade_date"))
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("bars"),
            F.count("trade_date").alias("trading_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    latest_date = history.agg(F.max(utc_date("time_end"))).scalar()
    return (
        symbol_profiles(companies)
        .join(history_stats, "symbol", "full")
        .fillna(0, ["bars", "trading_days"])
        .select(
            "symbol",
            F.expr(
                "CASE WHEN active THEN 'active' WHEN NOT active THEN 'inactive' ELSE 'unknown' END AS listing"
            ),
            "bars",
            "trading_days",
            "first_date",
            "last_date",
            F.datediff(latest_date, "last_date").alias("days_behind"),
        )
    )


def _get_symbol_days(history: DataFrame) -> DataFrame:
    return history.select("symbol", utc_date("time_end").alias("day")).distinct()


def find_missing_day_ranges(history: DataFrame) -> DataFrame:
    """Find ranges of missing market days within each symbol's history. A market day is one when any symbol traded."""
    return _find_gaps(_get_symbol_days(history))


def find_missing_dates(history: DataFrame) -> DataFrame:
    """Return one row per ``symbol`` and market ``day`` in the ranges reported by ``find_missing_day_ranges``."""
    symbol_days = materialize(_get_symbol_days(history))
    gap_dates = _find_gaps(symbol_days).selectExpr(
        "symbol", "explode(sequence(gap_start, gap_end)) AS day"
    )
    # There is only one row per date, so the broadcast stays small.
    return gap_dates.join(
        F.broadcast(symbol_days.select("day").distinct()), "day", "left_semi"
    )


def _find_gaps(symbol_days: DataFrame) -> DataFrame:
    # The calendar has one row per date, so it is small enough for a single-partition window and for broadcasting.
    calendar_window = Window.orderBy("day")
    calendar = (
        symbol_days.select("day")
        .distinct()
        .select(
            "day",
            F.row_number().over(calendar_window).alias("day_no"),
            F.lag("day").over(calendar_window).alias("day_before"),
            F.lead("day").over(calendar_window).alias("day_after"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    gaps = symbol_days.join(F.broadcast(calendar), "day").select(
        "symbol",
        F.lag("day_after").over(symbol_window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day_no") - F.lag("day_no").over(symbol_window) - 1)
        .cast("long")
        .alias("missed_days"),
    )
    return gaps.filter("missed_days > 0")


def summarize_file_distribution(stored_rows: DataFrame) -> DataFrame:
    """Count rows and data files per symbol and month. ``stored_rows`` must come directly from a file scan."""
    month = F.trunc(utc_date("time_end"), "month").alias("chunk_month")
    rows_with_file = stored_rows.withColumn("file", F.input_file_name())
    symbol_stats = rows_with_file.groupBy("symbol", month).agg(
        F.count("*").alias("symbol_rows"),
        F.min("time_end").alias("first_ms"),
        F.max("time_end").alias("last_ms"),
        F.count_distinct("file").alias("file_count"),
    )
    # There is only one row per month, so the broadcast stays small.
    monthly_totals = stored_rows.groupBy(month).agg(F.count("*").alias("chunk_rows"))
    return symbol_stats.join(F.broadcast(monthly_totals), "chunk_month").select(
        "symbol",
        "chunk_month",
        "symbol_rows",
        "first_ms",
        "last_ms",
        "chunk_rows",
        "file_count",
    )
