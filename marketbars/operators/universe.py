"""The symbol universe, derived from a company table that may have duplicate or missing tickers.

The universe grows with the market, so no broadcast hints are used. Spark decides whether to broadcast from the
measured size, and otherwise splits skewed join partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.running import assign_range_chunks, with_running_sums


def _active_tickers(companies: DataFrame) -> DataFrame:
    return companies.filter("active AND ticker IS NOT NULL").selectExpr(
        "ticker AS symbol"
    )


def active_symbols(companies: DataFrame) -> DataFrame:
    """Return each distinct ``symbol`` that has an active company row."""
    return _active_tickers(companies).distinct()


def filter_active(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the rows whose ``symbol`` is active."""
    return df.join(_active_tickers(companies), "symbol", "left_semi")


def symbol_profiles(companies: DataFrame) -> DataFrame:
    """Return, per ``symbol``, whether any of its rows is ``active`` and its industry (the maximum ``sic_code``)."""
    return (
        companies.filter("ticker IS NOT NULL")
        .groupBy(F.col("ticker").alias("symbol"))
        .agg(
            F.expr("any(active IS TRUE) AS active"), F.max("sic_code").alias("sic_code")
        )
    )


def with_symbol_numbers(symbols: DataFrame) -> DataFrame:
    """Add ``symbol_no`` (1-based, in code point order) and ``total_symbols`` to distinct symbols."""
    numbered = with_running_sums(
        assign_range_chunks(symbols, "symbol"), [], ["symbol"], {"symbol_no": F.lit(1)}
    )
    return numbered.selectExpr(
        "symbol", "symbol_no", "symbol_no_total AS total_symbols"
    )


def filter_symbols_from(symbols: DataFrame, start_symbol: str) -> DataFrame:
    """Keep the symbols at or after ``start_symbol``. Return no rows if ``start_symbol`` is not present."""
    if symbols.filter(F.col("symbol") == start_symbol).isEmpty():
        return symbols.limit(0)
    return symbols.filter(F.col("symbol") >= start_symbol)
