"""Deduplication of bars and trades to their current version.

These functions use aggregations rather than windows, so any number of duplicates is collapsed before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import Feed
from marketbars.schemas import OPTION_TRADE, STOCK_BAR

BAR_KEY = ["symbol", "time_end"]
TRADE_KEY = [name for name in OPTION_TRADE.names if name != "save_date"]


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ranking_columns: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the greatest row per key, ordered by ``ranking_columns`` with nulls lowest.

    If ``columns`` is given, only those and the keys are returned, and any later ranking columns are not read.
    """
    columns = columns or ranking_columns
    ranking_prefix = ranking_columns[: max(map(ranking_columns.index, columns)) + 1]
    top_rows = df.groupBy(*keys).agg(F.max(F.struct(*ranking_prefix)).alias("winner"))
    return top_rows.select(*keys, *(f"winner.{name}" for name in columns))


def current_history(history: DataFrame) -> DataFrame:
    """Return the most recently saved history row per symbol and minute.

    Each load contains one version of a bar, so ties are exact duplicates.
    """
    latest = [
        F.expr(f"max_by({name}, save_date) AS {name}")
        for name in STOCK_BAR.names
        if name not in BAR_KEY
    ]
    return history.groupBy(*BAR_KEY).agg(*latest).select(*STOCK_BAR.names)


def live_ranking(feed: Feed) -> list[str]:
    """Return the columns that rank versions of a live bar: arrival time, then the value columns as tiebreakers."""
    value_columns = [
        name
        for name in feed.schema.names
        if name not in (feed.instrument, "time_end", "save_date")
    ]
    return ["save_date", *value_columns]


def current_live_bars(bars: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the latest live bar per non-null instrument and ``time_end``, with ``columns`` (default: all)."""
    keyed_bars = bars.filter(F.isnotnull(feed.instrument))
    return greatest_per_key(
        keyed_bars, [feed.instrument, "time_end"], live_ranking(feed), columns
    )


def live_closes(bars: DataFrame, feed: Feed) -> DataFrame:
    """Return the instrument, ``time_end`` and ``tick_close`` of the current live bars with a positive close."""
    return current_live_bars(bars, feed, "tick_close").filter("tick_close > 0")


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate redelivered option trades, treating rows that differ only in arrival time as one trade."""
    return trades.select(*TRADE_KEY).distinct()
