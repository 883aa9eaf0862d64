"""Split each symbol's consecutive bars into blocks, so that recurrences can be computed per block and then chained.

A block has at most ``BLOCK_BARS`` bars regardless of bar frequency, and never crosses a week boundary, so row
numbering does not require sorting a symbol's entire history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketbars.functions.epoch import WEEK_MS, period_start

BLOCK_BARS = 1_024
# Composite key of a block. Sorting by it puts a symbol's blocks in chronological order.
BLOCK_KEY = ["symbol", "week", "block"]


def week_window() -> WindowSpec:
    """Return the window that matches the partitioning and sort order produced by ``assign_blocks``."""
    return Window.partitionBy("symbol", "week").orderBy("time_end")


def assign_blocks(bars: DataFrame) -> DataFrame:
    """Add each bar's block and zero-based ``step`` within it. Bars must be unique per ``symbol`` and ``time_end``."""
    return (
        bars.withColumn("week", period_start("time_end", WEEK_MS))
        # A later self-join would infer this filter on one side only, which would prevent shuffle reuse.
        .filter("symbol IS NOT NULL AND week IS NOT NULL")
        .withColumn("place", F.row_number().over(week_window()) - 1)
        .selectExpr(
            "*", f"place DIV {BLOCK_BARS} AS block", f"place % {BLOCK_BARS} AS step"
        )
    )


def join_blocks(df: DataFrame, block_df: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``block_df``, which has one row per block, onto the rows of each block.

    Matching the block with a range predicate keeps it out of the join key, which preserves the existing partitioning.
    """
    same_block = "own.symbol = other.symbol AND own.week = other.week AND own.block BETWEEN other.block AND other.block"
    return (
        df.alias("own")
        .join(block_df.alias("other"), F.expr(same_block))
        .select("own.*", column)
    )
