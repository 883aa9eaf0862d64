"""Detect stored bars that are likely feed errors.

A real price jump persists, while a bad print reverts by the next bar. This transient move, or excursion, is scored
against the instrument's baseline move, which is estimated as a quantile so that bad prints do not inflate it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import DAY_MS, MINUTE_MS, period_start
from marketbars.plans.quality import VIOLATION_PREDICATES, union_bar_tables
from marketbars.sources.scratch import checkpoint

_INSTRUMENT_KEY = ["source_table", "instrument"]
# Bars further apart than this are not comparable, so they are not treated as neighbours.
_NEIGHBOUR_MS = 15 * MINUTE_MS
_BASELINE_QUANTILE = 0.9
# Shrinkage strength: at this many bars, an instrument's own quantile and its table's median have equal weight.
_PRIOR_BARS = 20
_MIN_BASELINE_MOVE = 1e-4


def _with_excursions(bars: DataFrame) -> DataFrame:
    """Add ``expected_close``, the reference price before the move, and ``excursion``, the log move that reverted.

    If there is no next bar to compare with, the full move from the bar's own open is used.
    """
    day_window = Window.partitionBy(
        *_INSTRUMENT_KEY, period_start("time_end", DAY_MS)
    ).orderBy("time_end")
    time = F.col("time_end")
    neighbour_prices = {
        "close_before": F.when(
            time - F.lag(time).over(day_window) <= _NEIGHBOUR_MS,
            F.lag("tick_close").over(day_window),
        ),
        "open_after": F.when(
            F.lead(time).over(day_window) - time <= _NEIGHBOUR_MS,
            F.lead("tick_open").over(day_window),
        ),
    }
    return bars.withColumns(neighbour_prices).selectExpr(
        "*",
        "if(open_after > 0 AND close_before > 0, close_before, tick_open) AS expected_close",
        "ln(try_divide(tick_close, expected_close)) AS away",
        "ln(try_divide(tick_close, open_after)) AS back",
        "if(away IS NULL OR away * back < 0, 0, least(abs(away), abs(back))) AS excursion",
    )


def _compute_baseline_moves(bars: DataFrame) -> DataFrame:
    """Compute a high quantile of each instrument's log moves, shrunk toward the table median when it has few bars."""
    move = F.expr("abs(ln(try_divide(tick_close, tick_open)))")
    quantile = F.greatest(
        F.percentile_approx(move, _BASELINE_QUANTILE, 100), F.lit(_MIN_BASELINE_MOVE)
    )
    instrument_stats = checkpoint(
        bars.groupBy(*_INSTRUMENT_KEY).agg(
            quantile.alias("own"), F.count(move).alias("bars")
        )
    )
    # Safe to broadcast: there is only one row per table.
    table_medians = instrument_stats.groupBy("source_table").agg(
        F.percentile_approx("own", 0.5, 100).alias("common")
    )
    baseline_expr = (
        f"common * pow(own / common, bars / (bars + {_PRIOR_BARS})) AS usual_move"
    )
    return instrument_stats.join(F.broadcast(table_medians), "source_table").selectExpr(
        *_INSTRUMENT_KEY, baseline_expr
    )


def flag_bad_prints(
    tables: Mapping[str, DataFrame], min_score: float = 10, min_move: float = 0.02
) -> DataFrame:
    """Return the suspect bars, each with a ``reason``, among the current bars of ``tables``, keyed by table name.

    A ``price_spike`` is an excursion of at least ``min_move`` whose ``score``, its ratio to the baseline move, is at
    least ``min_score``. Bars with invalid values are flagged regardless of score.
    """
    bars = union_bar_tables(tables)
    violation = F.coalesce(
        *(
            F.when(F.expr(condition), name)
            for name, condition in VIOLATION_PREDICATES.items()
        )
    )
    candidates = _with_excursions(bars.withColumn("fault", violation)).filter(
        f"excursion >= {min_move} OR fault IS NOT NULL"
    )
    scored = candidates.join(_compute_baseline_moves(bars), _INSTRUMENT_KEY).selectExpr(
        *_INSTRUMENT_KEY,
        "time_end",
        "tick_close",
        "expected_close",
        "usual_move",
        "excursion / usual_move AS score",
        f"if(excursion >= {min_move} AND score >= {min_score}, 'price_spike', fault) AS reason",
    )
    return scored.filter("reason IS NOT NULL")
