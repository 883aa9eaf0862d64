"""Stock split handling: detect symbols with stale history and adjust stored prices."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan, parse_date, utc_date
from marketbars.operators.hints import prepare_skew_join
from marketbars.operators.running import assign_range_chunks, with_running_sums
from marketbars.operators.universe import filter_active, symbol_profiles
from marketbars.operators.vendor_bars import latest_revisions
from marketbars.operators.versions import current_history
from marketbars.schemas import SPLIT


def with_split_date(splits: DataFrame) -> DataFrame:
    """Parse ``execution_date`` into ``split_date``, which is null if the date is missing or invalid."""
    return splits.withColumn("split_date", parse_date("execution_date"))


def find_symbols_to_refresh(
    splits: DataFrame, companies: DataFrame, span: DateSpan
) -> DataFrame:
    """Find each active ``symbol`` with a split within ``span``, counting its matching records as ``split_rows``."""
    recent = with_split_date(splits).filter(
        F.col("split_date").between(span.first, span.last) & (F.col("ticker") != "")
    )
    return filter_active(
        recent.groupBy(F.col("ticker").alias("symbol")).agg(
            F.count("*").alias("split_rows")
        ),
        companies,
    )


def audit_split_records(
    splits: DataFrame, companies: DataFrame, span: DateSpan
) -> DataFrame:
    """Return each distinct split record with its count (``copies``), refresh outcome and split ratio."""
    outcome = (
        F.when(F.expr("coalesce(ticker, '') = ''"), "no_ticker")
        .when(F.isnull("split_date"), "invalid_date")
        .when(F.col("split_date") < span.first, "before_window")
        .when(F.col("split_date") > span.last, "upcoming")
        .when(F.isnull("active"), "unknown_ticker")
        .when(~F.col("active"), "inactive")
        .otherwise("due")
    )
    distinct_splits = with_split_date(
        splits.groupBy(*SPLIT.names).agg(F.count("*").alias("copies"))
    )
    ratio = F.expr(
        "CASE WHEN split_from > 0 AND split_to > 0 THEN split_to / split_from END AS ratio"
    )
    enriched = distinct_splits.join(
        prepare_skew_join(symbol_profiles(companies)), F.expr("ticker = symbol"), "left"
    )
    return enriched.select(*SPLIT.names, "copies", outcome.alias("outcome"), ratio)


def adjust_history_for_splits(
    history: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    """Adjust each current history bar for splits up to ``as_of`` that occurred after it was traded and saved.

    The adjustment factor depends only on the symbol and the date through which a bar is already adjusted. Those
    dates are unioned with the symbol's split dates to compute one cumulative product, which is equi-joined back
    to the bars.
    """
    ratios = (
        with_split_date(splits.distinct())
        .filter(
            (F.col("split_date") <= as_of) & F.expr("split_from > 0 AND split_to > 0")
        )
        .groupBy(
            F.col("ticker").alias("symbol"),
            F.date_sub("split_date", 1).alias("adjusted_until"),
        )
        .agg(F.product(F.expr("split_to / split_from")).alias("ratio"))
    )
    adjusted_until = F.greatest(
        utc_date("time_end"), F.col("save_date").cast("date")
    ).alias("adjusted_until")
    lookup_keys = history.select("symbol", adjusted_until).distinct()
    reverse_date_window = Window.partitionBy("symbol").orderBy(F.desc("adjusted_until"))
    factors = (
        lookup_keys.unionByName(ratios, allowMissingColumns=True)
        .withColumn("factor", F.product("ratio").over(reverse_date_window))
        .filter("ratio IS NULL AND factor IS NOT NULL")
    )
    bars = (
        current_history(history)
        .select("*", adjusted_until)
        .join(factors, ["symbol", "adjusted_until"], "left")
    )
    price_cols = ("tick_open", "tick_close", "tick_high", "tick_low", "tick_vwap")
    return bars.withColumn("factor", F.coalesce("factor", F.lit(1.0))).select(
        "symbol",
        "time_end",
        "factor",
        *(F.try_divide(name, "factor").alias(name) for name in price_cols),
        F.expr("tick_volume * factor AS tick_volume"),
    )


def detect_stale_symbols(
    history: DataFrame, vendor_bars: DataFrame, span: DateSpan
) -> DataFrame:
    """Compare stored and vendor closes for matching minutes, flagging a symbol as stale if most differ.

    The exact median ratio is computed from cumulative counts over the sorted ratios, so no task has to hold all
    of a symbol's ratios.
    """
    vendor_closes = latest_revisions(vendor_bars, span, "c").withColumnRenamed(
        "t", "time_end"
    )
    ratios = (
        current_history(history)
        .join(vendor_closes, ["symbol", "time_end"])
        .filter("c > 0 AND tick_close > 0")
        .groupBy("symbol", F.expr("tick_close / c AS ratio"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("count_if(tick_close <> c) AS differing"),
        )
    )
    chunked = assign_range_chunks(ratios, "symbol", "ratio")
    ranked = with_running_sums(chunked, ["symbol"], ["ratio"], {"rank": F.col("pairs")})
    lower_median, upper_median = (
        f"min(ratio) FILTER (WHERE 2 * rank {op} rank_total)" for op in (">=", ">")
    )
    symbol_stats = ranked.groupBy("symbol").agg(
        F.sum("pairs").alias("matched_bars"),
        F.sum("differing").alias("differing_bars"),
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median_ratio"),
    )
    return symbol_stats.withColumn("stale", F.expr("2 * differing_bars > matched_bars"))
