"""Day-level equity analytics.

Minute bars are first aggregated to one row per symbol and day. This limits each symbol's window partition to
about 250 rows a year, regardless of trading activity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import utc_date
from marketbars.operators import correlation
from marketbars.operators.components import connected_components
from marketbars.operators.hints import prepare_skew_join
from marketbars.operators.universe import filter_active, symbol_profiles
from marketbars.operators.versions import current_history
from marketbars.sources.scratch import checkpoint

# Minimum number of daily observations for a reliable statistic.
MIN_DAYS = 20


def get_priced_bars(history: DataFrame) -> DataFrame:
    """Return the current history bars with a positive close, adding their UTC ``trade_date``."""
    return (
        current_history(history)
        .filter("tick_close > 0")
        .withColumn("trade_date", utc_date("time_end"))
    )


def compute_daily_closes(history: DataFrame) -> DataFrame:
    """Compute ``close_price`` and ``daily_return`` per symbol and day. The return is null on a symbol's first day."""
    last_close = F.max_by("tick_close", "time_end").alias("close_price")
    closes = get_priced_bars(history).groupBy("symbol", "trade_date").agg(last_close)
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return closes.withColumn("daily_return", F.col("close_price") / previous_close - 1)


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Return the daily closes with a non-null ``daily_return``."""
    return compute_daily_closes(history).filter("daily_return IS NOT NULL")


def compute_rolling_statistics(history: DataFrame, days: int = MIN_DAYS) -> DataFrame:
    """Return daily closes with the rolling mean and volatility over ``days`` days, null until the window is full."""
    rolling_window = (
        Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - days, 0)
    )
    statistics = {
        "mean_close": (F.avg, "close_price"),
        "volatility": (F.stddev_samp, "daily_return"),
    }
    return compute_daily_closes(history).withColumns(
        {
            f"{name}_{days}": F.when(
                F.count(column).over(rolling_window) == days,
                agg_fn(column).over(rolling_window),
            )
            for name, (agg_fn, column) in statistics.items()
        }
    )


def find_top_movers(
    history: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Find each day's top gainers and losers among active symbols. Only each task's top rows are shuffled to rank."""
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("daily_return").desc(), "symbol"
    )
    return (
        filter_active(
            compute_daily_returns(history).filter("daily_return <> 0"), companies
        )
        .withColumn("side", F.expr("if(daily_return > 0, 'gainer', 'loser')"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_date", "side", "place", "symbol", "daily_return", "close_price")
    )


def compute_betas(history: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return."""
    returns = compute_daily_returns(history)
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    # Market returns have one row per date, so they are small enough to broadcast.
    moments = (
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS return_days"),
            F.expr("covar_pop(daily_return, market_return) AS covariance"),
            F.expr(
                "if(min(daily_return) < max(daily_return), var_pop(daily_return), 0) AS own_variance"
            ),
            F.expr(
                "if(min(market_return) < max(market_return), var_pop(market_return), 0) AS market_variance"
            ),
        )
    )
    return moments.filter(F.col("return_days") >= min_days).selectExpr(
        "symbol",
        "return_days",
        "try_divide(if(own_variance = 0, 0, covariance), market_variance) AS beta",
        "try_divide(covariance, sqrt(own_variance * market_variance)) AS correlation",
    )


def compute_industry_turnover(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute volume, turnover and market share per industry and day. Unknown industries are grouped under null."""
    symbol_turnover = (
        get_priced_bars(history)
        .filter("tick_volume > 0")
        .groupBy("symbol", "trade_date")
        .agg(
            F.expr("sum(tick_volume) AS volume"),
            F.expr("sum(tick_volume * tick_close) AS turnover"),
        )
    )
    return (
        symbol_turnover.join(symbol_profiles(companies), "symbol", "left")
        .groupBy("sic_code", "trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
        .withColumn(
            "market_share",
            F.expr("turnover / sum(turnover) OVER (PARTITION BY trade_date)"),
        )
    )


def _get_industries(companies: DataFrame) -> DataFrame:
    return symbol_profiles(companies).selectExpr("symbol", "sic_code AS group")


def find_industry_peers(
    history: DataFrame, companies: DataFrame, top_n: int = 3, min_days: int = MIN_DAYS
) -> DataFrame:
    """Find each symbol's ``top_n`` industry peers by correlation of daily returns."""
    return correlation.closest_peers(
        compute_daily_returns(history), _get_industries(companies), top_n, min_days
    )


def find_correlated_groups(
    history: DataFrame,
    companies: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Find connected components of strongly correlated symbols per industry, labeled by their minimum symbol."""
    returns = checkpoint(compute_daily_returns(history).drop("close_price"))
    edges = correlation.build_correlation_edges(
        returns, _get_industries(companies), threshold, min_days
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol")
    member_counts = components.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("others")
    )
    return (
        returns.groupBy("symbol")
        .count()
        .filter(F.col("count") >= min_days)
        .join(components, "symbol", "left")
        .selectExpr("symbol", "coalesce(root, symbol) AS group_symbol")
        .join(prepare_skew_join(member_counts), "group_symbol", "left")
        .selectExpr("symbol", "group_symbol", "1 + coalesce(others, 0) AS group_size")
    )
