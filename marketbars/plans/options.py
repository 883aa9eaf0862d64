"""Option contract and trade analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import STOCK
from marketbars.functions import option_symbols
from marketbars.functions.black_scholes import implied_volatility
from marketbars.functions.epoch import DAY_MS, utc_date
from marketbars.operators import frames, ohlc
from marketbars.operators.asof import asof_join_same_day
from marketbars.operators.totals import with_subtotals
from marketbars.operators.versions import distinct_trades, live_closes

YEAR_MS = 365 * DAY_MS


def _filter_calls_and_puts(trades: DataFrame) -> DataFrame:
    return trades.filter("option_type IN ('C', 'P')")


def build_contract_master(live_frames: DataFrame) -> DataFrame:
    """List every symbol on the option feed and parse the valid ones. Aggregating first parses each only once."""
    symbol_stats = (
        frames.contract_mentions(live_frames)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("valid", option_symbols.is_contract("symbol"))
    )
    fields = option_symbols.contract_fields("symbol")
    parsed_cols = [
        F.when(F.col("valid"), value).alias(name)
        for name, value in fields.items()
        if name != "expiration"
    ]
    return symbol_stats.select(
        "symbol", "valid", *parsed_cols, "messages", "first_seen", "last_seen"
    )


def find_mismatched_symbols(trades: DataFrame) -> DataFrame:
    """Find stored symbols that differ from the symbol rebuilt from the trade's contract fields."""
    fields = ["underlying_symbol", "expiration", "option_type", "strike"]
    contracts = trades.groupBy("symbol", *fields).agg(
        F.count("*").alias("trades"), F.min("trade_time").alias("first_ms")
    )
    return (
        contracts.withColumn("rebuilt_symbol", option_symbols.contract_symbol(*fields))
        .groupBy("symbol", "rebuilt_symbol")
        .agg(F.sum("trades").alias("trades"), F.min("first_ms").alias("first_trade_ms"))
        .filter("rebuilt_symbol IS DISTINCT FROM symbol")
    )


def _with_spot(trades: DataFrame, stock_bars: DataFrame) -> DataFrame:
    quotes = live_closes(stock_bars, STOCK).selectExpr(
        "symbol AS underlying_symbol", "tick_close AS spot", "time_end AS spot_ms"
    )
    return asof_join_same_day(
        trades, quotes, "underlying_symbol", "trade_time", "spot_ms"
    )


def enrich_trades_with_spot(trades: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Enrich each trade with its underlying's same-day spot price as of the trade time, and its moneyness."""
    return _with_spot(trades, stock_bars).selectExpr(
        "symbol",
        "trade_time",
        "sequence",
        "price",
        "trade_size",
        "spot",
        "spot_ms",
        "strike / spot AS moneyness",
        """CASE WHEN spot IS NOT NULL
                THEN option_type = 'C' AND spot > strike OR option_type = 'P' AND spot < strike END AS in_the_money""",
    )


def with_implied_volatility(trades: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Return priceable trades with ``spot``, ``years_left`` and ``implied_vol`` (null if there is no solution)."""
    valid_trades = _filter_calls_and_puts(trades).filter(
        "price > 0 AND strike > 0 AND expiration_timestamp > trade_time"
    )
    pricing_inputs = map(F.col, ("price", "spot", "strike", "years_left"))
    return (
        _with_spot(valid_trades, stock_bars)
        .filter("spot IS NOT NULL")
        .withColumn(
            "years_left", F.expr(f"(expiration_timestamp - trade_time) / {YEAR_MS}")
        )
        .withColumn(
            "implied_vol",
            implied_volatility(*pricing_inputs, is_call=F.col("option_type") == "C"),
        )
    )


def build_closing_chains(trades: DataFrame) -> DataFrame:
    """Compute the last price and total volume of calls and puts per day, underlying, expiry and strike."""
    aggregations = []
    for side, option_type in (("call", "C"), ("put", "P")):
        is_side = F.col("option_type") == option_type
        aggregations.append(
            F.max(F.when(is_side, ohlc.trade_order()))["price"].alias(f"{side}_last")
        )
        aggregations.append(
            F.sum(F.when(is_side, F.col("trade_size")).otherwise(0)).alias(
                f"{side}_volume"
            )
        )
    trades_by_strike = distinct_trades(
        ohlc.filter_valid_trades(_filter_calls_and_puts(trades))
    ).groupBy(
        utc_date("trade_time").alias("trade_date"),
        "underlying_symbol",
        F.col("expiration").cast("date").alias("expiry_date"),
        "strike",
    )
    return trades_by_strike.agg(*aggregations)


def summarize_puts_and_calls(trades: DataFrame) -> DataFrame:
    """Sum call and put volume and premium per underlying and day, with subtotals for each key and a grand total."""
    daily_totals = (
        ohlc.filter_valid_trades(_filter_calls_and_puts(trades))
        .groupBy("underlying_symbol", utc_date("trade_time").alias("trade_date"))
        .agg(
            F.expr("count(*) AS trades"),
            F.expr("sum(if(option_type = 'C', trade_size, 0)) AS call_volume"),
            F.expr("sum(if(option_type = 'P', trade_size, 0)) AS put_volume"),
            F.sum(option_symbols.premium()).alias("premium"),
        )
    )
    keys = ["underlying_symbol", "trade_date"]
    metrics = ["trades", "call_volume", "put_volume"]
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
    totals = with_subtotals(
        daily_totals, keys, *sum_exprs, F.sum("premium").alias("premium")
    )
    return totals.select(
        *keys,
        *metrics,
        F.try_divide("put_volume", "call_volume").alias("put_call_ratio"),
        "premium",
    )


def summarize_exchange_conditions(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume and share of the exchange's trades per exchange and condition code.

    Condition strings have low cardinality, so they are aggregated before being exploded into codes. Trades without
    a code are grouped under null.
    """
    condition_totals = trades.groupBy("exch_id", "trade_conditions").agg(
        F.expr("count(*) AS trades"), F.expr("coalesce(sum(trade_size), 0) AS volume")
    )
    codes = F.posexplode_outer(
        option_symbols.parse_condition_codes("trade_conditions")
    ).alias("place", "condition_code")
    return (
        condition_totals.select("*", codes)
        .groupBy("exch_id", "condition_code")
        .agg(
            F.expr("sum(trades) AS trades"),
            F.expr("sum(volume) AS volume"),
            F.expr("sum(if(place > 0, 0, trades)) AS trades_counted_once"),
        )
        .withColumn(
            "exchange_share",
            F.expr("trades / sum(trades_counted_once) OVER (PARTITION BY exch_id)"),
        )
        .drop("trades_counted_once")
    )
