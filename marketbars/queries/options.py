"""Option contracts and analytics on option trades."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.jobs import dimensions
from marketbars.plans import bars, options
from marketbars.queries._sandbox import create_temp_table
from marketbars.sources.readers import load


def _load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "optionstrades")


def option_contract_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table of all contracts seen on the live feed."""
    return dimensions.build_contracts(
        load(spark, data_dir, "live_frames", spread=True), create_temp_table(spark)
    )


def option_symbol_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose symbol does not match the one rebuilt from their contract fields."""
    return options.find_mismatched_symbols(_load_trades(spark, data_dir))


def option_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual trades into minute bars per contract."""
    return bars.trade_bars(_load_trades(spark, data_dir))


def option_trades_with_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with the underlying's last known price."""
    return options.enrich_trades_with_spot(
        _load_trades(spark, data_dir), load(spark, data_dir, "stockdata")
    )


def option_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the implied volatility of every trade that has a spot price."""
    trades_with_iv = options.with_implied_volatility(
        _load_trades(spark, data_dir), load(spark, data_dir, "stockdata")
    )
    return trades_with_iv.select(
        "symbol", "trade_time", "sequence", "price", "spot", "years_left", "implied_vol"
    )


def option_chain_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily closing option chains, with calls and puts in separate columns."""
    return options.build_closing_chains(_load_trades(spark, data_dir))


def option_put_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report put and call volume and premium per underlying and day, with subtotals."""
    return options.summarize_puts_and_calls(_load_trades(spark, data_dir))


def option_exchange_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by exchange and condition code."""
    return options.summarize_exchange_conditions(_load_trades(spark, data_dir))
