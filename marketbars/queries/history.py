"""Maintenance and coverage queries for the minute history, plus exports of the history and other tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan
from marketbars.jobs import maintenance, responses
from marketbars.operators.ohlc import BAR_VALUES
from marketbars.plans import coverage
from marketbars.queries import VENDOR_SPAN
from marketbars.queries._sandbox import (
    copy_and_compact_history,
    format_for_display,
    copy_history,
    create_temp_audit,
)
from marketbars.schemas import STOCK_BAR, TABLES
from marketbars.sources.bulk_text import read_bulk_text, write_bulk_text
from marketbars.sources.csv_text import RECORD_TEXT, export_csv
from marketbars.sources.history import MONTHLY_LAYOUT
from marketbars.sources.readers import load
from marketbars.sources.scratch import create_scratch_dir

# Maps each exported table to SQL expressions for its instrument, event time, amount and free-text detail.
_EXPORTED = {
    "stockdata": ("symbol", "time_end", "tick_close", "NULL"),
    "crypto_min": ("pair", "time_end", "tick_close", "NULL"),
    "optionstrades": ("symbol", "trade_time", "price", "trade_conditions"),
    "companies": ("ticker", "NULL", "market_cap", "description"),
}


def history_upsert(
    spark: SparkSession, data_dir: str, span: DateSpan = VENDOR_SPAN
) -> DataFrame:
    """Upsert vendor bars into the history by symbol and time, and return each row with its merge action."""
    raw_bars_df = load(spark, data_dir, "raw_bars")
    merged_df = maintenance.upsert(
        raw_bars_df, copy_history(spark, data_dir), create_temp_audit(spark), span
    )
    return merged_df.select("symbol", "time_end", *maintenance.VENDOR_VALUES, "action")


def history_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and superseded bars from the history, and return the original row count per remaining bar."""
    return maintenance.deduplicate(copy_history(spark, data_dir))


def live_to_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll live second bars up into minute bars, then insert and return those missing from the history."""
    inserted_df = maintenance.add_live_minutes(
        load(spark, data_dir, "stockdata"), copy_history(spark, data_dir)
    )
    return format_for_display(inserted_df).select(
        "symbol", "time_end", "tdate", *BAR_VALUES, "opening_price"
    )


def history_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing days within each symbol's history from vendor responses, and return the full history."""
    history_table = copy_history(spark, data_dir)
    existing_df = history_table.read().withColumn("repaired", F.lit(False))
    backfilled_df = responses.repair_gaps(
        load(spark, data_dir, "bar_responses", spread=True),
        history_table,
        create_temp_audit(spark),
    )
    return existing_df.union(backfilled_df.withColumn("repaired", F.lit(True))).drop(
        "save_date"
    )


def history_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as bulk-load text, then read it back and return the rows."""
    export_dir = f"{create_scratch_dir(spark)}/text"
    write_bulk_text(load(spark, data_dir, "stockdata_hist"), export_dir)
    return read_bulk_text(spark, export_dir, STOCK_BAR)


def tables_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live and company tables as CSV, then read them back and return all records in a common schema."""
    export_dir = create_scratch_dir(spark)
    exported_dfs = [
        export_csv(
            load(spark, data_dir, table, spread=True), f"{export_dir}/{table}"
        ).selectExpr(
            f"'{table}' AS source_table",
            f"{instrument} AS instrument",
            f"bigint({time_ms}) AS event_ms",
            f"{amount} AS amount",
            f"string({detail}) AS detail",
            f"{' + '.join(f'int({name} IS NULL)' for name in TABLES[table].names)} AS null_fields",
            RECORD_TEXT,
        )
        for table, (instrument, time_ms, amount, detail) in _EXPORTED.items()
    ]
    return reduce(DataFrame.union, exported_dfs)


def symbol_chunk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by month, and return the partitions and file count for each symbol."""
    return coverage.summarize_file_distribution(
        copy_and_compact_history(spark, data_dir, MONTHLY_LAYOUT).read()
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history coverage per symbol, identifying missing, stale and orphaned symbols."""
    return coverage.compute_symbol_coverage(
        load(spark, data_dir, "stockdata_hist"), load(spark, data_dir, "companies")
    )


def history_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges within each symbol's history that need a backfill."""
    return coverage.find_missing_day_ranges(load(spark, data_dir, "stockdata_hist"))
