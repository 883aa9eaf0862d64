"""Queries for auditing stock splits and refreshing or adjusting the affected history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan
from marketbars.jobs import refresh
from marketbars.jobs.screening import LOADED
from marketbars.plans import splits
from marketbars.queries import AS_OF, REGULAR_SPAN, SPLIT_WINDOW, VENDOR_SPAN
from marketbars.queries._sandbox import (
    copy_and_compact_history,
    format_for_display,
    copy_history,
    create_temp_audit,
)
from marketbars.sources.readers import load, load_stream
from marketbars.sources.scratch import create_scratch_dir
from marketbars.streaming.refresh import refresh_on_arrival
from marketbars.streaming.runtime import StreamManager

# Default range of split dates for the in-place refresh of a compacted history.
IN_PLACE_WINDOW = DateSpan(date(2022, 5, 13), AS_OF)


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name)
        for name in ("stock_splits", "raw_bars", "companies")
    ]


def split_symbols(
    spark: SparkSession, data_dir: str, window: DateSpan = SPLIT_WINDOW
) -> DataFrame:
    """List the active symbols whose adjusted bars have to be fetched because of a recent split."""
    return splits.find_symbols_to_refresh(
        load(spark, data_dir, "stock_splits"),
        load(spark, data_dir, "companies"),
        window,
    )


def split_record_audit(
    spark: SparkSession, data_dir: str, window: DateSpan = SPLIT_WINDOW
) -> DataFrame:
    """Classify each split record by the reason it does or does not trigger a refresh."""
    return splits.audit_split_records(
        load(spark, data_dir, "stock_splits"),
        load(spark, data_dir, "companies"),
        window,
    )


def split_history_refresh(
    spark: SparkSession,
    data_dir: str,
    window: DateSpan = SPLIT_WINDOW,
    span: DateSpan = REGULAR_SPAN,
) -> DataFrame:
    """Replace the history of recently split symbols with adjusted bars and return the full history."""
    history = copy_history(spark, data_dir)
    refresh.refresh_split_symbols(
        *_load_inputs(spark, data_dir), history, create_temp_audit(spark), window, span
    )
    return format_for_display(history.read())


def split_refresh_in_place(
    spark: SparkSession,
    data_dir: str,
    window: DateSpan = IN_PLACE_WINDOW,
    span: DateSpan = VENDOR_SPAN,
) -> DataFrame:
    """Refresh recently split symbols in place in a compacted history and return their outcomes."""
    history = copy_and_compact_history(spark, data_dir)
    return refresh.refresh_in_place(
        *_load_inputs(spark, data_dir), history, create_temp_audit(spark), window, span
    )


def stream_split_refresh(
    spark: SparkSession,
    data_dir: str,
    window: DateSpan = SPLIT_WINDOW,
    span: DateSpan = REGULAR_SPAN,
) -> DataFrame:
    """Refresh symbols as their split records stream in and return a per-symbol history summary."""
    history = copy_history(spark, data_dir)
    audit = create_temp_audit(spark)
    split_stream = load_stream(spark, data_dir, "stock_splits")
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        refresh_on_arrival(
            streams, split_stream, data_dir, history, audit, window, span
        )
    refreshed_symbols = (
        audit.outcomes.read()
        .filter(F.col("outcome") == LOADED)
        .selectExpr("symbol", "true AS refreshed")
    )
    return (
        history.read()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("tick_volume").alias("volume"),
            F.max("time_end").alias("last_ms"),
        )
        .join(refreshed_symbols.distinct(), "symbol", "left")
        .selectExpr(
            "symbol", "refreshed IS TRUE AS refreshed", "row_count", "volume", "last_ms"
        )
    )


def split_adjust_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Adjust stored bars for subsequent splits using only the split ratios."""
    history = load(spark, data_dir, "stockdata_hist")
    return splits.adjust_history_for_splits(
        history, load(spark, data_dir, "stock_splits"), as_of
    )


def stale_history_check(
    spark: SparkSession, data_dir: str, span: DateSpan = VENDOR_SPAN
) -> DataFrame:
    """Find symbols whose stored close prices no longer match the vendor's, e.g. after a missed split."""
    return splits.detect_stale_symbols(
        load(spark, data_dir, "stockdata_hist"), load(spark, data_dir, "raw_bars"), span
    )
