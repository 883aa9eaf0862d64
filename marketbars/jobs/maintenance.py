"""History maintenance: compaction, and deduplication and upserts keyed on symbol and minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.epoch import MINUTE_MS, DateSpan, utc_time
from marketbars.jobs.screening import LoadAudit
from marketbars.operators.ohlc import PRICES
from marketbars.operators.vendor_bars import (
    defect_reason,
    history_rows,
    latest_revisions,
    load_time,
)
from marketbars.operators.versions import BAR_KEY, current_history
from marketbars.plans.bars import minute_bars
from marketbars.schemas import STOCK_BAR
from marketbars.sources.compaction import CompactionHeldError, compact, list_hold_owners
from marketbars.sources.history import open_history
from marketbars.sources.scratch import materialize, materialized
from marketbars.sources.table import Table

# History columns populated from vendor data.
VENDOR_VALUES = ["tick_volume", *PRICES, "tick_vwap", "opening_price"]


def compact_history(spark: SparkSession, location: str) -> Table:
    """Compact a history, either plain Parquet files or a table with many appends, into a few sorted files.

    Rows are unchanged, and the rewrite is atomic: an interruption leaves either the old or the new files active. Raises
    if a job has a compaction hold.
    """
    history = open_history(spark, location, must_exist=True)
    if owners := list_hold_owners(history):
        raise CompactionHeldError(f"compaction is held by: {', '.join(owners)}")
    compact(history)
    return history


def deduplicate(history: Table) -> DataFrame:
    """Keep only the most recently saved row for each symbol and minute.

    Returns the retained rows with each key's original row count (``copies``) and number of distinct ``loads``. The
    counts are computed lazily from the keys of the previous table version.
    """
    counts = F.count("*").alias("copies"), F.count_distinct("save_date").alias("loads")
    duplicate_counts = (
        history.read().groupBy(*BAR_KEY).agg(*counts).filter("copies > 1")
    )
    history.rewrite(current_history)
    deduplicated = (
        history.read()
        .join(duplicate_counts, BAR_KEY, "left")
        .fillna(1, ["copies", "loads"])
    )
    return deduplicated.select(*STOCK_BAR.names, "copies", "loads")


def _merge_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into existing bars. Both sides are already aggregated on the join key, so the join adds no shuffle."""
    value_columns = [name for name in STOCK_BAR.names if name not in BAR_KEY]
    old = current_history(existing).select(
        *BAR_KEY, F.struct(*value_columns).alias("old")
    )
    new = updates.select(*BAR_KEY, F.struct(*value_columns).alias("new"))
    action = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN new IS NULL THEN 'kept'
                      WHEN {" AND ".join(f"old.{name} <=> new.{name}" for name in VENDOR_VALUES)} THEN 'unchanged'
                      ELSE 'updated' END"""
    return (
        old.join(new, BAR_KEY, "full")
        .withColumn("action", F.expr(action))
        .withColumn("row", F.expr("if(action IN ('inserted', 'updated'), new, old)"))
        .select(*BAR_KEY, "row.*", "action")
    )


def upsert(
    bars: DataFrame, history: Table, audit: LoadAudit, span: DateSpan
) -> DataFrame:
    """Upsert the latest valid vendor bars in ``span`` into the history, rewriting only files with matching keys.

    Only inserted and updated rows get a new ``save_date``, so the merge is idempotent. Returns a lazy DataFrame of the
    full resulting history with the ``action`` taken on each row.
    """
    outside_span_reason = F.when(~span.holds("t"), "outside_span")
    reason = F.coalesce(
        F.when(F.isnull("symbol"), "no_symbol"), defect_reason(), outside_span_reason
    )
    with materialized(bars.withColumn("reason", reason)) as screened:
        audit.quarantine_bars(f"upsert {span}", screened.filter("reason IS NOT NULL"))
        updates = materialize(
            history_rows(latest_revisions(screened.filter("reason IS NULL"), span))
        )
    in_time_range = F.col("time_end").between(
        *updates.agg(F.min("time_end"), F.max("time_end")).first()
    )
    affected_dirs = history.isolate(
        updates, BAR_KEY, history.parts_for(updates), in_time_range
    )
    merged = _merge_bars(history.read_folders(affected_dirs), updates)
    history.commit(
        added=history.stage(merged.select(*STOCK_BAR.names)), removed=affected_dirs
    )
    actions = merged.filter("action <> 'kept'").select(*BAR_KEY, "action")
    return (
        current_history(history.read())
        .join(actions, BAR_KEY, "left")
        .fillna("kept", ["action"])
    )


def add_live_minutes(second_bars: DataFrame, history: Table) -> DataFrame:
    """Aggregate live second bars into minute bars, append those missing from the history, and return the new rows.

    The history is read only for the time range that the live bars cover.
    """
    first_ms, last_ms = second_bars.agg(
        F.min("time_end") - MINUTE_MS, F.max("time_end")
    ).first()
    existing_keys = (
        history.read()
        .filter(F.col("time_end").between(first_ms, last_ms))
        .select(*BAR_KEY)
        .distinct()
    )
    minutes = minute_bars(second_bars).select(
        "symbol", F.col("time_beg").alias("time_end"), *VENDOR_VALUES
    )
    missing_bars = minutes.join(existing_keys, BAR_KEY, "left_anti")
    previous_version = history.version
    history.append(
        missing_bars.withColumns(
            {"tdate": utc_time("time_end"), "save_date": load_time()}
        ).to(STOCK_BAR)
    )
    return history.read_added_since(previous_version)
