"""Replace a symbol's history with the vendor's split-adjusted bars after a stock split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan
from marketbars.jobs.screening import LOADED, LoadAudit, screen_span
from marketbars.operators.vendor_bars import history_rows
from marketbars.plans.splits import with_split_date, find_symbols_to_refresh
from marketbars.session import meanwhile
from marketbars.sources.compaction import compact, compaction_held
from marketbars.sources.history import find_symbol_partitions, replace_symbols
from marketbars.sources.scratch import materialize
from marketbars.sources.table import ProgressMarkers, Table

SPLIT_REFRESH = "split refresh"


def refresh_split_symbols(
    splits: DataFrame,
    bars: DataFrame,
    companies: DataFrame,
    history: Table,
    audit: LoadAudit,
    window: DateSpan,
    span: DateSpan,
    markers: ProgressMarkers | None = None,
) -> DataFrame:
    """Replace all stored rows of active symbols that split within ``window`` with their vendor bars in ``span``.

    A symbol with no bars, or with an invalid bar, keeps its existing rows. All others are replaced in a single commit
    that rewrites only the files containing them. Returns the outcome for each symbol due for a refresh.
    """
    load = f"{SPLIT_REFRESH} {window}"
    invalid_splits = (
        with_split_date(splits)
        .filter("split_date IS NULL")
        .withColumn("reason", F.lit("invalid_date"))
    )
    with meanwhile(
        history.spark, lambda: audit.quarantine_splits(load, invalid_splits)
    ):
        symbols_to_refresh = materialize(
            find_symbols_to_refresh(splits, companies, window)
        )
    with (
        screen_span(load, bars, symbols_to_refresh, audit, span) as screened,
        audit.logging(history, SPLIT_REFRESH, load, screened.outcomes) as audit_markers,
    ):
        replace_symbols(
            history,
            screened.symbols,
            history_rows(screened.bars),
            {**audit_markers, **(markers or {})},
        )
    return screened.outcomes


def refresh_in_place(
    splits: DataFrame,
    bars: DataFrame,
    companies: DataFrame,
    history: Table,
    audit: LoadAudit,
    window: DateSpan,
    span: DateSpan,
) -> DataFrame:
    """Refresh split symbols under a compaction hold, then compact and build a report from the written table.

    For each symbol due for a refresh, returns the outcome, the row counts before and after, and the final volume.
    """
    with compaction_held(history, SPLIT_REFRESH):
        previous_version = history.version
        outcomes = refresh_split_symbols(
            splits, bars, companies, history, audit, window, span
        )
    compact(history, recent_only=True)

    partitions = find_symbol_partitions(
        history, outcomes, among={*previous_version.folders, *history.version.folders}
    )
    old_rows = history.read_folders(previous_version.folders_of(partitions))
    new_rows = history.read(partitions)
    old_stats = old_rows.groupBy("symbol").agg(F.count("*").alias("rows_before"))
    new_stats = new_rows.groupBy("symbol").agg(
        F.count("*").alias("rows_after"), F.sum("tick_volume").alias("volume_after")
    )
    return (
        outcomes.select("symbol", "split_rows", "outcome")
        .replace(LOADED, "refreshed", "outcome")
        .join(old_stats, "symbol", "left")
        .join(new_stats, "symbol", "left")
        .fillna(0)
    )
