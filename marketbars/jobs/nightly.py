"""Nightly pipeline run after market close: company rebuild, split refresh, new listings and compaction, in that order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan, utc_date
from marketbars.jobs.backfill import NEW_LISTINGS, backfill_new_listings
from marketbars.jobs.dimensions import build_companies
from marketbars.jobs.refresh import SPLIT_REFRESH, refresh_split_symbols
from marketbars.jobs.screening import LoadAudit
from marketbars.operators.universe import symbol_profiles
from marketbars.sources.compaction import compact, compaction_held
from marketbars.sources.history import get_symbol_summary
from marketbars.sources.table import Table


@dataclass(frozen=True)
class NightlyInputs:
    """Inputs fetched for a nightly run: listing lines, detail responses, split records and vendor bars."""

    listing: DataFrame
    details: DataFrame
    splits: DataFrame
    bars: DataFrame


def run_nightly_load(
    inputs: NightlyInputs,
    companies: Table,
    history: Table,
    audit: LoadAudit,
    window: DateSpan,
    span: DateSpan,
) -> DataFrame:
    """Rebuild the company table, refresh symbols with a split in ``window``, load new listings, then compact.

    Each step commits a progress marker atomically with its rows, so a rerun for the same window resumes at the first
    unfinished step. History reads are limited to the symbols in buckets that contain split symbols and in files
    written since the previous run. Only small recent writes are compacted. Returns a summary per symbol.
    """
    run_id = str(window)
    if companies.mark("nightly build") != run_id:
        build_companies(
            inputs.listing, inputs.details, companies, {"nightly build": run_id}
        )
    universe = companies.read()
    with compaction_held(history, "nightly run"):
        if history.mark("nightly refresh") != run_id:
            markers = {"nightly refresh": run_id}
            refresh_split_symbols(
                inputs.splits,
                inputs.bars,
                universe,
                history,
                audit,
                window,
                span,
                markers,
            )
        if history.mark("nightly listings") != run_id:
            backfill_new_listings(
                inputs.bars,
                universe,
                history,
                audit,
                span,
                {"nightly listings": run_id},
            )
    audit.catch_up(history)
    compact(history, recent_only=True)
    return _build_summary(
        universe, get_symbol_summary(history), audit.outcomes.read(), window, span
    )


def _build_summary(
    companies: DataFrame,
    symbol_summary: DataFrame,
    log: DataFrame,
    window: DateSpan,
    span: DateSpan,
) -> DataFrame:
    """Summarize each listed or stored symbol: active flag, outcome of each load, and history row count and date range."""
    loads = {
        "split_refresh": f"{SPLIT_REFRESH} {window}",
        "new_listing": f"{NEW_LISTINGS} {span}",
    }
    latest = [
        F.max_by("outcome", F.when(log.load == load, log.logged_at)).alias(name)
        for name, load in loads.items()
    ]
    outcomes = log.filter(log.load.isin(*loads.values())).groupBy("symbol").agg(*latest)
    date_columns = utc_date("first_ms").alias("first_date"), utc_date("last_ms").alias(
        "last_date"
    )
    history_stats = symbol_summary.select("symbol", "history_rows", *date_columns)
    listed_symbols = (
        symbol_profiles(companies)
        .select("symbol", "active")
        .join(outcomes, "symbol", "left")
    )
    return listed_symbols.join(history_stats, "symbol", "full").fillna(
        {"active": False, "history_rows": 0}
    )
