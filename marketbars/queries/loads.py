"""Queries that load the minute history from vendor bars.

The optional ``bars`` argument overrides the data directory's ``raw_bars``, for payloads that landed elsewhere.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan
from marketbars.jobs import backfill, nightly, responses
from marketbars.jobs.screening import screen_span
from marketbars.operators import vendor_bars
from marketbars.operators.universe import active_symbols, filter_active
from marketbars.plans import loads
from marketbars.queries import AS_OF, REGULAR_SPAN, SPLIT_WINDOW
from marketbars.queries._sandbox import (
    create_empty_history,
    format_for_display,
    copy_history,
    create_temp_audit,
    create_temp_table,
)
from marketbars.schemas import LANDED_BAR
from marketbars.sources.readers import load, get_table_path, read_listing
from marketbars.sources.scratch import create_scratch_dir

# Default date ranges for the full reload, the append backfill and the ranged backfill.
RELOAD_SPAN = DateSpan(date(2005, 1, 1), date(2022, 5, 10))
BACKFILL_SPAN = DateSpan(date(2001, 1, 1), date(2022, 6, 12))
RANGED_SPAN = DateSpan(date(2003, 1, 1), AS_OF)


def _load_inputs(
    spark: SparkSession, data_dir: str, bars: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "raw_bars") if bars is None else bars, load(
        spark, data_dir, "companies"
    )


def normalize_hist_bars(
    spark: SparkSession, data_dir: str, span: DateSpan = REGULAR_SPAN
) -> DataFrame:
    """Normalize valid vendor bars for active symbols into history rows."""
    bars, companies = _load_inputs(spark, data_dir)
    return format_for_display(
        vendor_bars.history_rows(
            filter_active(bars.filter(vendor_bars.is_usable(span)), companies)
        )
    )


def history_full_reload(
    spark: SparkSession,
    data_dir: str,
    span: DateSpan = RELOAD_SPAN,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Fully reload the history for all active symbols and return the result."""
    history = create_empty_history(spark, data_dir)
    backfill.full_reload(
        *_load_inputs(spark, data_dir, bars), history, create_temp_audit(spark), span
    )
    return format_for_display(history.read())


def history_append_backfill(
    spark: SparkSession,
    data_dir: str,
    span: DateSpan = BACKFILL_SPAN,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Append vendor bars for all active symbols to the stored history and return the full history."""
    history = copy_history(spark, data_dir)
    backfill.append_backfill(
        *_load_inputs(spark, data_dir, bars), history, create_temp_audit(spark), span
    )
    return format_for_display(history.read())


def history_ranged_backfill(
    spark: SparkSession,
    data_dir: str,
    span: DateSpan = RANGED_SPAN,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Backfill the two halves of ``span`` sequentially and return the appended rows with their range number."""
    history = create_empty_history(spark, data_dir)
    backfill.ranged_backfill(
        *_load_inputs(spark, data_dir, bars),
        history,
        create_temp_audit(spark),
        span,
        date_ranges=2,
    )
    range_no = F.when(F.col("tdate").cast("date") <= span.cut(2)[0].last, 1).otherwise(
        2
    )
    return history.read().select(range_no.alias("range_no"), "*").drop("save_date")


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    span: DateSpan = BACKFILL_SPAN,
    resume_at: str | None = None,
) -> DataFrame:
    """Resume a backfill at a symbol (default: the last attempted) and return outcomes for the remaining symbols."""
    bars, companies = _load_inputs(spark, data_dir)
    if resume_at is None:
        resume_at = loads.get_last_attempted_symbol(load(spark, data_dir, "load_log"))
    if resume_at is None:
        companies = companies.limit(0)
    history = create_empty_history(spark, data_dir)
    outcomes = backfill.append_backfill(
        bars, companies, history, create_temp_audit(spark), span, resume_at
    )
    return outcomes.select("symbol", "symbol_no", "outcome", "rows_loaded")


def backfill_retry(
    spark: SparkSession, data_dir: str, span: DateSpan = BACKFILL_SPAN
) -> DataFrame:
    """Load active symbols whose last load failed or never ran, skipping existing bars, and return their outcomes."""
    bars, companies = _load_inputs(spark, data_dir)
    symbols_to_retry = loads.find_failed_symbols(
        load(spark, data_dir, "load_log"), companies
    )
    return backfill.retry_symbols(
        bars,
        symbols_to_retry,
        copy_history(spark, data_dir),
        create_temp_audit(spark),
        span,
    )


def vendor_bar_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse per-symbol vendor responses into a landing table for downstream loads and return its bars."""
    landing_table = create_temp_table(spark, LANDED_BAR)
    responses.land_responses(
        load(spark, data_dir, "bar_responses", spread=True),
        landing_table,
        create_temp_audit(spark),
    )
    return landing_table.read()


def new_listing_backfill(
    spark: SparkSession, data_dir: str, span: DateSpan = REGULAR_SPAN
) -> DataFrame:
    """Backfill active symbols that have no history yet and return the appended rows."""
    history = copy_history(spark, data_dir)
    initial_version = history.version
    backfill.backfill_new_listings(
        *_load_inputs(spark, data_dir), history, create_temp_audit(spark), span
    )
    return format_for_display(history.read_added_since(initial_version))


def bar_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed vendor bars before a load and return a per-symbol report."""
    scratch_dir = create_scratch_dir(spark)
    return backfill.validate_payloads(
        load(spark, data_dir, "raw_bars"),
        f"{scratch_dir}/sound",
        f"{scratch_dir}/quarantine",
    )


def quarantine_symbols(
    spark: SparkSession, data_dir: str, span: DateSpan = REGULAR_SPAN
) -> DataFrame:
    """Count the bars that a load would quarantine, per symbol and reason, so that they can be refetched."""
    bars, companies = _load_inputs(spark, data_dir)
    audit = create_temp_audit(spark)
    with screen_span("dry run", bars, active_symbols(companies), audit, span):
        return (
            audit.bars.read()
            .groupBy("symbol", "reason")
            .agg(F.count("*").alias("bars"))
        )


def backfill_work_plan(
    spark: SparkSession, data_dir: str, span: DateSpan = RANGED_SPAN
) -> DataFrame:
    """Split a backfill into numbered work units."""
    return loads.build_work_plan(load(spark, data_dir, "companies"), span)


def load_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress of each load run with its running mean duration per symbol."""
    return loads.compute_running_mean_duration(load(spark, data_dir, "load_log"))


def load_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active symbols whose history load was never attempted or failed on the latest attempt."""
    return loads.build_retry_list(
        load(spark, data_dir, "load_log"), load(spark, data_dir, "companies")
    )


def after_close_run(
    spark: SparkSession,
    data_dir: str,
    window: DateSpan = SPLIT_WINDOW,
    span: DateSpan = REGULAR_SPAN,
) -> DataFrame:
    """Run the nightly load and return each symbol's outcomes and resulting history coverage."""
    inputs = nightly.NightlyInputs(
        listing=read_listing(spark, get_table_path(spark, data_dir, "symbol_master")),
        details=load(spark, data_dir, "company_details", spread=True),
        splits=load(spark, data_dir, "stock_splits"),
        bars=load(spark, data_dir, "raw_bars"),
    )
    return nightly.run_nightly_load(
        inputs,
        create_temp_table(spark),
        copy_history(spark, data_dir),
        create_temp_audit(spark),
        window,
        span,
    )
