"""Load the minute history from vendor bars.

Each load parses its input once into a scratch table of only the selected bars, and returns an outcome per symbol.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan, to_milliseconds
from marketbars.jobs.screening import (
    LOADED,
    LoadAudit,
    get_bars_for_symbols,
    get_outcomes_to_log,
    screen,
    screen_span,
)
from marketbars.operators.universe import (
    active_symbols,
    with_symbol_numbers,
    filter_symbols_from,
)
from marketbars.operators.vendor_bars import (
    history_rows,
    latest_revisions,
    filter_to_span,
    with_revision,
)
from marketbars.operators.versions import BAR_KEY
from marketbars.plans.loads import (
    COMPACTION_INTERVAL,
    NUM_DATE_RANGES,
    build_payload_report,
)
from marketbars.sources.compaction import compact
from marketbars.sources.history import read_symbols, get_symbol_summary
from marketbars.sources.scratch import materialize
from marketbars.sources.table import TableLayout, ProgressMarkers, Table

FULL_RELOAD = "full reload"
NEW_LISTINGS = "new listings"
RETRY = "retry"


def validate_payloads(
    bars: DataFrame, valid_dir: str, quarantine_dir: str
) -> DataFrame:
    """Split landed bars into two new Parquet directories by whether their symbol has an invalid bar; return a report."""
    report = materialize(build_payload_report(bars))
    valid_symbols = report.filter("NOT quarantined").select("symbol")
    bars.join(valid_symbols, "symbol", "left_semi").write.parquet(valid_dir)
    bars.join(valid_symbols, "symbol", "left_anti").hint("rebalance").write.parquet(
        quarantine_dir
    )
    return report


def full_reload(
    bars: DataFrame,
    companies: DataFrame,
    history: Table,
    audit: LoadAudit,
    span: DateSpan,
    layout: TableLayout | None = None,
) -> DataFrame:
    """Overwrite the history with the active symbols' bars in ``span``. Readers see the old version until the commit."""
    load = f"{FULL_RELOAD} {span}"
    symbols = active_symbols(companies)
    with (
        screen_span(load, bars, symbols, audit, span) as screened,
        audit.logging(history, FULL_RELOAD, load, screened.outcomes) as audit_markers,
    ):
        history.replace(history_rows(screened.bars), audit_markers, layout)
    return screened.outcomes


def backfill_new_listings(
    bars: DataFrame,
    companies: DataFrame,
    history: Table,
    audit: LoadAudit,
    span: DateSpan,
    marks: ProgressMarkers | None = None,
) -> DataFrame:
    """Append bars for active symbols that have no history yet. A rerun appends nothing."""
    load = f"{NEW_LISTINGS} {span}"
    symbols = materialize(
        active_symbols(companies).join(
            get_symbol_summary(history), "symbol", "left_anti"
        )
    )
    with (
        screen_span(load, bars, symbols, audit, span) as screened,
        audit.logging(history, NEW_LISTINGS, load, screened.outcomes) as audit_markers,
    ):
        history.append(history_rows(screened.bars), {**audit_markers, **(marks or {})})
    return screened.outcomes


def _count_rows_per_step(step: str, outcomes: DataFrame) -> dict[int, int]:
    """Return the number of rows to append for each value of the column named by ``step``."""
    return dict(outcomes.groupBy(step).agg(F.sum("rows_loaded")).collect())


def append_backfill(
    bars: DataFrame,
    companies: DataFrame,
    history: Table,
    audit: LoadAudit,
    span: DateSpan,
    resume_at: str | None = None,
    compact_every: int = COMPACTION_INTERVAL,
    load: str | None = None,
) -> DataFrame:
    """Append the active symbols' bars in ``span``, committing and compacting after every ``compact_every`` symbols.

    Progress is tracked in the audit log named by ``load``, which defaults to a name derived from the span. A rerun skips
    loaded symbols and attempts all others, so it picks up corrected and newly listed ones. Unchanged outcomes are not
    logged twice. ``resume_at`` also skips all symbols before it.
    """
    load = load or f"backfill {span}"
    prior_outcomes = audit.logged(history, load)
    group_no = f"(symbol_no - 1) DIV {compact_every} AS group_no"
    symbols = materialize(
        with_symbol_numbers(active_symbols(companies)).selectExpr(
            "symbol", "symbol_no", group_no
        )
    )
    if resume_at is not None:
        symbols = filter_symbols_from(symbols, resume_at)
    symbols = symbols.join(
        prior_outcomes.filter(F.col("outcome") == LOADED), "symbol", "left_anti"
    )
    selected_bars = with_revision(
        get_bars_for_symbols(filter_to_span(bars, span), symbols)
    )
    with screen(load, selected_bars, symbols, audit, split_by="group_no") as screened:
        new_outcomes = get_outcomes_to_log(screened.outcomes, prior_outcomes)
        for group_id, row_count in sorted(
            _count_rows_per_step("group_no", new_outcomes).items()
        ):
            in_group = F.col("group_no") == group_id
            with audit.logging(
                history, load, load, new_outcomes.filter(in_group)
            ) as audit_markers:
                history.append(
                    history_rows(screened.bars.filter(in_group)),
                    audit_markers,
                    row_count,
                )
            compact(history, recent_only=True)
    return screened.outcomes


def ranged_backfill(
    bars: DataFrame,
    companies: DataFrame,
    history: Table,
    audit: LoadAudit,
    span: DateSpan,
    date_ranges: int = NUM_DATE_RANGES,
    load: str | None = None,
) -> DataFrame:
    """Append the active symbols' bars one date range at a time, compacting after each.

    Timestamps may be in milliseconds or nanoseconds and are normalized to milliseconds. Bars with any other timestamp
    are quarantined individually, and an invalid bar excludes its symbol from that range only. Rerunning the same
    ``load`` skips the ranges already committed.
    """
    load = load or f"ranged backfill {span} in {date_ranges}"
    ranges = dict(enumerate(span.cut(date_ranges), start=1))
    pending = [range_id for range_id in ranges if range_id > history.mark(load, 0)]
    time_ms = to_milliseconds("t")
    range_no = F.coalesce(
        *(
            F.when(date_range.holds(time_ms), range_id)
            for range_id, date_range in ranges.items()
        )
    )
    pending_bars = bars.withColumn("range_no", range_no).filter(
        F.col("range_no").isin(pending) | F.isnull(time_ms)
    )
    symbols = active_symbols(companies)
    work_units = symbols.withColumn(
        "range_no", F.explode(F.lit(pending).cast("array<int>"))
    )
    selected_bars = with_revision(
        get_bars_for_symbols(pending_bars, symbols), time_ms
    ).sortWithinPartitions("range_no")
    audit.catch_up(history)
    with screen(
        load,
        selected_bars,
        work_units,
        audit,
        stray=F.when(F.isnull("range_no"), "undatable"),
    ) as screened:
        row_counts = _count_rows_per_step("range_no", screened.outcomes)
        for range_id in pending:
            in_range = F.col("range_no") == range_id
            with audit.logging(
                history,
                load,
                f"{load}, range {range_id}",
                screened.outcomes.filter(in_range),
            ) as audit_markers:
                rows = history_rows(
                    screened.bars.filter(in_range).withColumn("t", time_ms)
                )
                history.append(
                    rows, {**audit_markers, load: range_id}, row_counts.get(range_id, 0)
                )
            compact(history, recent_only=True)
    return screened.outcomes


def retry_symbols(
    bars: DataFrame,
    symbols: DataFrame,
    history: Table,
    audit: LoadAudit,
    span: DateSpan,
) -> DataFrame:
    """Append the latest revision of each missing minute bar in ``span`` for ``symbols``, which must be distinct.

    Bars already written by a failed load are not duplicated, and a rerun appends nothing. Returns each symbol's
    outcome, ``rows_added``, and row count and volume after the load.
    """
    load = f"{RETRY} {span}"
    symbols = materialize(symbols.select("symbol"))
    prior_outcomes = audit.logged(history, RETRY)
    existing_bars = read_symbols(history, symbols)
    with screen(
        load, get_bars_for_symbols(filter_to_span(bars, span), symbols), symbols, audit
    ) as screened:
        latest = history_rows(latest_revisions(screened.bars, span))
        staged_dirs = history.stage(
            latest.join(existing_bars, BAR_KEY, "left_anti").select(*latest.columns)
        )
    counts = (
        history.read_folders(staged_dirs)
        .groupBy("symbol")
        .agg(F.count("*").alias("rows_loaded"))
    )
    outcomes = (
        screened.outcomes.drop("rows_loaded").join(counts, "symbol", "left").fillna(0)
    )
    with audit.logging(
        history, RETRY, load, get_outcomes_to_log(outcomes, prior_outcomes)
    ) as audit_markers:
        history.commit(staged_dirs, marks=audit_markers)
    by_symbol = read_symbols(history, symbols).groupBy("symbol")
    totals = by_symbol.agg(
        F.count("*").alias("rows_after"), F.sum("tick_volume").alias("volume_after")
    )
    report = outcomes.selectExpr("symbol", "outcome", "rows_loaded AS rows_added")
    return report.join(totals, "symbol", "left").fillna(0)
