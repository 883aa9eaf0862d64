"""Subcommands for batch jobs."""

from argparse import Namespace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.cli.options import command, require_one
from marketbars.feeds import FEEDS
from marketbars.functions.epoch import DateSpan
from marketbars.jobs import (
    backfill,
    dimensions,
    frame_audit,
    frame_replay,
    maintenance,
    nightly,
    refresh,
    republish,
    responses,
)
from marketbars.jobs.screening import LoadAudit
from marketbars.models import factors
from marketbars.operators.universe import active_symbols
from marketbars.plans.loads import find_failed_symbols, get_last_attempted_symbol
from marketbars.queries.catalog import QUERIES
from marketbars.sources import compaction, csv_text, files
from marketbars.sources.bulk_text import write_bulk_text
from marketbars.sources.history import build_symbol_layout, open_history
from marketbars.sources.readers import (
    load,
    read,
    read_table_or_parquet,
    read_listing,
    read_response_files,
)
from marketbars.sources.table import TableLayout, Table
from marketbars.streaming.capture import read_quarantined_frames

_LOAD = "bars companies history audit start as-of buckets yearly"


def _history_span(args: Namespace) -> DateSpan:
    return DateSpan(args.start, args.as_of)


def _refresh_window(args: Namespace) -> DateSpan:
    return DateSpan(args.since or args.as_of, args.as_of)


def _build_layout(args: Namespace) -> TableLayout | None:
    return build_symbol_layout(args.buckets, args.yearly) if args.buckets else None


def _read_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    return read(spark, args.bars, schemas.VENDOR_BAR, keep_unparsed=True)


def _read_splits(spark: SparkSession, args: Namespace) -> DataFrame:
    return read(spark, args.splits, schemas.SPLIT, keep_unparsed=True)


def _read_details(spark: SparkSession, args: Namespace) -> DataFrame:
    return read(spark, args.details, schemas.RESPONSE)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return read(spark, args.responses, schemas.RESPONSE)


def _open_history_table(spark: SparkSession, args: Namespace) -> Table:
    """Open the target history table. A new table's layout is based on the input size unless set by the options."""
    is_first_load = not Table.exists(spark, args.history) and files.exists(
        spark, args.bars
    )
    input_bytes = files.size(spark, args.bars) if is_first_load else 0
    return open_history(
        spark, args.history, _build_layout(args), coming_bytes=input_bytes
    )


def _load_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, Table, LoadAudit]:
    bars = _read_bars(spark, args)
    companies = read(spark, args.companies, schemas.COMPANY)
    return (
        bars,
        companies,
        _open_history_table(spark, args),
        LoadAudit(spark, args.audit),
    )


def _show_counts(rows: DataFrame, *columns: str) -> None:
    rows.groupBy(*columns).count().orderBy(*columns).show(truncate=False)


@command("listing details companies")
def build_companies(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the company table from the listing and the detail responses."""
    lines = read_listing(spark, args.listing)
    _show_counts(
        dimensions.build_companies(
            lines, _read_details(spark, args), Table(spark, args.companies)
        ),
        "active",
    )


@command("details output")
def build_company_versions(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the company version history table."""
    dimensions.build_company_versions(
        _read_details(spark, args), Table(spark, args.output)
    )


@command("frames output")
def build_contracts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of option contracts seen on the live feed."""
    frames = read(spark, args.frames, schemas.FRAME)
    _show_counts(dimensions.build_contracts(frames, Table(spark, args.output)), "valid")


@command("bars output quarantine")
def validate_bars(spark: SparkSession, args: Namespace) -> None:
    """Validate landed bars by symbol and split them into valid and quarantined outputs."""
    _show_counts(
        backfill.validate_payloads(
            _read_bars(spark, args), args.output, args.quarantine
        ),
        "quarantined",
    )


@command(_LOAD)
def full_reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the entire history with the active symbols' vendor bars."""
    _show_counts(
        backfill.full_reload(
            *_load_inputs(spark, args), _history_span(args), _build_layout(args)
        ),
        "outcome",
    )


@command(f"{_LOAD} resume-at load-log? compact-every load")
def append_backfill(spark: SparkSession, args: Namespace) -> None:
    """Append the active symbols' vendor bars to the history. Rerun to resume."""
    resume_at = args.resume_at
    if resume_at is None and args.load_log:
        resume_at = get_last_attempted_symbol(
            read(spark, args.load_log, schemas.LOAD_ATTEMPT)
        )
    inputs = _load_inputs(spark, args)
    outcomes = backfill.append_backfill(
        *inputs, _history_span(args), resume_at, args.compact_every, args.load
    )
    _show_counts(outcomes, "outcome")


@command(f"{_LOAD} ranges load")
def ranged_backfill(spark: SparkSession, args: Namespace) -> None:
    """Append vendor bars one date range at a time. Rerun to resume."""
    outcomes = backfill.ranged_backfill(
        *_load_inputs(spark, args), _history_span(args), args.ranges, args.load
    )
    _show_counts(outcomes, "range_no", "outcome")


@command(f"{_LOAD} load-log? symbols")
def retry_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing bars for symbols whose last load failed or never ran, or for the specified symbols."""
    require_one(args, "load-log", "symbols")
    bars, companies, history, audit = _load_inputs(spark, args)
    if args.symbols:
        symbols_to_retry = active_symbols(companies).filter(
            F.col("symbol").isin(args.symbols)
        )
    else:
        symbols_to_retry = find_failed_symbols(
            read(spark, args.load_log, schemas.LOAD_ATTEMPT), companies
        )
    _show_counts(
        backfill.retry_symbols(
            bars, symbols_to_retry, history, audit, _history_span(args)
        ),
        "outcome",
    )


@command("responses? response-files? bars audit")
def land_bars(spark: SparkSession, args: Namespace) -> None:
    """Ingest bars from vendor responses into the landing table that load jobs read via --bars."""
    require_one(args, "responses", "response-files")
    raw_responses = (
        _read_responses(spark, args)
        if args.responses
        else read_response_files(spark, args.response_files)
    )
    responses.land_responses(
        raw_responses,
        Table(spark, args.bars, schemas.LANDED_BAR),
        LoadAudit(spark, args.audit),
    )


@command("responses history audit")
def repair_gaps(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing days within each symbol's history from vendor responses."""
    history = open_history(spark, args.history, must_exist=True)
    inserted_bars = responses.repair_gaps(
        _read_responses(spark, args), history, LoadAudit(spark, args.audit)
    )
    print(f"{inserted_bars.count()} rows added")


@command(_LOAD)
def new_listings(spark: SparkSession, args: Namespace) -> None:
    """Backfill active symbols that have no history yet."""
    _show_counts(
        backfill.backfill_new_listings(*_load_inputs(spark, args), _history_span(args)),
        "outcome",
    )


@command(f"splits {_LOAD} since")
def refresh_splits(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the history of recently split symbols with the vendor's adjusted bars."""
    inputs = _read_splits(spark, args), *_load_inputs(spark, args)
    _show_counts(
        refresh.refresh_in_place(*inputs, _refresh_window(args), _history_span(args)),
        "outcome",
    )


@command(f"listing details splits {_LOAD} since")
def after_close(spark: SparkSession, args: Namespace) -> None:
    """Rebuild companies, refresh split symbols, load new listings and compact. Rerun to resume."""
    lines = read_listing(spark, args.listing)
    inputs = nightly.NightlyInputs(
        lines,
        _read_details(spark, args),
        _read_splits(spark, args),
        _read_bars(spark, args),
    )
    tables = Table(spark, args.companies), _open_history_table(spark, args)
    summary = nightly.run_nightly_load(
        inputs,
        *tables,
        LoadAudit(spark, args.audit),
        _refresh_window(args),
        _history_span(args),
    )
    _show_counts(summary, "split_refresh", "new_listing")


@command("bars history audit start as-of buckets yearly")
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert vendor bars into the history, keyed by symbol and time."""
    maintenance.upsert(
        _read_bars(spark, args),
        _open_history_table(spark, args),
        LoadAudit(spark, args.audit),
        _history_span(args),
    )


@command("data history")
def merge_live(spark: SparkSession, args: Namespace) -> None:
    """Roll up live second bars and insert the minutes missing from the history."""
    maintenance.add_live_minutes(
        load(spark, args.data, "stockdata"), open_history(spark, args.history)
    )


@command("history")
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the history by symbol and minute, keeping the most recently saved row."""
    maintenance.deduplicate(open_history(spark, args.history, must_exist=True))


@command("history")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the history into fewer, sorted files without changing the data."""
    maintenance.compact_history(spark, args.history)


@command("history", job={"help": "as named when compaction is refused"})
def release_hold(spark: SparkSession, args: Namespace) -> None:
    """Release a stale compaction hold left by a killed job."""
    compaction.release_hold(
        open_history(spark, args.history, must_exist=True), args.job
    )


@command("table keep")
def list_expired(spark: SparkSession, args: Namespace) -> None:
    """Print the paths referenced only by expired table versions. Nothing is deleted."""
    for path in Table(spark, args.table).expired_paths(args.keep):
        print(path)


@command("table output")
def export_text(spark: SparkSession, args: Namespace) -> None:
    """Export a table as pipe-delimited text for bulk loading."""
    write_bulk_text(read_table_or_parquet(spark, args.table), args.output)


@command("table output")
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV for bulk loading and verify that it round-trips."""
    csv_text.export_csv(read_table_or_parquet(spark, args.table), args.output)


@command("frames quarantine")
def audit_frames(spark: SparkSession, args: Namespace) -> None:
    """Classify stored frames and quarantine the rejected ones."""
    frames = read(spark, args.frames, schemas.FRAME)
    _show_counts(
        frame_audit.quarantine_frames(frames, Table(spark, args.quarantine)), "outcome"
    )


@command("queues quarantine? output")
def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish valid messages from frames rejected during capture, or from --quarantine, and write out the rest."""
    if args.quarantine:
        frames = read(spark, args.quarantine, schemas.FRAME)
    else:
        frames = reduce(
            DataFrame.union,
            (read_quarantined_frames(spark, args.queues, feed) for feed in FEEDS),
        )
    _show_counts(
        frame_replay.replay_quarantine(frames, args.queues, Table(spark, args.output)),
        "feed",
    )


@command("data queues")
def republish_tables(spark: SparkSession, args: Namespace) -> None:
    """Replay the three live tables into new queues."""
    for feed in FEEDS:
        republish.republish(load(spark, args.data, feed.table), feed, args.queues)


@command("history output")
def fit_factors(spark: SparkSession, args: Namespace) -> None:
    """Fit a factor model to daily returns and overwrite the factors and loadings tables."""
    model = factors.fit_factors(read(spark, args.history, schemas.STOCK_BAR))
    model.save(
        Table(spark, f"{args.output}/factors"), Table(spark, f"{args.output}/loadings")
    )


@command("")
def list_queries(_spark: SparkSession, _args: Namespace) -> None:
    """Print the name and description of each query."""
    for name, query_fn in QUERIES.items():
        print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")


@command(
    "data output?",
    name={"choices": QUERIES, "metavar": "NAME", "help": "see list-queries"},
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory, and write the result as Parquet or show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
