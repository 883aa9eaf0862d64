"""Steps shared by all history loads: select bars, validate them per symbol, and write audit records.

Loading is all-or-nothing per symbol. One invalid bar quarantines all of that symbol's bars; other symbols are unaffected.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan
from marketbars.operators.hints import prepare_skew_join
from marketbars.operators.vendor_bars import (
    defect_reason,
    load_time,
    filter_to_span,
    with_revision,
)
from marketbars.schemas import (
    LONG,
    RESPONSE,
    SPLIT,
    STRING,
    TIMESTAMP,
    VENDOR_BAR,
    struct,
)
from marketbars.session import meanwhile
from marketbars.sources import files
from marketbars.sources.compaction import compact_small_writes
from marketbars.sources.readers import UNPARSED_COLUMN
from marketbars.sources.scratch import materialize, materialized
from marketbars.sources.table import ConcurrentWriteError, ProgressMarkers, Table

LOADED = "loaded"
NO_BARS = "no_bars"
BAD_BARS = "bad_bars"

_STAMP = struct(load=STRING, logged_at=TIMESTAMP)
_REJECTION = struct(**{UNPARSED_COLUMN: STRING}, reason=STRING)
_OUTCOME = struct(
    symbol=STRING,
    outcome=STRING,
    bars=LONG,
    bad_bars=LONG,
    rows_loaded=LONG,
    log_id=STRING,
)
# Key prefix of the history's progress markers that point to the latest entry of each audit log.
_LOG = "log of "


class LoadAudit:
    """Timestamped audit records for loads, stored in four tables under one location.

    Outcomes are published if and only if their rows are committed to the history. They are staged first, referenced by
    a progress marker in the history commit, and then published: either immediately or, after an interruption, by the
    next job that uses both tables.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.outcomes = Table(spark, f"{location}/outcomes", struct(_STAMP, _OUTCOME))
        self.bars = Table(
            spark,
            f"{location}/quarantined_bars",
            struct(_STAMP, VENDOR_BAR, _REJECTION),
        )
        self.splits = Table(
            spark, f"{location}/quarantined_splits", struct(_STAMP, SPLIT, _REJECTION)
        )
        self.responses = Table(
            spark,
            f"{location}/quarantined_responses",
            struct(_STAMP, RESPONSE, reason=STRING),
        )

    @contextmanager
    def logging(
        self, history: Table, log_name: str, load: str, outcomes: DataFrame
    ) -> Iterator[ProgressMarkers]:
        """Log each symbol's outcome, provided the ``with`` block commits the yielded markers to ``history``.

        ``log_name`` identifies a series of entries with one writer at a time; ``load`` is the name of this entry.
        """
        self.catch_up(history)
        last_entry = history.mark(_LOG + log_name) or {
            "id": uuid.uuid4().hex,
            "entries": 0,
        }
        staged_dirs = self.outcomes.stage(
            _with_audit_columns(
                self.outcomes,
                load,
                outcomes.withColumn("log_id", F.lit(last_entry["id"])),
            )
        )
        yield {
            _LOG
            + log_name: {
                "id": last_entry["id"],
                "entries": last_entry["entries"] + 1,
                "staged": staged_dirs,
            }
        }
        self.catch_up(history)

    def catch_up(self, history: Table) -> None:
        """Publish staged outcomes that ``history`` has committed but that are still missing from this audit."""
        self.outcomes.refresh()
        for last_entry in (
            value
            for name, value in history.version.marks.items()
            if name.startswith(_LOG)
        ):
            [staged_dir] = self.outcomes.paths(last_entry["staged"])
            if self.outcomes.mark(last_entry["id"], 0) < last_entry[
                "entries"
            ] and files.exists(history.spark, staged_dir):
                # A write conflict means another job has just published the same outcomes.
                with suppress(ConcurrentWriteError):
                    self.outcomes.commit(
                        added=last_entry["staged"],
                        marks={last_entry["id"]: last_entry["entries"]},
                    )
                    compact_small_writes(self.outcomes)
                self.outcomes.refresh()

    def logged(self, history: Table, log_name: str) -> DataFrame:
        """Return all outcomes in the named log of ``history``. Raises if the log is stored in a different audit."""
        self.catch_up(history)
        last_entry = history.mark(_LOG + log_name)
        if last_entry is None:
            return self.outcomes.read([])
        if self.outcomes.mark(last_entry["id"], 0) < last_entry["entries"]:
            raise ValueError(
                f"the outcomes of '{log_name}' are not at {self.outcomes.location}; use its first audit again"
            )
        return self.outcomes.read().filter(F.col("log_id") == last_entry["id"])

    def quarantine_bars(
        self, load: str, bars: DataFrame, empty: bool | None = None
    ) -> None:
        """Quarantine rejected vendor bars with their ``reason``.

        Pass ``empty``, if known, to avoid an extra scan to check whether there are any rows.
        """
        _append_audit_rows(self.bars, load, bars, empty)

    def quarantine_splits(self, load: str, splits: DataFrame) -> None:
        """Quarantine invalid split records with their ``reason``."""
        _append_audit_rows(self.splits, load, splits)

    def quarantine_responses(self, load: str, responses: DataFrame) -> None:
        """Quarantine invalid vendor responses with their ``reason``, skipping those already recorded for ``load``."""
        existing = self.responses.read().filter(F.col("load") == load)
        _append_audit_rows(
            self.responses, load, responses.join(existing, "response_id", "left_anti")
        )


def _with_audit_columns(table: Table, load: str, rows: DataFrame) -> DataFrame:
    return rows.withColumns({"load": F.lit(load), "logged_at": load_time()}).to(
        table.version.schema
    )


def _append_audit_rows(
    table: Table, load: str, rows: DataFrame, empty: bool | None = None
) -> None:
    if not (rows.isEmpty() if empty is None else empty):
        table.append(_with_audit_columns(table, load, rows))
        compact_small_writes(table)


def get_outcomes_to_log(outcomes: DataFrame, prior_outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that load rows or have not yet been logged for their symbol."""
    logged_keys = prior_outcomes.selectExpr(
        "symbol AS logged_symbol", "outcome AS logged_outcome"
    )
    is_duplicate = F.expr(
        "symbol = logged_symbol AND outcome = logged_outcome AND rows_loaded = 0"
    )
    return outcomes.join(logged_keys, is_duplicate, "left_anti")


@dataclass(frozen=True)
class ScreeningResult:
    """Per-symbol ``outcomes`` and the vendor ``bars`` of the symbols that passed validation."""

    outcomes: DataFrame
    bars: DataFrame

    @property
    def symbols(self) -> DataFrame:
        """The symbols that passed validation."""
        return self.outcomes.filter(F.col("outcome") == LOADED).select("symbol")


def get_bars_for_symbols(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter bars to ``symbols``, which must be distinct, and add its other columns. Null-symbol rows are also kept."""
    flagged_symbols = prepare_skew_join(symbols.withColumn("wanted", F.lit(True)))
    return (
        bars.join(flagged_symbols, "symbol", "left")
        .filter("wanted OR symbol IS NULL")
        .drop("wanted")
    )


def _count_bars(bars: DataFrame, keys: list[str]) -> DataFrame:
    return bars.groupBy(*keys).agg(
        F.count("*").alias("bars"), F.count(defect_reason()).alias("bad_bars")
    )


def _quarantine_bars(
    load: str, bars: DataFrame, counts: DataFrame, keys: list[str], audit: LoadAudit
) -> None:
    """Quarantine bars with a null key and all bars of work units that contain an invalid bar.

    This takes one scan of the bars, or none if all are valid. The rejected keys are materialized first so that Spark
    knows their size and can avoid shuffling the bars when there are few keys.
    """
    reject_condition = " OR ".join(
        ["bad_bars > 0", *(f"{key} IS NULL" for key in keys)]
    )
    with materialized(counts.filter(reject_condition).select(*keys)) as rejected_keys:
        rejected = bars.join(
            rejected_keys,
            [bars[key].eqNullSafe(rejected_keys[key]) for key in keys],
            "left_semi",
        )
        audit.quarantine_bars(load, rejected, empty=rejected_keys.isEmpty())


def _compute_outcomes(
    counts: DataFrame, units: DataFrame, keys: list[str]
) -> DataFrame:
    unit_counts = units.join(counts, keys, "left").fillna(0, ["bars", "bad_bars"])
    return unit_counts.selectExpr(
        "*",
        f"CASE WHEN bars = 0 THEN '{NO_BARS}' WHEN bad_bars > 0 THEN '{BAD_BARS}' ELSE '{LOADED}' END AS outcome",
        "if(bad_bars = 0, bars, 0) AS rows_loaded",
    )


@contextmanager
def screen(
    load: str,
    bars: DataFrame,
    units: DataFrame,
    audit: LoadAudit,
    stray: Column | None = None,
    split_by: str | None = None,
) -> Iterator[ScreeningResult]:
    """Validate the bars of each work unit and quarantine those that cannot be loaded.

    A work unit is keyed by symbol plus any other columns that ``units`` shares with ``bars``. Each bar must either
    match a unit or have a null key, in which case ``stray`` supplies the rejection reason. ``bars`` is read once into a
    scratch table that is dropped when the ``with`` block exits. A load that iterates over the values of a key column
    should pass it as ``split_by``, so that each step reads only its own partition of the bars and outcomes.
    """
    keys = [name for name in units.columns if name in bars.columns]
    reason = F.coalesce(
        F.when(F.isnull("symbol"), "no_symbol"),
        F.lit(stray),
        defect_reason(),
        F.lit("symbol_dropped"),
    )
    with materialized(bars, split_by) as scratch_bars:
        bars_with_reason = scratch_bars.withColumn("reason", reason)
        with (
            materialized(_count_bars(scratch_bars, keys)) as counts,
            meanwhile(
                scratch_bars.sparkSession,
                lambda: _quarantine_bars(load, bars_with_reason, counts, keys, audit),
            ),
        ):
            outcomes = materialize(_compute_outcomes(counts, units, keys), split_by)
        valid_keys = outcomes.filter(F.col("outcome") == LOADED).select(*keys)
        yield ScreeningResult(
            outcomes, scratch_bars.join(valid_keys, keys, "left_semi")
        )


def screen_span(
    load: str, bars: DataFrame, symbols: DataFrame, audit: LoadAudit, span: DateSpan
) -> AbstractContextManager[ScreeningResult]:
    """Validate the bars in ``span`` for ``symbols``, which must be distinct."""
    return screen(
        load,
        with_revision(
            get_bars_for_symbols(filter_to_span(bars, span), symbols.select("symbol"))
        ),
        symbols,
        audit,
    )
