"""Judging the vendor's minute bars and turning them into history rows."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan, utc_time
from marketbars.operators.versions import greatest_per_key
from marketbars.schemas import STOCK_BAR, VENDOR_BAR

REVISION = "revision"

_REQUIRED_FIELDS = ("v", "o", "c", "h", "l", "t")
# What decides between the versions of a bar: the one fetched last counts, then the one with the greatest values.
_RANKING_COLUMNS = [
    "fetched_at",
    *(name for name in VENDOR_BAR.names if name not in ("symbol", "t", "fetched_at")),
]

# History columns and the vendor's keys that fill them unchanged.
_COLUMN_MAPPING = {
    "symbol": "symbol",
    "opening_price": "op",
    "tick_vwap": "vw",
    "tick_open": "o",
    "tick_close": "c",
    "tick_high": "h",
    "tick_low": "l",
    "time_end": "t",
}


def load_time() -> Column:
    """The present UTC time as a constant, so that every row of a load carries the same one."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def defect_reason(bar: Column | None = None) -> Column:
    """Why a vendor bar, the row or a struct, cannot be stored: ``missing_<key>`` or ``bad_volume``. Else null."""
    values = {key: F.col(key) if bar is None else bar[key] for key in _REQUIRED_FIELDS}
    missing = [
        F.when(F.isnull(value), f"missing_{key}") for key, value in values.items()
    ]
    # NaN counts as greater than any number.
    return F.coalesce(
        *missing,
        F.when((values["v"] >= 2.0**63) | (values["v"] < -(2.0**63)), "bad_volume"),
    )


def filter_to_span(bars: DataFrame, span: DateSpan) -> DataFrame:
    """The bars of a span. A bar without a time might belong to any span, so it is kept, to be found defective."""
    return bars.filter(F.isnull("t") | span.holds("t"))


def is_usable(span: DateSpan) -> Column:
    """Whether a bar is sound and lies in the span; never null."""
    return F.isnull(defect_reason()) & span.holds("t")


def latest_revisions(bars: DataFrame, span: DateSpan, *columns: str) -> DataFrame:
    """One usable bar per ``symbol`` and ``t``: the one fetched last, then the one with the greatest values."""
    return greatest_per_key(
        bars.filter(is_usable(span)), ["symbol", "t"], _RANKING_COLUMNS, columns
    )


def with_revision(bars: DataFrame, time_ms: Column | str = "t") -> DataFrame:
    """Number the versions of each bar from 0 as its ``REVISION``, that which counts last. Copies share a number.

    Bars without a usable time are no versions of each other. They are dealt out by their values, so a symbol whose
    times all came in the wrong unit is not sorted in one task.
    """
    apart = F.when(F.isnull(time_ms), F.xxhash64(*bars.columns))
    versions = Window.partitionBy("symbol", time_ms, apart).orderBy(*_RANKING_COLUMNS)
    return bars.withColumn(REVISION, F.dense_rank().over(versions) - 1)


def history_rows(bars: DataFrame) -> DataFrame:
    """Sound vendor bars in the history's columns, saved now. Columns that only live bars fill are null.

    Bars that have a ``REVISION`` are saved so many microseconds later, so ``save_date`` alone tells which counts.
    """
    saved = F.timestamp_add(
        "MICROSECOND",
        F.col(REVISION) if REVISION in bars.columns else F.lit(0),
        load_time(),
    )
    values = {column: F.col(key) for column, key in _COLUMN_MAPPING.items()}
    values |= {
        "tick_volume": F.col("v").try_cast("long"),
        "tdate": utc_time("t"),
        "save_date": saved,
    }
    values |= {
        column.name: F.lit(None).cast(column.dataType)
        for column in STOCK_BAR
        if column.name not in values
    }
    return bars.withColumns(values).select(*STOCK_BAR.names)
