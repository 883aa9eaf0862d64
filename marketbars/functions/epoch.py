"""Helpers for epoch times, UTC timestamps and date spans, using integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def start_ms(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


@dataclass(frozen=True)
class DateSpan:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the span {self} ends before it begins")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def holds(self, ms: ColumnOrName) -> Column:
        """Check whether an epoch time is within the span, using a plain comparison to allow predicate pushdown."""
        return as_column(ms).between(
            start_ms(self.first), start_ms(self.last) + DAY_MS - 1
        )

    def cut(self, num_spans: int) -> list[DateSpan]:
        """Split this span into at most ``num_spans`` contiguous spans of roughly equal length."""
        if num_spans < 1:
            raise ValueError("a span is cut into at least one piece")
        days = (self.last - self.first).days
        end_dates = sorted(
            {
                self.first + timedelta(days * i // num_spans)
                for i in range(1, num_spans + 1)
            }
        )
        start_dates = [self.first] + [end + timedelta(1) for end in end_dates[:-1]]
        return [
            DateSpan(start, end)
            for start, end in zip(start_dates, end_dates, strict=True)
        ]


CALENDAR = DateSpan(date.min, date.max)


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide using exact integer arithmetic, truncating toward zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def period_start(ms: ColumnOrName, period_ms: int | Column) -> Column:
    """Floor epoch milliseconds to a multiple of ``period_ms``."""
    ms = as_column(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(period_ms)))


def last_covered_ms(end_ms: ColumnOrName = "time_end") -> Column:
    """Return a live bar's inclusive end time in milliseconds, which determines its minute and date."""
    return F.try_subtract(end_ms, F.lit(1))


def utc_date(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date, or null on overflow."""
    return F.date_from_unix_date(
        integer_divide(period_start(ms, DAY_MS), DAY_MS).try_cast("int")
    )


def utc_time(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp in whole seconds, or null outside the years 1 to 9999."""
    seconds = integer_divide(period_start(ms, SECOND_MS), SECOND_MS)
    return F.when(
        CALENDAR.holds(ms), F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
    )


def microseconds(interval: Column) -> Column:
    """Convert an interval between two timestamps to microseconds."""
    return F.call_function("div", interval, F.expr("INTERVAL 1 MICROSECOND"))


def epoch_us(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return microseconds(as_column(timestamp) - F.expr(_EPOCH))


def epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch milliseconds, rounding down."""
    return integer_divide(period_start(epoch_us(timestamp), 1_000), 1_000)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a UTC timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for any other input."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def is_milliseconds(time: ColumnOrName) -> Column:
    """Check whether an epoch time is in milliseconds (13 digits)."""
    return as_column(time).between(10**12, 10**13 - 1)


def is_nanoseconds(time: ColumnOrName) -> Column:
    """Check whether an epoch time is in nanoseconds (19 digits)."""
    return as_column(time) >= 10**18


def to_milliseconds(time: ColumnOrName) -> Column:
    """Normalise epoch milliseconds or nanoseconds to milliseconds, or null if the digit count matches neither."""
    time = as_column(time)
    return F.when(is_milliseconds(time), time).when(
        is_nanoseconds(time), integer_divide(time, 10**6)
    )
