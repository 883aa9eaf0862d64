"""A skew-resistant as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.epoch import DAY_MS, MINUTE_MS, period_start


def asof_join_same_day(
    events: DataFrame, quotes: DataFrame, join_key: str, event_ms: str, quote_ms: str
) -> DataFrame:
    """Left-join each event to the latest quote for its key at or before the event time on the same UTC date.

    Quotes must be unique per key and time. To avoid a window over the events, the distinct event minutes are
    unioned with the quotes, so that each such minute is covered by a few validity intervals of its own. Events are
    then matched to their interval through an equi-join on key and minute.
    """
    quote = F.struct(*(name for name in quotes.columns if name != join_key))
    updates = quotes.select(
        F.col(join_key).alias("quote_key"),
        F.col(quote_ms).alias("valid_from"),
        quote.alias("quote"),
    )
    minutes = events.select(
        F.col(join_key).alias("quote_key"),
        period_start(event_ms, MINUTE_MS).alias("valid_from"),
    )
    day_window = Window.partitionBy("quote_key", "day").orderBy(
        "valid_from", "is_quote"
    )
    intervals = (
        updates.unionByName(minutes.distinct(), allowMissingColumns=True)
        .withColumns(
            {
                "day": period_start("valid_from", DAY_MS),
                "is_quote": F.isnotnull("quote"),
            }
        )
        .select(
            "quote_key",
            "valid_from",
            F.lead("valid_from").over(day_window).alias("valid_until"),
            F.last("quote", ignorenulls=True)
            .over(day_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("quote"),
        )
        .filter("quote IS NOT NULL")
    )
    join_condition = (
        (F.col(join_key) == F.col("quote_key"))
        & (period_start(event_ms, MINUTE_MS) == period_start("valid_from", MINUTE_MS))
        & F.expr(
            f"valid_from <= {event_ms} AND (valid_until IS NULL OR {event_ms} < valid_until)"
        )
    )
    return events.join(intervals, join_condition, "left").select(
        *events.columns, "quote.*"
    )
