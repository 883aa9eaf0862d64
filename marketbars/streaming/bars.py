"""Live tables derived from one-second bars. Each result is emitted once, when no on-time correction can change it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.feeds import STOCK
from marketbars.functions.epoch import DAY_MS, MINUTE_MS, last_covered_ms, period_start
from marketbars.operators import ohlc
from marketbars.operators.lookup import join_lookup
from marketbars.operators.universe import symbol_profiles
from marketbars.operators.versions import BAR_KEY, greatest_per_key, live_ranking
from marketbars.schemas import DOUBLE, LONG, STRING, struct
from marketbars.sources.compaction import compact_small_writes
from marketbars.sources.table import Table
from marketbars.streaming.arrivals import EVENT_TIME, ArrivalStream
from marketbars.streaming.runtime import MicroBatch, FileSink, StreamManager
from marketbars.streaming.upserts import MaxByKeyTable

_CLOSE_SCHEMA = struct(symbol=STRING, time_end=LONG, tick_close=DOUBLE)
ALERT_SCHEMA = struct(
    _CLOSE_SCHEMA, previous_end=LONG, previous_close=DOUBLE, price_ratio=DOUBLE
)


def roll_up_minutes(
    streams: StreamManager, bars: ArrivalStream, output: str, late: str
) -> FileSink:
    """Aggregate the latest version of each one-second bar into minute bars and append them to a Parquet directory."""
    watermarked_df = bars.watermarked(
        bars.on_time(streams, late).filter("symbol IS NOT NULL"), last_covered_ms()
    )
    deduplicated_df = greatest_per_key(
        watermarked_df, [*BAR_KEY, EVENT_TIME], live_ranking(STOCK), ohlc.BAR_VALUES
    )
    minute_bars_df = (
        ohlc.complete_bars(deduplicated_df)
        .groupBy("symbol", F.window(EVENT_TIME, "1 minute"))
        .agg(*ohlc.bar_aggregates())
        .select(
            "symbol",
            F.unix_millis("window.start").alias("time_beg"),
            *ohlc.BAR_VALUES,
            "bars",
        )
    )
    return streams.to_files("minute-bars", minute_bars_df, output)


def track_industry_volume(
    streams: StreamManager,
    bars: ArrivalStream,
    companies: DataFrame,
    output: str,
    late: str,
    window_ms: int = 5 * MINUTE_MS,
    slide_ms: int = MINUTE_MS,
) -> FileSink:
    """Sum the volume of active symbols by industry and sliding window, and append it to a Parquet directory.

    The industry lookup is a snapshot taken when the job starts.
    """
    industries_df = symbol_profiles(companies).filter("active").drop("active")
    enriched_df = join_lookup(
        bars.on_time(streams, late).filter("tick_volume > 0"), industries_df, ["symbol"]
    )
    volumes_df = (
        bars.watermarked(
            enriched_df.select("sic_code", "time_end", "tick_volume"), last_covered_ms()
        )
        .groupBy(
            "sic_code",
            F.window(
                EVENT_TIME, f"{window_ms} milliseconds", f"{slide_ms} milliseconds"
            ),
        )
        .agg(F.count("*").alias("bars"), F.sum("tick_volume").alias("volume"))
        .selectExpr(
            "sic_code", "unix_millis(window.start) AS window_start_ms", "bars", "volume"
        )
    )
    return streams.to_files("industry-volume", volumes_df, output)


def _detect_price_jumps(closes_df: DataFrame, fall: float, rise: float) -> DataFrame:
    daily_window = Window.partitionBy(
        "symbol", period_start("time_end", DAY_MS)
    ).orderBy("time_end")
    lag_columns = {
        "previous_end": F.lag("time_end").over(daily_window),
        "previous_close": F.lag("tick_close").over(daily_window),
    }
    ratios_df = closes_df.withColumns(lag_columns).withColumn(
        "price_ratio", F.expr("tick_close / previous_close")
    )
    return ratios_df.filter(~F.col("price_ratio").between(fall, rise))


def alert_on_jumps(
    streams: StreamManager,
    bars: ArrivalStream,
    output: str,
    late: str,
    fall: float = 0.95,
    rise: float = 1.05,
) -> Table:
    """Append an alert when a bar closes below ``fall`` or above ``rise`` times the previous bar's close that day.

    Bars are emitted from the state store in event-time order, regardless of arrival order. Each micro-batch therefore
    needs only the last close per symbol from earlier batches, which is stored in a table next to the checkpoints.
    """
    spark = bars.rows.sparkSession
    alerts = Table(spark, output, ALERT_SCHEMA)
    last_closes = MaxByKeyTable(
        spark, f"{streams.checkpoints}/last-closes", _CLOSE_SCHEMA, ["symbol"]
    )

    def process_batch(batch: MicroBatch) -> None:
        # Commit alerts before updating the last closes, so a retried batch compares against the same values.
        if batch.is_new_to(alerts):
            alerts.append(
                _detect_price_jumps(last_closes.read().union(batch.rows), fall, rise),
                batch.marks,
            )
            compact_small_writes(alerts)
        last_closes.add(batch.rows)

    valid_df = bars.on_time(streams, late).filter(
        "symbol IS NOT NULL AND tick_close > 0"
    )
    closes_df = bars.watermarked(
        valid_df.select(*_CLOSE_SCHEMA.names, "save_date"), "time_end"
    )
    deduplicated_df = greatest_per_key(
        closes_df, [*BAR_KEY, EVENT_TIME], ["save_date", "tick_close"]
    )
    streams.for_each_batch(
        "price-jumps",
        deduplicated_df.select(*_CLOSE_SCHEMA.names),
        process_batch,
        cache=True,
    )
    return alerts
