"""Streaming tables derived from option trades.

Each job appends to the Parquet directory ``output`` with exactly-once semantics and evicts state by watermark.
"""

from pyspark.sql import functions as F

from marketbars.functions.epoch import SECOND_MS, period_start
from marketbars.functions.option_symbols import premium
from marketbars.operators import ohlc
from marketbars.operators.versions import TRADE_KEY
from marketbars.session import scoped_settings
from marketbars.streaming.arrivals import EVENT_TIME, ArrivalStream
from marketbars.streaming.runtime import FileSink, StreamManager

# Number of salt buckets per key. The salt is stored in state, so this must not change for an existing checkpoint.
SALT_BUCKETS = 4
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def store_distinct_trades(
    streams: StreamManager,
    trades: ArrivalStream,
    output: str,
    late: str,
    shares: int = 1,
) -> FileSink:
    """Deduplicate trades, writing each one as soon as it first arrives.

    The deduplication key is the whole trade, so a hot underlying causes no skew. For feeds that heavily duplicate
    individual trades, ``shares`` > 1 first deduplicates within that many salt buckets, at the cost of twice the state.
    """
    trades_df = trades.watermarked(
        trades.on_time(streams, late).select(*TRADE_KEY), "trade_time"
    )
    if shares > 1:
        trades_df = (
            trades_df.withColumn("share", F.spark_partition_id() % shares)
            .dropDuplicates()
            .drop("share")
        )
    return streams.to_files(
        "distinct-trades", trades_df.dropDuplicates().drop(EVENT_TIME), output
    )


def build_trade_bars(
    streams: StreamManager, trades: ArrivalStream, output: str, late: str
) -> FileSink:
    """Aggregate trades into one-minute bars per contract, writing each bar once the watermark passes its window."""
    valid_df = ohlc.filter_valid_trades(trades.on_time(streams, late))
    bars_df = (
        trades.watermarked(
            valid_df.select("symbol", "trade_time", "sequence", "price", "trade_size"),
            "trade_time",
        )
        .groupBy("symbol", F.window(EVENT_TIME, "1 minute"))
        .agg(*ohlc.trade_aggregates())
        .withColumn("time_beg", F.unix_millis("window.start"))
        .drop("window")
    )
    return streams.to_files("trade-bars", ohlc.with_minute_end(bars_df), output)


def detect_sweeps(
    streams: StreamManager,
    trades: ArrivalStream,
    output: str,
    late: str,
    pause_ms: int = SECOND_MS,
    min_exchanges: int = 3,
) -> FileSink:
    """Sessionize trades per contract with a ``pause_ms`` gap and write sessions spanning at least ``min_exchanges``.

    Sessions are pre-merged within each input partition, so a hot contract shuffles sessions rather than raw trades.
    """
    valid_df = ohlc.filter_valid_trades(trades.on_time(streams, late))
    # Timestamps are whole milliseconds, so subtract 0.5 ms to make a gap of exactly pause_ms close the session.
    gap_duration = f"{pause_ms * 1_000 - 500} microseconds"
    sessions_df = (
        trades.watermarked(
            valid_df.select("symbol", "trade_time", "exch_id", "price", "trade_size"),
            "trade_time",
        )
        .groupBy("symbol", F.session_window(EVENT_TIME, gap_duration))
        .agg(
            F.min("trade_time").alias("start_ms"),
            F.max("trade_time").alias("end_ms"),
            F.count("*").alias("trades"),
            F.size(F.collect_set("exch_id")).cast("long").alias("exchanges"),
            F.sum("trade_size").alias("volume"),
            F.sum(premium()).alias("premium"),
        )
    )
    sweeps_df = sessions_df.filter(F.col("exchanges") >= min_exchanges).drop(
        "session_window"
    )
    with scoped_settings(sweeps_df.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        return streams.to_files("sweeps", sweeps_df, output)


def join_recent_bars(
    streams: StreamManager,
    trades: ArrivalStream,
    bars: ArrivalStream,
    output: str,
    late: str,
    lookback_ms: int = 10 * SECOND_MS,
    shares: int = SALT_BUCKETS,
) -> FileSink:
    """Left join each trade to its underlying's bars that ended in the ``lookback_ms`` up to the trade time.

    The join key includes a time bucket of that length, and each bar is replicated to its own bucket and the next.
    This limits the bars scanned in state per trade and rotates each underlying across tasks. A live micro-batch spans
    only one or two time buckets, so trades are also salted into ``shares`` buckets, with bars replicated to each.
    """
    trade_columns = ["symbol", "trade_time", "sequence", "price", "trade_size"]
    trades_df = (
        trades.on_time(streams, late)
        .selectExpr(*trade_columns, "underlying_symbol AS underlying")
        .withColumn("slot", period_start("trade_time", lookback_ms))
        .withColumn(
            "share", F.pmod(F.hash(*trade_columns, F.spark_partition_id()), shares)
        )
    )
    bar_bucket = period_start("bar_end", lookback_ms)
    bars_df = (
        bars.on_time(streams, late)
        .selectExpr(
            "symbol AS underlying",
            "time_end AS bar_end",
            "tick_close AS bar_close",
            "tick_volume AS bar_volume",
        )
        .withColumn("slot", F.explode(F.array(bar_bucket, bar_bucket + lookback_ms)))
        .withColumn("share", F.explode(F.lit(list(range(shares)))))
    )
    join_condition = f"""trade.underlying = bar.underlying AND trade.slot = bar.slot AND trade.share = bar.share
                  AND bar.{EVENT_TIME} > trade.{EVENT_TIME} - INTERVAL {lookback_ms} MILLISECONDS
                  AND bar.{EVENT_TIME} <= trade.{EVENT_TIME}"""
    joined_df = (
        trades.watermarked(trades_df, "trade_time")
        .alias("trade")
        .join(
            bars.watermarked(bars_df, "bar_end").alias("bar"),
            F.expr(join_condition),
            "left",
        )
        .select(*trade_columns, "bar_end", "bar_close", "bar_volume")
    )
    return streams.to_files("trades-with-bars", joined_df, output)
