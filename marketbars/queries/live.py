"""Output tables of the streaming jobs, rebuilt by replaying stored bars and trades through those jobs."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.feeds import FEEDS, OPTION, STOCK, Feed
from marketbars.functions.epoch import utc_date
from marketbars.sources.readers import load, load_stream
from marketbars.sources.scratch import create_scratch_dir
from marketbars.streaming import bars, trades, upserts
from marketbars.streaming.archive import archive_feed
from marketbars.streaming.replay import replay
from marketbars.streaming.runtime import StreamManager


def _replayed(
    spark: SparkSession, data_dir: str, job: Callable, *feeds: Feed
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    return replay(
        spark,
        data_dir,
        feeds,
        partial(job, output=f"{scratch_dir}/output", late=f"{scratch_dir}/late"),
    )


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered option trades and store the result."""
    return _replayed(spark, data_dir, trades.store_distinct_trades, OPTION)


def stream_option_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute bars per contract as trades arrive."""
    return _replayed(spark, data_dir, trades.build_trade_bars, OPTION)


def stream_option_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sweeps: bursts of trades in one contract across three or more exchanges."""
    return _replayed(spark, data_dir, trades.detect_sweeps, OPTION)


def stream_trade_bar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join option trades with their underlying's bars from the preceding ten seconds."""
    return _replayed(spark, data_dir, trades.join_recent_bars, OPTION, STOCK)


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up live second bars into minute bars, applying corrections."""
    return _replayed(spark, data_dir, bars.roll_up_minutes, STOCK)


def stream_industry_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume per industry over a sliding five-minute window."""
    job = partial(
        bars.track_industry_volume, companies=load(spark, data_dir, "companies")
    )
    return _replayed(spark, data_dir, job, STOCK)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a stock's price moves more than 5% between consecutive bars."""
    return _replayed(spark, data_dir, bars.alert_on_jumps, STOCK)


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live second bars so that corrections replace earlier versions."""
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        table = upserts.upsert_current_bars(
            streams,
            load_stream(spark, data_dir, STOCK.table),
            create_scratch_dir(spark),
        )
    return table.read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest price of every stock, crypto pair and option contract."""
    sources = {feed: load_stream(spark, data_dir, feed.table) for feed in FEEDS}
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        table = upserts.upsert_latest_prices(
            streams, sources, create_scratch_dir(spark)
        )
    return table.read().drop("save_date")


def live_table_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the three live tables as sorted daily files and return row counts per table and day."""
    archive_dir = create_scratch_dir(spark)
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        tables = {
            feed: archive_feed(
                streams, load_stream(spark, data_dir, feed.table), feed, archive_dir
            )
            for feed in FEEDS
        }
    event_date_dfs = (
        table.read().select(
            F.lit(feed.table).alias("source_table"),
            utc_date(feed.event_ms).alias("event_date"),
        )
        for feed, table in tables.items()
    )
    return (
        reduce(DataFrame.union, event_date_dfs)
        .groupBy("source_table", "event_date")
        .agg(F.count("*").alias("row_count"))
    )
