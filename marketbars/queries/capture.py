"""Queries that run the live pipeline (frames to queues to tables) on the currently available data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.feeds import CRYPTO, FEEDS, OPTION, STOCK, Feed
from marketbars.functions.epoch import format_time
from marketbars.jobs.frame_audit import quarantine_frames
from marketbars.jobs.frame_replay import replay_quarantine
from marketbars.jobs.republish import republish
from marketbars.operators.messages import decode
from marketbars.queries._sandbox import format_for_display, create_temp_table
from marketbars.sources.readers import load, load_stream
from marketbars.sources.scratch import create_scratch_dir
from marketbars.streaming import capture, listener
from marketbars.streaming.runtime import StreamManager


def _run_capture(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    queue_dir = create_scratch_dir(spark)
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        capture.capture(
            streams,
            load_stream(spark, data_dir, "live_frames", spread=True),
            feed,
            queue_dir,
        )
    return format_for_display(capture.read_published_rows(spark, queue_dir, feed))


def _read_stored_events(spark: SparkSession, tables: str) -> DataFrame:
    """Read the three live tables and union them with a common schema."""
    normalized_tables = (
        load(spark, tables, feed.table).select(
            F.lit(feed.name).alias("feed"),
            F.lit(feed.table).alias("target_table"),
            F.col(feed.instrument).alias("instrument"),
            F.col(feed.event_ms).alias("event_ms"),
            F.col(feed.price).alias("price"),
            F.col(feed.quantity).cast("double").alias("quantity"),
            format_time("tdate").alias("tdate"),
            format_time("save_date").alias("save_date"),
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, normalized_tables)


def stream_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture live one-second stock bars and return the published rows."""
    return _run_capture(spark, data_dir, STOCK)


def stream_crypto_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture live one-minute crypto bars and return the published rows."""
    return _run_capture(spark, data_dir, CRYPTO)


def stream_option_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture live option trades, parse their contract symbols and return the published rows."""
    return _run_capture(spark, data_dir, OPTION)


def stream_queue_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the three queues into their tables and return the stored rows."""
    table_dir = create_scratch_dir(spark)
    messages = load_stream(spark, data_dir, "queue_messages", spread=True)
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        listener.start_listener(streams, lambda _feed: messages, table_dir)
    return _read_stored_events(spark, table_dir).drop("feed")


def stream_capture_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of the full live pipeline and summarize the tables per instrument.

    The first run stops with its stock rows still queued. The second must write them exactly once.
    """
    checkpoint_dir, queue_dir, table_dir = (create_scratch_dir(spark) for _ in range(3))
    frames = load_stream(spark, data_dir, "live_frames", spread=True)
    with StreamManager(checkpoint_dir, once=True) as streams:
        capture.capture(streams, frames, STOCK, queue_dir)
    with StreamManager(checkpoint_dir, once=True) as streams:
        listener.capture_to_tables(streams, frames, queue_dir, table_dir)
    events_by_instrument = _read_stored_events(spark, table_dir).groupBy(
        "feed", "instrument"
    )
    return events_by_instrument.agg(
        F.count("*").alias("row_count"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feeds for keys that the capture would drop and return the schema drift table."""
    frames = load_stream(spark, data_dir, "live_frames", spread=True)
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        drift_table = capture.track_schema_drift(
            streams, frames, create_scratch_dir(spark)
        )
    return drift_table.read()


def frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored frame as accepted, a status message or rejected, and quarantine the rejected frames."""
    return quarantine_frames(
        load(spark, data_dir, "live_frames", spread=True), create_temp_table(spark)
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the feeds, then publish and return the valid messages from quarantined frames."""
    queue_dir = create_scratch_dir(spark)
    frames = load_stream(spark, data_dir, "live_frames", spread=True)
    with StreamManager(create_scratch_dir(spark), once=True) as streams:
        for feed in FEEDS:
            capture.capture(streams, frames, feed, queue_dir)
    quarantined = reduce(
        DataFrame.union,
        (capture.read_quarantined_frames(spark, queue_dir, feed) for feed in FEEDS),
    )
    return replay_quarantine(quarantined, queue_dir, create_temp_table(spark))


def queue_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending queue messages that the listener will reject, with the rejection reason."""
    messages = load(spark, data_dir, "queue_messages", spread=True)
    return reduce(DataFrame.union, (decode(messages, feed)[1] for feed in FEEDS))


def queue_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three live tables into new queues and report on the published messages."""
    queue_dir = create_scratch_dir(spark)
    return reduce(
        DataFrame.union,
        (
            republish(load(spark, data_dir, feed.table), feed, queue_dir)
            for feed in FEEDS
        ),
    )
