"""The queue listener and the end-to-end streaming pipeline from feeds to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketbars.feeds import FEEDS, Feed
from marketbars.operators.messages import decode
from marketbars.sources.queues import queue_folder, subscribe
from marketbars.streaming.capture import capture
from marketbars.streaming.runtime import StreamManager


def get_quarantine_dir(tables_dir: str, feed: Feed) -> str:
    """Return the directory where the listener writes a feed's rejected messages."""
    return f"{tables_dir}/quarantine/{feed.table}"


def start_listener(
    streams: StreamManager, get_messages: Callable[[Feed], DataFrame], tables_dir: str
) -> None:
    """Append each feed's queue messages to its Parquet table under ``tables_dir``.

    ``get_messages`` returns a feed's stream of ``queue_name`` and ``body``. Each table has its own query, so a
    failure in one does not block the others.
    """
    for feed in FEEDS:
        valid_df, rejected_df = decode(get_messages(feed), feed)
        streams.to_files(f"store-{feed.table}", valid_df, f"{tables_dir}/{feed.table}")
        streams.to_files(
            f"quarantine-{feed.table}",
            rejected_df,
            get_quarantine_dir(tables_dir, feed),
        )


def capture_to_tables(
    streams: StreamManager, frames_df: DataFrame, queues_dir: str, tables_dir: str
) -> None:
    """Start the three capture jobs and the listener. In run-once mode, the listener starts after capture finishes."""
    for feed in FEEDS:
        capture(streams, frames_df, feed, queues_dir)
    if streams.once:
        streams.settle()
    start_listener(
        streams,
        lambda feed: subscribe(frames_df.sparkSession, queue_folder(queues_dir, feed)),
        tables_dir,
    )
