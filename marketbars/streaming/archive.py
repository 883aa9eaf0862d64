"""Archive live tables. The listener writes a small file every second, which suits streaming but not analytics."""

from pyspark.sql import DataFrame

from marketbars.feeds import Feed
from marketbars.functions.epoch import DAY_MS
from marketbars.sources.compaction import compact_small_writes
from marketbars.sources.table import TableLayout, Table
from marketbars.streaming.runtime import MicroBatch, StreamManager


def archive_feed(
    streams: StreamManager, df: DataFrame, feed: Feed, data_dir: str
) -> Table:
    """Copy a feed's live rows to ``data_dir`` exactly once, partitioned by day and sorted by instrument and time."""
    daily_layout = TableLayout(
        {"day": f"{feed.event_ms} DIV {DAY_MS}"}, [feed.instrument, feed.event_ms]
    )
    table = Table(
        df.sparkSession, f"{data_dir}/{feed.table}", feed.schema, daily_layout
    )

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.append(batch.rows, batch.marks)
            compact_small_writes(table)

    streams.for_each_batch(f"archive-{feed.table}", df, append_batch)
    return table
