"""Replay stored tables through a streaming job, to rebuild its output or test it on historical data."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketbars.feeds import Feed
from marketbars.functions.epoch import CALENDAR, DAY_MS, start_ms
from marketbars.session import get_unified_memory_bytes
from marketbars.sources import files
from marketbars.sources.readers import load, load_stream, get_table_path, read_stream
from marketbars.sources.scratch import get_shared_dir
from marketbars.sources.table import Table
from marketbars.streaming.arrivals import ArrivalStream, read_heartbeats, send_heartbeat
from marketbars.streaming.handover import publish_staged_files
from marketbars.streaming.runtime import FileSink, StreamManager

# Memory budget per on-disk byte of a batch. State is evicted only between batches, so batch size bounds state size.
_MEMORY_PER_BYTE = 50
_END_OF_TIME_MS = start_ms(CALENDAR.last) + 2 * DAY_MS


def _deliver_batches(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    num_batches: int,
    work_dir: str,
) -> Iterator[list[DataFrame]]:
    """Split each table by arrival time into batches of one file per core, and publish one batch per iteration."""
    parallelism = spark.sparkContext.defaultParallelism
    for feed in feeds:
        partitioned_df = load(spark, data_dir, feed.table).repartitionByRange(
            num_batches * parallelism, "save_date", feed.instrument
        )
        partitioned_df.write.parquet(f"{work_dir}/waiting/{feed.table}")
    for _ in range(num_batches):
        for feed in feeds:
            publish_staged_files(
                spark,
                f"{work_dir}/waiting/{feed.table}",
                f"{work_dir}/{feed.table}",
                parallelism,
            )
        yield [
            read_stream(spark, f"{work_dir}/{feed.table}", feed.schema)
            for feed in feeds
        ]


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    job: Callable[..., FileSink | Table],
    batches: int | None = None,
) -> DataFrame:
    """Run ``job(streams, *arrival_streams)`` over the stored tables of ``feeds`` in arrival order and return its output.

    By default, the number of ``batches`` is derived from the table sizes. Plain files that fit in one batch are
    read in place. A final heartbeat closes all remaining windows.
    """
    table_paths = [get_table_path(spark, data_dir, feed.table) for feed in feeds]
    if batches is None:
        total_bytes = sum(files.size(spark, path) for path in table_paths)
        batches = max(
            math.ceil(total_bytes * _MEMORY_PER_BYTE / get_unified_memory_bytes(spark)),
            1,
        )
    with files.short_lived_folder(spark, get_shared_dir(spark)) as temp_dir:
        if batches == 1 and not any(Table.exists(spark, path) for path in table_paths):
            batch_inputs = [
                [load_stream(spark, data_dir, feed.table) for feed in feeds]
            ]
        else:
            batch_inputs = _deliver_batches(
                spark, data_dir, feeds, batches, f"{temp_dir}/slices"
            )
        heartbeats_df = read_heartbeats(spark, temp_dir)
        for batch_number, feed_dfs in enumerate(batch_inputs, start=1):
            if batch_number == batches:
                send_heartbeat(spark, temp_dir, _END_OF_TIME_MS)
            arrival_streams = [
                ArrivalStream(feed, df, heartbeats_df)
                for feed, df in zip(feeds, feed_dfs, strict=True)
            ]
            with StreamManager(temp_dir, once=True) as streams:
                sink = job(streams, *arrival_streams)
    return sink.read()
