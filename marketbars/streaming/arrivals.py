"""Late data handling and watermarks for live tables read in arrival order.

A row is late if it was saved too long after its event time. This depends only on the row, never on micro-batch
boundaries, and late rows are written to a separate table instead of being dropped by the watermark. The watermark
lags arrival time by the same allowed lateness, so it cannot advance past an on-time row.

This guarantee requires that no micro-batch leaves earlier rows unread. A live table's files overlap in arrival time,
so limiting the files per batch would break it. ``open_arrival_streams`` therefore first repartitions the rows and
heartbeats into files ordered by arrival time.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.feeds import Feed
from marketbars.functions import ColumnOrName
from marketbars.functions.epoch import (
    CALENDAR,
    MINUTE_MS,
    SECOND_MS,
    epoch_ms,
    epoch_us,
)
from marketbars.schemas import LONG, struct
from marketbars.sources import files
from marketbars.sources.readers import read_stream
from marketbars.streaming.handover import OrderedFileSink
from marketbars.streaming.runtime import StreamManager

MAX_DELAY_MS = 10 * MINUTE_MS
EVENT_TIME = "event_time"
# Tolerance for rows that are out of arrival order.
_MAX_OUT_OF_ORDER_MS = 5 * SECOND_MS


def send_heartbeat(spark: SparkSession, checkpoint_dir: str, clock_ms: int) -> None:
    """Signal to the streams under ``checkpoint_dir`` that their tables contain every row saved before ``clock_ms``.

    No rows arrive while the market is closed, so without a heartbeat the final windows would stay open until the next
    session. A heartbeat takes effect only after the preceding rows are read, so it is safe to send during a backlog.
    """
    path = f"{checkpoint_dir}/heartbeats/{clock_ms}.txt"
    if not files.exists(spark, path):
        files.write_text_atomically(spark, path, str(clock_ms))


def read_heartbeats(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the heartbeats under ``checkpoint_dir`` as a stream with a ``clock_ms`` column."""
    files.make_folder(spark, f"{checkpoint_dir}/heartbeats")
    return spark.readStream.text(f"{checkpoint_dir}/heartbeats").selectExpr(
        "bigint(value) AS clock_ms"
    )


@dataclass(frozen=True)
class ArrivalStream:
    """A feed's ``rows`` streamed in arrival order, with ``heartbeats`` that advance the watermark while it is idle."""

    feed: Feed
    rows: DataFrame
    heartbeats: DataFrame
    max_delay_ms: int = MAX_DELAY_MS

    def _is_on_time(self) -> Column:
        """Check that a row arrived within the allowed lateness. Null or out-of-range timestamps count as late."""
        event_ms = F.col(self.feed.event_ms)
        deadline_us = F.when(
            CALENDAR.holds(event_ms), (event_ms + self.max_delay_ms) * 1_000
        )
        return (epoch_us("save_date") <= deadline_us).eqNullSafe(True)

    def on_time(self, streams: StreamManager, late_dir: str) -> DataFrame:
        """Return the on-time rows and append late rows to a table under ``late_dir``."""
        late_df = self.rows.filter(~self._is_on_time())
        streams.to_files(
            f"late-{self.feed.table}", late_df, f"{late_dir}/{self.feed.table}"
        )
        return self.rows.filter(self._is_on_time())

    def watermarked(self, rows: DataFrame, event_ms: ColumnOrName) -> DataFrame:
        """Add a watermarked ``event_time`` column to ``rows``, which must be derived from the on-time rows.

        Spark uses the minimum of a query's watermarks, so a second watermark on arrival time prevents a
        future-dated row from closing windows early.
        """
        watermark_delay = f"{self.max_delay_ms + _MAX_OUT_OF_ORDER_MS} milliseconds"
        heartbeats_df = self.heartbeats.select(
            F.timestamp_millis("clock_ms").alias(EVENT_TIME)
        )
        events_df = rows.select(
            F.timestamp_millis(event_ms).alias(EVENT_TIME),
            F.struct(*rows.columns).alias("row"),
        )
        arrivals_df = self.rows.select(
            F.timestamp_millis(epoch_ms("save_date")).alias(EVENT_TIME)
        )
        watermarked_events_df, watermarked_arrivals_df = (
            df.unionByName(heartbeats_df, allowMissingColumns=True).withWatermark(
                EVENT_TIME, watermark_delay
            )
            for df in (events_df, arrivals_df)
        )
        # Drop timestamp-only rows with a generator, since a filter would be pushed down below the watermarks.
        data_columns = F.inline(F.when(F.isnotnull("row"), F.array("row")))
        return watermarked_events_df.unionByName(
            watermarked_arrivals_df, allowMissingColumns=True
        ).select(data_columns, EVENT_TIME)


def _write_in_arrival_order(rows: DataFrame, folder: str) -> None:
    """Write rows and heartbeats range-partitioned by arrival time, preserving the input file count."""
    arrival_ms = F.coalesce("clock_ms", epoch_ms("save_date"))
    num_files = max(rows.select(F.count_distinct("origin")).first()[0], 1)
    rows.drop("origin").repartitionByRange(
        num_files, arrival_ms, F.spark_partition_id()
    ).write.parquet(folder)


def _route_through_staging(
    streams: StreamManager, source: ArrivalStream, folder: str, max_files: int | None
) -> ArrivalStream:
    spark = source.rows.sparkSession
    feed = source.feed
    staging_sink = OrderedFileSink(spark, folder)
    with_origin_df = source.rows.withColumn("origin", F.input_file_name())
    streams.for_each_batch(
        f"inbox-{feed.table}",
        with_origin_df.unionByName(source.heartbeats, allowMissingColumns=True),
        lambda batch: staging_sink.add(
            batch, partial(_write_in_arrival_order, batch.rows)
        ),
    )
    ordered_df = read_stream(
        spark, folder, struct(feed.schema, clock_ms=LONG), max_files=max_files
    )
    heartbeats_df = ordered_df.filter("clock_ms IS NOT NULL").select("clock_ms")
    return ArrivalStream(
        feed, ordered_df.filter("clock_ms IS NULL").drop("clock_ms"), heartbeats_df
    )


def open_arrival_streams(
    streams: StreamManager,
    spark: SparkSession,
    table_paths: Mapping[Feed, str],
    max_files: int | None = None,
) -> list[ArrivalStream]:
    """Open the live tables at ``table_paths`` as input streams for a watermarked job.

    With ``max_files``, each micro-batch reads about that many files' worth of rows, oldest first, through a staging
    directory next to the checkpoints. Once a job uses staging it always does, with or without a limit. A job started
    without staging cannot be limited later, because its checkpoints refer to the source tables' files.
    """
    heartbeats_df = read_heartbeats(spark, streams.checkpoints)
    arrival_streams = [
        ArrivalStream(feed, read_stream(spark, path, feed.schema), heartbeats_df)
        for feed, path in table_paths.items()
    ]
    staging_dir = f"{streams.checkpoints}/inbox"
    uncapped_marker = f"{streams.checkpoints}/uncapped"
    if max_files is None and not files.exists(spark, staging_dir):
        files.make_folder(spark, uncapped_marker)
        return arrival_streams
    if files.exists(spark, uncapped_marker):
        raise ValueError(
            f"the job of {streams.checkpoints} began without a cap on its files, so it cannot get one"
        )
    arrival_streams = [
        _route_through_staging(
            streams, source, f"{staging_dir}/{source.feed.table}", max_files
        )
        for source in arrival_streams
    ]
    if streams.once:
        streams.wait()
    return arrival_streams
