"""Ingest raw, newline-delimited feed frames into the landing table that the capture jobs read."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.feeds import Feed
from marketbars.operators.vendor_bars import load_time
from marketbars.schemas import FRAME, STRING, struct
from marketbars.sources.readers import read_stream
from marketbars.sources.table import ProgressMarkers
from marketbars.streaming.handover import OrderedFileSink
from marketbars.streaming.runtime import FileSink, StreamManager

_NEXT_ID_MARKER = "next frame id"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33
_MAX_PARTITIONS = 2**20


def land_frames(
    streams: StreamManager,
    spark: SparkSession,
    source_dirs: Mapping[Feed, str],
    output: str,
    max_files: int | None = None,
) -> FileSink:
    """Append every non-empty line of each feed's text files, unchanged, to a Parquet directory of frames.

    ``received_at`` is the ingestion time. IDs are unique but not consecutive: they are interleaved across partitions,
    starting after the previous batch's highest ID. The next ID is stored with the output rather than the checkpoint.
    """
    sink = OrderedFileSink(spark, output)

    def write_frames(lines_df: DataFrame, staging_dir: str) -> ProgressMarkers:
        first_id = sink.ledger.mark(_NEXT_ID_MARKER, 0)
        row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
        frame_id = row_index * _MAX_PARTITIONS + F.spark_partition_id() + first_id
        lines_df.withColumns({"frame_id": frame_id, "received_at": load_time()}).select(
            *FRAME.names
        ).write.parquet(staging_dir)
        next_id = (
            spark.read.schema(FRAME)
            .parquet(staging_dir)
            .select(F.max("frame_id") + 1)
            .first()[0]
        )
        return {_NEXT_ID_MARKER: next_id or first_id}

    feed_dfs = (
        read_stream(
            spark, source_dir, struct(raw=STRING), "text", max_files
        ).withColumn("feed", F.lit(feed.name))
        for feed, source_dir in source_dirs.items()
    )
    lines_df = reduce(DataFrame.union, feed_dfs).filter("raw <> ''")
    streams.for_each_batch(
        "land-frames",
        lines_df,
        lambda batch: sink.add(batch, partial(write_frames, batch.rows)),
    )
    return FileSink(spark, output, FRAME, "parquet")
