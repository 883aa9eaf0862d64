"""Lifecycle management for a set of independent streaming queries."""

import json
import logging
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from marketbars.session import is_local, scoped_settings
from marketbars.sources import files
from marketbars.sources.table import ProgressMarkers, Table

POLL_SECONDS = 0.9
# Versions retained for a table that a stream repeatedly overwrites. Readers have this many micro-batches to finish.
KEPT_VERSIONS = 8

_WATCH_SECONDS = 30
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileSink:
    """The append-only output directory of a streaming query."""

    spark: SparkSession
    folder: str
    schema: StructType
    file_format: str

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        return self.spark.read.load(self.folder, self.file_format, self.schema)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch that may be replayed after a failure, so tables commit its ``marks`` together with its rows."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> ProgressMarkers:
        """The progress marker recording that a table has committed this batch."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not been committed to the table yet."""
        return table.mark(self.stream_id, -1) < self.number


def _get_state_partition_count(spark: SparkSession) -> int:
    """Cap state partitions at one per core in local mode: they are never coalesced, so more only add overhead."""
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


class StreamManager:
    """Manage independent streaming queries that share a checkpoint root and trigger settings.

    Each query tracks its own progress, and a failure, even at startup, leaves the others running. With ``once``,
    queries process the available data and stop; otherwise they trigger every ``poll_seconds``.
    """

    def __init__(
        self, checkpoints: str, once: bool = False, poll_seconds: float = POLL_SECONDS
    ) -> None:
        self.checkpoints = checkpoints
        self.once = once
        self.poll_seconds = poll_seconds
        self.queries: dict[str, StreamingQuery] = {}
        self.dropped_rows: dict[tuple[str, int], int] = {}
        self._failures: dict[str, Exception] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        """Await the queries on exit, and stop them if the ``with`` block or the wait is interrupted."""
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def to_files(
        self,
        name: str,
        df: DataFrame,
        output_dir: str,
        file_format: str = "parquet",
        *partition_by: str,
    ) -> FileSink:
        """Append a stream to a directory with exactly-once semantics. Readers see only committed batches."""
        self._start(
            name,
            df,
            df.writeStream.format(file_format)
            .partitionBy(*partition_by)
            .option("path", output_dir),
        )
        return FileSink(df.sparkSession, output_dir, df.schema, file_format)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[MicroBatch], None],
        cache: bool = False,
    ) -> None:
        """Call ``handler`` at least once per micro-batch. Set ``cache`` if it reads stateful output more than once."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = json.loads(
                files.read_bytes(df.sparkSession, f"{self.checkpoints}/{name}/metadata")
            )
            try:
                handler(
                    MicroBatch(
                        batch_df.persist() if cache else batch_df,
                        f"stream {metadata['id']}",
                        batch_id,
                    )
                )
            finally:
                batch_df.unpersist()

        self._start(name, df, df.writeStream.foreachBatch(process_batch))

    def settle(self) -> None:
        """Block until all queries terminate, recording failures for ``wait`` to raise."""
        for name, query in self.queries.items():
            try:
                while not query.awaitTermination(_WATCH_SECONDS):
                    self._report_dropped_rows()
            except PySparkException as error:
                self._failures[name] = error
        self._report_dropped_rows()

    def wait(self) -> None:
        """Block until all queries terminate, then raise any failures as an ``ExceptionGroup``."""
        self.settle()
        if self._failures:
            raise ExceptionGroup(
                f"failed streams: {', '.join(self._failures)}",
                list(self._failures.values()),
            )

    def stop(self) -> None:
        """Stop all queries. Restarting from the same checkpoints causes no data loss or duplicates."""
        for query in self.queries.values():
            query.stop()

    def _report_dropped_rows(self) -> None:
        """Record and log watermark drops per query and batch. These occur only if input violates its arrival order."""
        for name, query in self.queries.items():
            for progress in (
                json.loads(java_progress.json())
                for java_progress in query._jsq.recentProgress()
            ):
                num_dropped = sum(
                    operator["numRowsDroppedByWatermark"]
                    for operator in progress["stateOperators"]
                )
                if num_dropped and (name, progress["batchId"]) not in self.dropped_rows:
                    self.dropped_rows[name, progress["batchId"]] = num_dropped
                    _log.error(
                        "stream %s passed over %d rows that were stored out of arrival order",
                        name,
                        num_dropped,
                    )

    def _start(self, name: str, df: DataFrame, writer: DataStreamWriter) -> None:
        trigger_interval = f"{round(self.poll_seconds * 1_000)} milliseconds"
        writer = (
            writer.trigger(availableNow=True)
            if self.once
            else writer.trigger(processingTime=trigger_interval)
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoints}/{name}")
        writer = writer.queryName(f"{name}-{zlib.crc32(self.checkpoints.encode()):08x}")
        try:
            with scoped_settings(
                df.sparkSession,
                {
                    _SHUFFLE_PARTITIONS_KEY: str(
                        _get_state_partition_count(df.sparkSession)
                    )
                },
            ):
                self.queries[name] = writer.start()
        except (PySparkException, Py4JError) as error:
            _log.exception("stream %s could not start", name)
            self._failures[name] = error
