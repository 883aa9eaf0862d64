"""Publish files to a directory so that a downstream query reads them in order and exactly once.

Spark's built-in file sink cannot order the files within a micro-batch or carry a counter across batches.
"""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from marketbars.schemas import struct
from marketbars.sources import files
from marketbars.sources.table import ProgressMarkers, Table
from marketbars.streaming.runtime import MicroBatch


def publish_staged_files(
    spark: SparkSession, staging_dir: str, output_dir: str, max_files: int | None = None
) -> None:
    """Move the files of a completed write, or the first ``max_files`` of them, to ``output_dir`` in partition order.

    The file stream source orders by modification time, so files are given strictly increasing timestamps.
    """
    files.make_folder(spark, output_dir)
    for name in sorted(
        files.iter_children(spark, staging_dir), key=lambda name: (len(name), name)
    )[:max_files]:
        time.sleep(0.001)
        files.set_modified(spark, f"{staging_dir}/{name}", time.time_ns() // 10**6)
        files.move(spark, f"{staging_dir}/{name}", f"{output_dir}/{name}")


class OrderedFileSink:
    """A single-writer directory sink. Its commit log, ``ledger``, records the last batch and its staging directory."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark, self._folder = spark, output_dir
        self.ledger = Table(spark, f"{output_dir}/_ledger", struct())
        files.make_folder(spark, output_dir)

    def add(
        self, batch: MicroBatch, write_batch: Callable[[str], ProgressMarkers | None]
    ) -> None:
        """Stage a new batch's files with ``write_batch`` and publish them, first completing any interrupted publish.

        Progress markers returned by ``write_batch`` are stored in the commit log.
        """
        if pending_dir := self.ledger.mark("draft"):
            publish_staged_files(
                self._spark, f"{self._folder}/{pending_dir}", self._folder
            )
        if batch.is_new_to(self.ledger):
            staging_dir = f"_drafts/{uuid.uuid4().hex}"
            markers = write_batch(f"{self._folder}/{staging_dir}") or {}
            self.ledger.commit(marks={**markers, **batch.marks, "draft": staging_dir})
            publish_staged_files(
                self._spark, f"{self._folder}/{staging_dir}", self._folder
            )
            files.remove_owned_path(self._spark, f"{self._folder}/{staging_dir}")
