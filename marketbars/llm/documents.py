"""Shared helpers for corpus operators: table loading, deduplication by key, and text as byte buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sources.readers import get_table_path

Batches = Iterator[pa.RecordBatch]

# NumPy temporaries take about 20 times the size of the text, so limit how much text a task processes at once.
_SLICE_BYTES = 2 * 2**20
_BYTES_PER_ROW = 128
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(spark, data_dir, table))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other input columns cannot collide with operator columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and keep the row that sorts last for each key.

    Checks for duplicate keys first, to avoid shuffling the other columns when the keys are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(key).agg(F.max(F.struct("*")).alias("greatest")).select("greatest.*")
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches into non-empty slices of bounded size. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting the input batches with ``text_slices`` first.

    For long texts, Spark's default batches use far more memory in both the JVM and Python than processing a slice does.
    This function therefore lowers the session's Arrow batch byte limit, unless one is already set.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, int(3.5 * _SLICE_BYTES))
    return df.mapInArrow(lambda batches: func(text_slices(batches)), schema)


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a zero-copy Arrow binary array."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )
