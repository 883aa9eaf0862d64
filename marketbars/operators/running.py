"""Running sums, row numbering and lag over sequences of any length.

A plain window sorts all rows of a key in one task. Here each sequence is split into *chunks*, identified by a
``chunk`` column that is non-decreasing in the sort order. Windows run within chunks, and the values carried over
from earlier chunks are computed from one summary row per chunk. Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.sources.scratch import checkpoint

CHUNK = "chunk"


def assign_range_chunks(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows on ``order_by`` into chunks of roughly equal size, regardless of value distribution.

    The range bounds are sampled, so the result is checkpointed to ensure all readers and retries see the same chunks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(CHUNK, F.spark_partition_id())
    )


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop null keys up front. A join would infer this filter on one side only, which would prevent shuffle reuse."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in [*keys, CHUNK]))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its total for the key as ``<name>_total``."""
    df = _drop_null_keys(df, keys)
    measures = {
        name: F.coalesce(measure, F.lit(0)) for name, measure in measures.items()
    }
    chunk_sums = df.groupBy(*keys, CHUNK).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    chunk_window = Window.partitionBy(*keys).orderBy(CHUNK)
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_offsets = chunk_sums.select(
        *keys,
        CHUNK,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )
    running_window = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return df.join(chunk_offsets, [*keys, CHUNK]).withColumns(running_sums)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``; it is null for the first row of each key."""
    df = _drop_null_keys(df, keys)
    payload = F.struct(*columns)
    last_rows = df.groupBy(*keys, CHUNK).agg(
        F.max_by(payload, F.struct(*order_by)).alias("previous")
    )
    boundary_rows = last_rows.withColumn(
        "previous", F.lag("previous").over(Window.partitionBy(*keys).orderBy(CHUNK))
    )
    lag_in_chunk = F.lag(payload).over(
        Window.partitionBy(*keys, CHUNK).orderBy(*order_by)
    )
    return df.join(boundary_rows, [*keys, CHUNK]).withColumn(
        "previous", F.coalesce(lag_in_chunk, "previous")
    )
