"""Compact the small files produced by appends into fewer, sorted files."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketbars.functions import literally_named
from marketbars.session import bind_to_new_session
from marketbars.sources import files
from marketbars.sources.table import ADOPTED, PartitionPaths, Table

_HOLD_PREFIX = "compaction held by "
_TARGET_FILE_BYTES = 128 * 2**20
# Folders below this size are always worth merging. Also the minimum input size per task.
_SMALL_WRITE_BYTES = 2**20
_SMALL_WRITES_PER_MERGE = 16
_log = logging.getLogger(__name__)


class CompactionHeldError(RuntimeError):
    """Raised when compaction is requested while a job has a hold on it."""


class RowMismatchError(RuntimeError):
    """Raised when a rewrite does not preserve every row. The rewrite is not committed."""


def _row_hash(df: DataFrame) -> Column:
    columns = list(map(literally_named, df.columns))
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _build_checksum_aggregates(row_hash: Column, sign: Column) -> list[Column]:
    # Use two 16-bit slices of the hash so the sums do not overflow, even with trillions of identical rows.
    components = {
        "rows": 1,
        "low": row_hash.bitwiseAND(65535),
        "high": F.shiftright(row_hash, 48),
    }
    return [
        F.coalesce(F.sum(sign * component), F.lit(0)).alias(name)
        for name, component in components.items()
    ]


def with_checksums(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation that collects checksums for ``verify_rows_match`` during its first write.

    That write must not shuffle, since sampling and retried map tasks would double-count rows. It uses a separate
    session: after an observation, Spark 4.1 cannot serialize the session or the fitted classifiers that reference it.
    """
    observation = Observation()
    return (
        bind_to_new_session(df).observe(
            observation, *_build_checksum_aggregates(_row_hash(df), F.lit(1))
        ),
        observation,
    )


def verify_rows_match(
    source_df: DataFrame,
    target_df: DataFrame,
    checksums: Mapping[str, int] | None = None,
) -> None:
    """Raise unless both DataFrames have the same rows, including duplicates, based on row counts and hash sums.

    If its ``checksums`` are provided, ``source_df`` is not scanned again.
    """
    row_hash = _row_hash(source_df).alias("row_hash")
    signed_df = target_df.select(F.lit(-1).alias("sign"), row_hash)
    if not checksums:
        signed_df = source_df.select(F.lit(1).alias("sign"), row_hash).union(signed_df)
    sums = (
        signed_df.select(*_build_checksum_aggregates(F.col("row_hash"), F.col("sign")))
        .first()
        .asDict()
    )
    count_diff, *hash_diffs = (
        total + checksums[name] if checksums else total for name, total in sums.items()
    )
    if count_diff or any(hash_diffs):
        raise RowMismatchError(
            f"the rewritten files differ from the original ones ({count_diff} rows fewer)"
        )


def _select_merge_candidates(sizes: Mapping[str, int]) -> list[str]:
    """Select as many of the smallest folders as possible such that their total size is at least twice the largest.

    Merging only these keeps write amplification logarithmic.
    """
    folders = sorted(sizes, key=sizes.get)
    total_bytes = sum(sizes.values())
    while folders and 2 * sizes[folders[-1]] > max(total_bytes, _SMALL_WRITE_BYTES):
        total_bytes -= sizes[folders.pop()]
    return folders


def _find_folders_to_compact(
    table: Table, recent_only: bool, min_folders: int
) -> tuple[PartitionPaths, int]:
    """Return the folders to compact, grouped by partition, and their total size in bytes."""
    candidates = table.version.folders
    if recent_only:
        candidates = {
            partition: [name for name in names if "/" not in name]
            for partition, names in candidates.items()
        }
    if recent_only or ADOPTED not in candidates:
        candidates = {
            partition: names
            for partition, names in candidates.items()
            if len(names) >= min_folders
        }
    sizes = files.sizes(table.spark, table.paths(candidates)) if candidates else {}
    if recent_only:
        candidates = {
            partition: _select_merge_candidates(
                {
                    name: sizes[table.path(partition, name)]
                    for name in candidates[partition]
                }
            )
            for partition in candidates
        }
        candidates = {
            partition: names
            for partition, names in candidates.items()
            if len(names) >= min_folders
        }
    return candidates, sum(map(sizes.get, table.paths(candidates)))


def compact(table: Table, recent_only: bool = False, min_folders: int = 2) -> list[str]:
    """Compact partitions with at least ``min_folders`` folders, rewrite adopted files into the table layout, and return
    the rewritten partitions.

    ``recent_only`` skips large folders, adopted files and files retained by a partial rewrite, which suits
    compaction during a load. New files are verified against the originals before the commit. If a compaction
    hold is active, this only logs a warning.
    """
    if owners := list_hold_owners(table):
        _log.warning(
            "%s is not compacted, since it is held by: %s",
            table.location,
            ", ".join(owners),
        )
        return []
    source_folders, total_bytes = _find_folders_to_compact(
        table, recent_only, min_folders
    )
    if source_folders:
        parallelism = table.spark.sparkContext.defaultParallelism
        source_df = table.read_folders(source_folders)
        staged_folders = table.stage(
            source_df,
            ranges=max(
                total_bytes // _TARGET_FILE_BYTES,
                min(total_bytes // _SMALL_WRITE_BYTES, parallelism),
                1,
            ),
        )
        verify_rows_match(source_df, table.read_folders(staged_folders))
        table.commit(added=staged_folders, removed=source_folders)
    return sorted(source_folders)


def compact_small_writes(table: Table) -> None:
    """Compact a table's recent small writes once enough have accumulated."""
    compact(table, recent_only=True, min_folders=_SMALL_WRITES_PER_MERGE)


def list_hold_owners(table: Table) -> list[str]:
    """Return the names of the jobs with a compaction hold on the table."""
    return sorted(
        name.removeprefix(_HOLD_PREFIX)
        for name in table.version.marks
        if name.startswith(_HOLD_PREFIX)
    )


def release_hold(table: Table, owner: str) -> None:
    """Release the compaction hold for ``owner``, leaving other holds in place."""
    table.commit(marks={_HOLD_PREFIX + owner: None})


@contextmanager
def compaction_held(table: Table, owner: str) -> Iterator[None]:
    """Prevent any process from starting compaction on the table while the context is active.

    If the process is killed, the hold persists until it is released manually or the ``owner`` job reruns and takes it
    over. A run never releases a hold acquired by another run.
    """
    run_id = uuid.uuid4().hex
    table.refresh()
    table.commit(marks={_HOLD_PREFIX + owner: run_id})
    try:
        yield
    finally:
        table.refresh()
        if table.mark(_HOLD_PREFIX + owner) == run_id:
            release_hold(table, owner)
