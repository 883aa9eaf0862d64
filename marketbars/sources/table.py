"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes before it writes, so a crash loses data. Here Spark always writes to a new
directory under ``_data``, and the write is committed once a numbered manifest under ``_versions`` references that
directory. If only some files in a directory are still active, the manifest lists them individually. Older versions
stay readable until their files expire; each commit records the paths it made obsolete under ``_superseded``.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.sources import files

ProgressMarkers = Mapping[str, object]
PartitionPaths = Mapping[str, Sequence[str]]

# Pseudo-partition for external files registered in place. They ignore the layout, so they may contain any row.
ADOPTED = "adopted"
# Optional column holding each row's source file path.
FILE_COLUMN = "_file"
# Minimum rows to justify a range partition, since Spark samples about 300 keys for each one.
_MIN_RANGE_ROWS = 50_000


class ConcurrentWriteError(RuntimeError):
    """The write conflicted with a concurrent commit. The table is still consistent; rerun the job."""


@dataclass(frozen=True)
class TableLayout:
    """Physical layout: integer SQL partition expressions, sort order and maximum rows per file."""

    parts: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    file_rows: int = 2_000_000


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the directories and individual files of each partition, and the writers' progress markers."""

    number: int
    schema: StructType | None
    layout: TableLayout
    folders: PartitionPaths = field(default_factory=dict)
    marks: ProgressMarkers = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[str] | None) -> PartitionPaths:
        """Return the paths that may contain rows of ``partitions``, or all paths if it is ``None``."""
        if partitions is None:
            return self.folders
        partitions = list(partitions)
        return (
            {
                partition: self.folders.get(partition, [])
                for partition in [*partitions, ADOPTED]
            }
            if partitions
            else {}
        )

    def followed_by(
        self, added: PartitionPaths, removed: PartitionPaths, marks: ProgressMarkers
    ) -> TableVersion:
        """Return the version produced by applying a commit. Markers set to ``None`` are removed."""
        folders = {}
        for partition in sorted({*self.folders, *added}):
            removed_names = set(removed.get(partition, []))
            retained_names = [
                name
                for name in self.folders.get(partition, [])
                if name not in removed_names
            ]
            if names := [*retained_names, *added.get(partition, [])]:
                folders[partition] = names
        marks = {
            name: value
            for name, value in {**self.marks, **marks}.items()
            if value is not None
        }
        return TableVersion(self.number + 1, self.schema, self.layout, folders, marks)

    def added_since(self, base_version: TableVersion) -> PartitionPaths:
        """Return the paths that ``base_version`` did not reference, directly or through their parent directory."""
        base_names = {
            partition: set(base_version.folders.get(partition, []))
            for partition in self.folders
        }
        return {
            partition: [
                name
                for name in names
                if base_names[partition].isdisjoint([name, _get_parent_path(name)])
            ]
            for partition, names in self.folders.items()
        }

    def to_json(self) -> str:
        """Serialise this version as a JSON manifest."""
        return json.dumps(
            {
                **vars(self),
                "schema": self.schema.toNullable().jsonValue(),
                "layout": asdict(self.layout),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        """Parse a version from its JSON manifest."""
        manifest = json.loads(text)
        return cls(
            **{
                **manifest,
                "schema": StructType.fromJson(manifest["schema"]),
                "layout": TableLayout(**manifest["layout"]),
            }
        )


def _get_parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _get_version_path(location: str, version_number: int) -> str:
    return f"{location}/_versions/{version_number:012d}.json"


class Table:
    """A table at ``location``, pinned to the version this instance last loaded or committed.

    ``schema`` and ``layout`` apply only if the table does not exist yet. A write can set progress markers in
    ``marks``, which are committed atomically with its rows, so a restarted job knows exactly what it has processed.

    ``kept_versions`` limits storage for an unpartitioned table that a stream overwrites continuously: this instance
    deletes the directories it wrote once that many versions no longer reference them. Adopted files and data from
    earlier runs or other writers are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        layout: TableLayout | None = None,
        kept_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.version = TableVersion(0, schema, layout or TableLayout())
        self._kept_versions = kept_versions
        self._own_writes: set[str] = set()
        self._own_superseded: deque[tuple[int, list[str]]] = deque()
        self.refresh()

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        """Return whether a versioned table exists at ``location``."""
        return not files.is_file(spark, location) and files.exists(
            spark, _get_version_path(location, 1)
        )

    def refresh(self) -> None:
        """Load the latest committed version. Version numbers are contiguous, so an exponential search finds it."""
        latest_number, step = self.version.number, 1
        while step:
            if files.exists(
                self.spark, _get_version_path(self.location, latest_number + step)
            ):
                latest_number = latest_number + step
                step = 2 * step
            else:
                step //= 2
        if latest_number > self.version.number:
            self.version = self.version_at(latest_number)

    def mark(self, name: str, default: object = None) -> object:
        """Return the last committed value of the progress marker ``name``."""
        return self.version.marks.get(name, default)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is a snapshot, unaffected by later writes."""
        return self.read_folders(self.version.folders_of(partitions))

    def read_added_since(self, base_version: TableVersion) -> DataFrame:
        """Read the files added since ``base_version``."""
        return self.read_folders(self.version.added_since(base_version))

    def read_folders(
        self, folders: PartitionPaths, with_file: bool = False
    ) -> DataFrame:
        """Read the given paths, whether staged or committed. Add ``FILE_COLUMN`` if ``with_file`` is set."""
        schema = self.version.schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        managed_paths = self.paths(
            {
                partition: names
                for partition, names in folders.items()
                if partition != ADOPTED
            }
        )
        scans = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in (managed_paths, folders.get(ADOPTED))
            if paths
        ]
        if with_file:
            schema = StructType(schema.fields.copy()).add(FILE_COLUMN, "string")
            scans = [
                scan.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))
                for scan in scans
            ]
        if not scans:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return reduce(DataFrame.union, (scan.to(schema) for scan in scans))

    def path(self, partition: str, name: str) -> str:
        """Return the full path of a directory or individual file in a partition."""
        write_id, separator, file_name = name.partition("/")
        return (
            name
            if partition == ADOPTED
            else f"{self.location}/_data/{write_id}{partition}{separator}{file_name}"
        )

    def paths(self, folders: PartitionPaths) -> list[str]:
        """Return the full path of every entry in ``folders``."""
        return [
            self.path(partition, name)
            for partition, names in folders.items()
            for name in names
        ]

    def parts_for(self, rows: DataFrame, levels: int | None = None) -> list[str]:
        """Return the partitions that ``rows`` belong to, optionally using only the first ``levels`` partition columns."""
        partition_exprs = list(self.version.layout.parts.items())[:levels]
        partition_name = F.concat(
            *(
                F.concat(F.lit(f"/{column}="), F.expr(sql).cast("string"))
                for column, sql in partition_exprs
            )
        )
        return [
            row.part
            for row in rows.select(partition_name.alias("part")).distinct().collect()
        ]

    def isolate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: Iterable[str] | None = None,
        predicate: Column | None = None,
    ) -> PartitionPaths:
        """Return the files with a row matching ``rows`` on ``keys``, so they can be rewritten separately.

        Only the keys are scanned, restricted by ``partitions`` and ``predicate``. If a directory also contains
        unmatched files, a metadata-only commit replaces its manifest entry with one entry per file.
        """
        candidates = self.version.folders_of(partitions)
        if not self.paths(candidates):
            return {}
        existing_df = self.read_folders(candidates, with_file=True)
        matched_df = (
            existing_df if predicate is None else existing_df.filter(predicate)
        ).join(rows, list(keys), "left_semi")
        matched_files = {
            files.from_uri(uri)
            for (uri,) in matched_df.select(FILE_COLUMN).distinct().collect()
        }
        files_by_path = files.group_by_container(
            files.list_input_files(existing_df), self.paths(candidates)
        )
        to_rewrite, expanded_dirs, file_entries = (
            {partition: [] for partition in candidates} for _ in range(3)
        )
        for partition, name in (
            (partition, name)
            for partition, names in candidates.items()
            for name in names
        ):
            path = self.path(partition, name)
            if matched_files.isdisjoint(files_by_path[path]):
                continue
            # Files in subdirectories may derive partition columns from their paths, so never expand such a directory.
            if matched_files.issuperset(files_by_path[path]) or any(
                _get_parent_path(file) != path for file in files_by_path[path]
            ):
                to_rewrite[partition].append(name)
            else:
                expanded_dirs[partition].append(name)
                file_entries[partition] += [
                    name + file.removeprefix(path) for file in files_by_path[path]
                ]
                to_rewrite[partition] += [
                    name + file.removeprefix(path)
                    for file in files_by_path[path]
                    if file in matched_files
                ]
        if any(expanded_dirs.values()):
            self.commit(added=file_entries, removed=expanded_dirs)
        return to_rewrite

    def adopt(self, location: str) -> None:
        """Register existing Parquet files in the table without copying them. The files are never modified."""
        self.commit(
            added={ADOPTED: [files.qualify_path(self.spark, location)]},
            removed={ADOPTED: []},
        )

    def append(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        row_count: int | None = None,
    ) -> None:
        """Append rows, resolving columns by name.

        Jobs that append often should pass ``row_count``, which is only a sizing hint. Without it, Spark samples
        keys for all of the session's shuffle partitions, and so collects every key of a small sorted write.
        """
        num_ranges = None if row_count is None else self._ranges_for(row_count)
        self.commit(
            added=self.stage(self._in_own_columns(rows), ranges=num_ranges), marks=marks
        )

    def replace(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        layout: TableLayout | None = None,
    ) -> DataFrame:
        """Overwrite the data, schema, progress markers and, if given, the layout. Return the new table contents."""
        layout = layout or self.version.layout
        staged_paths = self.stage(rows, layout)
        if not self._publish(
            self.version,
            TableVersion(
                self.version.number + 1, rows.schema, layout, staged_paths, marks or {}
            ),
        ):
            raise ConcurrentWriteError(f"{self.location} changed during the write")
        return self.read()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        folders: PartitionPaths | None = None,
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Rewrite ``folders``, or the whole table by default, with ``transform`` applied. Other paths are not read."""
        old_paths = self.version.folders if folders is None else folders
        staged_paths = self.stage(
            self._in_own_columns(transform(self.read_folders(old_paths)))
        )
        self.commit(added=staged_paths, removed=old_paths, marks=marks)

    def stage(
        self,
        rows: DataFrame,
        layout: TableLayout | None = None,
        ranges: int | None = None,
    ) -> PartitionPaths:
        """Write rows to compressed, sorted files that stay invisible to readers until committed.

        The files' sort key ranges do not overlap, so each key spans few files. Sampling the range boundaries means
        ``rows`` is read twice. Spark chooses the number of range partitions unless ``ranges`` is given.
        """
        layout, write_id = layout or self.version.layout, uuid.uuid4().hex
        output_df = rows.withColumns(
            {column: F.expr(sql) for column, sql in layout.parts.items()}
        )
        if sort_columns := [*layout.parts, *layout.order]:
            # Include the input partition ID so that even heavily skewed keys can be split across ranges.
            output_df = output_df.repartitionByRange(
                *[ranges] if ranges else [], *sort_columns, F.spark_partition_id()
            )
            output_df = output_df.sortWithinPartitions(*sort_columns)
        else:
            output_df = output_df.hint("rebalance")
        output_dir = self.path("", write_id)
        writer = output_df.write.partitionBy(*layout.parts).option(
            "maxRecordsPerFile", layout.file_rows
        )
        writer.parquet(output_dir, compression="zstd")
        if self._kept_versions:
            self._own_writes.add(output_dir)
        if not layout.parts:
            return {"": [write_id]}
        staged_files = files.list_input_files(
            self.spark.read.load(
                output_dir, "parquet", rows.schema, recursiveFileLookup=True
            )
        )
        return {
            _get_parent_path(file).removeprefix(output_dir): [write_id]
            for file in staged_files
        }

    def commit(
        self,
        added: PartitionPaths | None = None,
        removed: PartitionPaths | None = None,
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Commit the next version using optimistic concurrency control.

        Retries after a concurrent commit unless it changed the partitioning, a partition in ``removed`` or a marker
        in ``marks``.
        """
        added, removed, marks = added or {}, removed or {}, marks or {}
        base = latest = self.version
        while not self._publish(latest, latest.followed_by(added, removed, marks)):
            latest = self.version_at(latest.number + 1)
            if (
                latest.layout.parts != base.layout.parts
                or any(
                    latest.folders.get(partition) != base.folders.get(partition)
                    for partition in removed
                )
                or any(latest.marks.get(name) != base.marks.get(name) for name in marks)
            ):
                raise ConcurrentWriteError(f"{self.location} changed during the write")

    def expired_paths(self, keep_versions: int = 1) -> list[str]:
        """List paths used only by versions before the last ``keep_versions``, for a retention job to delete in order.

        The tombstone files that record these paths come last. Deleting them too keeps later calls fast.
        """
        if keep_versions < 1:
            raise ValueError("the current version is always kept")
        tombstone_dir = f"{self.location}/_superseded"
        oldest_retained = self.version.number - keep_versions + 1
        if not files.exists(self.spark, tombstone_dir):
            return []
        version_number = F.substring_index("_metadata.file_name", "-", 1).cast("long")
        expired = (
            self.spark.read.text(tombstone_dir)
            .filter(version_number <= oldest_retained)
            .select("value", "_metadata.file_name")
            .collect()
        )
        return sorted(self.location + path for path, _ in expired) + sorted(
            {f"{tombstone_dir}/{file_name}" for _, file_name in expired}
        )

    def version_at(self, version_number: int) -> TableVersion:
        """Load the given table version. Version 0 is the empty table before the first write."""
        if not version_number:
            return TableVersion(0, self.version.schema, self.version.layout)
        return TableVersion.from_json(
            files.read_bytes(
                self.spark, _get_version_path(self.location, version_number)
            )
        )

    def _in_own_columns(self, rows: DataFrame) -> DataFrame:
        """Align columns by name. The union also moves a micro-batch to this session, where AQE is enabled."""
        return self.read([]).unionByName(rows)

    def _ranges_for(self, row_count: int) -> int:
        """Choose one range partition per full file, or per core given enough rows. A single range needs no sampling."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return max(
            row_count // self.version.layout.file_rows,
            min(row_count // _MIN_RANGE_ROWS, parallelism),
            1,
        )

    def _publish(self, previous: TableVersion, version: TableVersion) -> bool:
        """Atomically make ``version`` current. Return ``False`` if another writer already committed that number."""
        manifest_json = version.to_json()
        try:
            files.write_text_atomically(
                self.spark,
                _get_version_path(self.location, version.number),
                manifest_json,
            )
        except FileExistsError:
            return False
        self.version = TableVersion.from_json(manifest_json)
        self._note_superseded(previous)
        self._expire_own_writes()
        return True

    def _note_superseded(self, previous: TableVersion) -> None:
        """Record superseded paths in a tombstone file. A crash before it is written only leaves orphan files."""
        old_paths, new_paths = (
            set(self.paths({**version.folders, ADOPTED: []}))
            for version in (previous, self.version)
        )
        if superseded := sorted(
            old_paths - new_paths - set(map(_get_parent_path, new_paths))
        ):
            tombstone_path = f"{self.location}/_superseded/{self.version.number:012d}-{uuid.uuid4().hex}.txt"
            files.write_text_atomically(
                self.spark,
                tombstone_path,
                "\n".join(path.removeprefix(self.location) for path in superseded),
            )
            if self._own_writes.issuperset(superseded):
                self._own_writes.difference_update(superseded)
                self._own_superseded.append(
                    (self.version.number, [*superseded, tombstone_path])
                )

    def _expire_own_writes(self) -> None:
        while (
            self._own_superseded
            and self._own_superseded[0][0]
            <= self.version.number - self._kept_versions + 1
        ):
            for path in self._own_superseded.popleft()[1]:
                files.remove_owned_path(self.spark, path)
