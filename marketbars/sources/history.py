"""Read and write the minute bar history table.

The table is bucketed by symbol hash, so a symbol lookup scans one bucket. Large tables are also partitioned by
year. Each write is range-partitioned by symbol and time, so replacing a symbol rewrites only a few files.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.schemas import LONG, STOCK_BAR, STRING, struct
from marketbars.sources import files
from marketbars.sources.table import (
    ADOPTED,
    FILE_COLUMN,
    TableLayout,
    ProgressMarkers,
    Table,
)

MIN_BUCKETS = 8
MAX_BUCKETS = 1_024
_BUCKET_BYTES = 16 * 2**30
_SORT_COLUMNS = ("symbol", "time_end")
_FILE_SUMMARY_SCHEMA = struct(
    file=STRING, symbol=STRING, history_rows=LONG, first_ms=LONG, last_ms=LONG
)

# Alternative layout for time-range queries: one partition per UTC calendar month of time_end.
MONTHLY_LAYOUT = TableLayout(
    {
        "month": "int(date_format(date_from_unix_date(int(floor(time_end / 86400000))), 'yyyyMM'))"
    },
    _SORT_COLUMNS,
)


def build_symbol_layout(
    num_buckets: int = MIN_BUCKETS, yearly: bool = False
) -> TableLayout:
    """Build a layout with ``num_buckets`` symbol buckets, optionally subpartitioned by year."""
    bucket_spec = {"bucket": f"pmod(xxhash64(symbol), {num_buckets})"}
    return TableLayout(
        {**bucket_spec, "year": "year(tdate)"} if yearly else bucket_spec, _SORT_COLUMNS
    )


def choose_layout(total_bytes: int) -> TableLayout:
    """Choose a symbol layout that keeps partitions to a few gigabytes for a table of the given size."""
    num_buckets = min(max(total_bytes // _BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)
    return build_symbol_layout(num_buckets, yearly=total_bytes >= _BUCKET_BYTES)


def open_history(
    spark: SparkSession,
    location: str,
    layout: TableLayout | None = None,
    must_exist: bool = False,
    coming_bytes: int = 0,
) -> Table:
    """Open the history at ``location``. If missing, return an empty table with ``layout``, or raise if ``must_exist``.

    If ``layout`` is omitted, a new table is laid out for ``coming_bytes``, the expected size of its initial load. A
    folder of plain Parquet files is adopted in place and rewritten into the layout by the first compaction.
    """
    is_plain_parquet = not Table.exists(spark, location) and any(
        files.iter_children(spark, location)
    )
    layout = layout or choose_layout(
        coming_bytes + (files.size(spark, location) if is_plain_parquet else 0)
    )
    history = Table(spark, location, STOCK_BAR, layout)
    if is_plain_parquet:
        history.adopt(location)
    if must_exist and not history.version.number:
        raise FileNotFoundError(f"no history at {location}")
    return history


def find_symbol_partitions(
    history: Table, symbols_df: DataFrame, among: Iterable[str] | None = None
) -> list[str]:
    """Return the partitions in ``among`` (default: all stored partitions) that may contain the given symbols."""
    partitions = sorted(history.version.folders if among is None else among)
    if "bucket" not in history.version.layout.parts:
        return partitions
    buckets = {name.split("/")[1] for name in history.parts_for(symbols_df, levels=1)}
    return [
        partition
        for partition in partitions
        if (buckets if partition == ADOPTED else partition.split("/")[1] in buckets)
    ]


def read_symbols(history: Table, symbols_df: DataFrame) -> DataFrame:
    """Read the rows for the given symbols, scanning only their buckets."""
    return history.read(find_symbol_partitions(history, symbols_df)).join(
        symbols_df, "symbol", "left_semi"
    )


def replace_symbols(
    history: Table,
    symbols_df: DataFrame,
    replacement_df: DataFrame,
    markers: ProgressMarkers | None = None,
) -> None:
    """Replace all rows for the given symbols with ``replacement_df`` in one commit, rewriting only affected files."""
    folders = history.isolate(
        symbols_df, ["symbol"], find_symbol_partitions(history, symbols_df)
    )
    history.rewrite(
        lambda existing_df: existing_df.join(
            symbols_df, "symbol", "left_anti"
        ).unionByName(replacement_df),
        folders,
        markers,
    )


def _file_key(uri_column: str) -> Column:
    """Build a file key that is independent of the table's location and URI scheme format."""
    return F.regexp_replace(uri_column, r"^.*/_data/|^\w+:/*", "").alias("file")


def get_symbol_summary(history: Table) -> DataFrame:
    """Return ``history_rows``, ``first_ms`` and ``last_ms`` for each stored ``symbol``.

    Data files are immutable, so per-file statistics are cached in a table under the history location. Each call scans
    only the files added since the previous call.
    """
    stats_table = Table(
        history.spark, f"{history.location}/_symbols", _FILE_SUMMARY_SCHEMA
    )
    if stats_table.mark("version", 0) != history.version.number:
        new_folders = history.version.added_since(
            history.version_at(stats_table.mark("version", 0))
        )
        grouped = history.read_folders(new_folders, with_file=True).groupBy(
            FILE_COLUMN, "symbol"
        )
        new_stats_df = grouped.agg(
            F.count("*"), F.min("time_end"), F.max("time_end")
        ).withColumn(FILE_COLUMN, _file_key(FILE_COLUMN))
        uris_df = history.spark.createDataFrame(
            pa.table({"uri": pa.array(history.read().inputFiles(), pa.string())})
        )
        active_files_df = uris_df.select(_file_key("uri"))
        markers = {"version": history.version.number}
        stats_table.rewrite(
            lambda existing_df: existing_df.join(active_files_df, "file", "left_semi")
            .union(new_stats_df)
            .distinct(),
            marks=markers,
        )
    agg_exprs = [
        "sum(history_rows) AS history_rows",
        "min(first_ms) AS first_ms",
        "max(last_ms) AS last_ms",
    ]
    return stats_table.read().groupBy("symbol").agg(*map(F.expr, agg_exprs))
