"""Readers for landed files and stored tables, using explicit schemas.

A location may contain a table written by this library, Parquet files or JSON lines. A *data folder* contains
locations named after their tables, such as ``companies`` or ``companies.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.functions.epoch import utc_time
from marketbars.schemas import LISTING_LINE, STRING, TABLES, struct
from marketbars.sources import files
from marketbars.sources.table import Table

# Corrupt record column: holds the raw text of JSON lines that do not match the schema.
UNPARSED_COLUMN = "unparsed"
_PARQUET_MAGIC = b"PAR1"
# The default file split size, and the minimum input size that justifies a separate task.
_SPLIT_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 256 * 2**10


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Detect Parquet by the extension or magic bytes of a location or its first file. Assume Parquet if it has no files."""
    if location.endswith(".parquet"):
        return True
    if files.is_file(spark, location):
        return files.read_bytes(spark, location, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    first_child = next(files.iter_children(spark, location), None)
    return first_child is None or is_parquet(spark, f"{location}/{first_child}")


def read(
    spark: SparkSession, location: str, schema: StructType, keep_unparsed: bool = False
) -> DataFrame:
    """Read the data at ``location``. Missing JSON keys become null, and keys not in ``schema`` are ignored."""
    if Table.exists(spark, location):
        return Table(spark, location).read().select(*schema.names)
    if is_parquet(spark, location):
        return spark.read.schema(schema).parquet(location).select(*schema.names)
    schema = struct(schema, **{UNPARSED_COLUMN: STRING}) if keep_unparsed else schema
    return spark.read.json(
        location, schema, columnNameOfCorruptRecord=UNPARSED_COLUMN
    ).select(*schema.names)


def read_table_or_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a table or Parquet files using the stored schema."""
    return (
        Table(spark, location).read()
        if Table.exists(spark, location)
        else spark.read.parquet(location)
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response body per file from ``SYMBOL.json`` or any file under ``SYMBOL`` or ``symbol=SYMBOL``.

    ``fetched_at`` is the file's modification time. ``response_id`` is a hash of its path relative to ``folder`` and its
    content, so the ID is stable when the folder is copied and changes when the file's content does.
    """
    depth = files.qualify_path(spark, folder).count("/")
    path = F.url_decode(
        F.expr("replace(replace(_metadata.file_path, ':///', ':/'), '+', '%2B')")
    )
    relative_path = F.regexp_replace(path, f"^(?:[^/]*/){{{depth + 1}}}", "")
    fetched_ms = F.unix_millis("_metadata.file_modification_time")
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(relative_path, "value").alias("response_id"),
        F.regexp_replace(relative_path, r"(?s)^symbol=|/.*|\.json\z", "").alias(
            "symbol"
        ),
        utc_time(fetched_ms).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_listing(spark: SparkSession, location: str) -> DataFrame:
    """Read a listing as numbered lines, from a single pipe-delimited text file or a table of its lines."""
    if is_parquet(spark, location):
        return read(spark, location, LISTING_LINE)
    if not files.is_file(spark, location):
        raise ValueError(f"a listing in text form must be a single file: {location}")
    return (
        spark.read.text(location)
        .select(F.monotonically_increasing_id(), "value")
        .toDF(*LISTING_LINE.names)
    )


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files at ``location``, oldest first, up to ``max_files`` per micro-batch."""
    if Table.exists(spark, location):
        raise ValueError(
            f"{location} is a table whose files get rewritten, so it cannot be read as a stream"
        )
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, location):
        # File streams accept only folders and globs, so match a single file with a glob.
        folder, separator, name = location.rpartition("/")
        location = f"{folder}{separator}{{{name}}}"
    return reader.load(location).select(*schema.names)


def get_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    return (
        parquet_path
        if files.exists(spark, parquet_path)
        else f"{data_dir}/{table_name}"
    )


def load(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Load a table from ``data_dir``.

    Set ``spread`` for expensive per-row work such as JSON parsing: a table too small to give every core a
    file split is repartitioned to increase parallelism. Larger tables are never shuffled.
    """
    location = get_table_path(spark, data_dir, table_name)
    df = read(spark, location, TABLES[table_name])
    return _repartition_small_input(df, location) if spread else df


def load_stream(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Load a table from ``data_dir`` as a stream; see ``load``."""
    location = get_table_path(spark, data_dir, table_name)
    df = read_stream(
        spark,
        location,
        TABLES[table_name],
        "parquet" if is_parquet(spark, location) else "json",
    )
    return _repartition_small_input(df, location) if spread else df


def _repartition_small_input(df: DataFrame, location: str) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    total_bytes = files.size(df.sparkSession, location)
    num_partitions = min(total_bytes // _MIN_TASK_BYTES, parallelism)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and total_bytes < parallelism * _SPLIT_BYTES
        else df
    )
