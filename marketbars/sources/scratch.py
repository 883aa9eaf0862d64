"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketbars.session import is_local
from marketbars.sources import files


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without and gets a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="marketbars-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.create_temp_folder(spark, get_shared_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table supports column pruning and row group skipping, and its known size lets Spark decide
    whether to broadcast it in a join. ``split_by`` names an integer column to partition the output by. This costs
    a shuffle but enables partition pruning when filtering on that column.
    """
    return _write_and_read_back(create_scratch_dir(rows.sparkSession), rows, split_by)


@contextmanager
def materialized(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits. Intended for large intermediate results."""
    with files.short_lived_folder(
        rows.sparkSession, get_shared_dir(rows.sparkSession)
    ) as folder:
        yield _write_and_read_back(folder, rows, split_by)


def _write_and_read_back(
    folder: str, rows: DataFrame, split_by: str | None
) -> DataFrame:
    reader = rows.sparkSession.read.schema(rows.schema)
    if split_by is None:
        rows.write.mode("append").parquet(folder)
        return reader.parquet(folder)
    rows.hint("rebalance", split_by).write.mode("append").partitionBy(split_by).parquet(
        folder
    )
    return reader.parquet(folder).select(*rows.columns)
