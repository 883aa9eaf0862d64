"""Temporary output tables for job dry runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketbars.functions.epoch import format_time
from marketbars.jobs.screening import LoadAudit
from marketbars.schemas import TIMESTAMP
from marketbars.sources import files
from marketbars.sources.history import choose_layout, open_history
from marketbars.sources.readers import is_parquet, load, get_table_path
from marketbars.sources.scratch import create_scratch_dir
from marketbars.sources.table import TableLayout, Table


def create_temp_table(spark: SparkSession, schema: StructType | None = None) -> Table:
    """Return a handle to an unwritten table in a scratch directory."""
    return Table(spark, create_scratch_dir(spark), schema)


def create_temp_audit(spark: SparkSession) -> LoadAudit:
    """Create an empty load audit in a scratch directory."""
    return LoadAudit(spark, create_scratch_dir(spark))


def create_empty_history(
    spark: SparkSession, data_dir: str, reference_table: str = "raw_bars"
) -> Table:
    """Create an empty history table with a layout sized for ``reference_table`` in ``data_dir``."""
    layout = choose_layout(
        files.size(spark, get_table_path(spark, data_dir, reference_table))
    )
    return open_history(spark, create_scratch_dir(spark), layout)


def copy_history(spark: SparkSession, data_dir: str) -> Table:
    """Create a writable copy of the history table. Plain Parquet files are shared until a job rewrites them."""
    source_path = get_table_path(spark, data_dir, "stockdata_hist")
    if Table.exists(spark, source_path) or not is_parquet(spark, source_path):
        return copy_and_compact_history(spark, data_dir)
    history = create_empty_history(spark, data_dir, "stockdata_hist")
    history.adopt(source_path)
    return history


def copy_and_compact_history(
    spark: SparkSession, data_dir: str, layout: TableLayout | None = None
) -> Table:
    """Create a writable copy of the history table by rewriting it into new sorted files."""
    history = create_empty_history(spark, data_dir, "stockdata_hist")
    history.replace(load(spark, data_dir, "stockdata_hist"), layout=layout)
    return history


def format_for_display(df: DataFrame) -> DataFrame:
    """Format timestamps as strings and drop ``save_date``, which varies between runs."""
    formatted_cols = {
        field.name: format_time(field.name)
        for field in df.schema
        if field.dataType == TIMESTAMP
    }
    return df.withColumns(formatted_cols).drop("save_date")
