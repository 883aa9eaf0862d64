"""Helpers that improve Spark query plans without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Predicate pushdown inlines a projected expression into the filter, which would repeat a JSON parse for every
    reference to the column. A generator prevents this, since filters on its output cannot be pushed below it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def prepare_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key and is not reshuffled, so a hot key would otherwise join in one task.
    """
    return agg_df.hint("rebalance")
