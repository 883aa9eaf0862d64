"""Subtotals computed from the finest-grained aggregates, to avoid replicating detail rows for each grouping level."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame


def with_subtotals(
    base_totals: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by every combination of ``keys``, setting the omitted keys to null.

    Unlike ``cube``, this returns a grand total even for empty input.
    """
    grouping_sets = [
        list(subset)
        for size in range(1, len(keys) + 1)
        for subset in combinations(keys, size)
    ]
    subtotals = base_totals.groupingSets(grouping_sets, *keys).agg(*aggregates)
    return subtotals.unionByName(base_totals.agg(*aggregates), allowMissingColumns=True)
