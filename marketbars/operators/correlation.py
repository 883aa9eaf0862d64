"""Exact correlation search within groups of symbols, without materialising a row per pair.

Each group is hash-partitioned into blocks of bounded size, and each pair of blocks forms one *tile*. A tile is
computed with a few matrix products in one task, and is reduced to each symbol's top peers or a spanning forest of
the edges that meet a threshold. A skewed group, even one with a third of all symbols, simply has more tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.hints import prepare_skew_join
from marketbars.sources.scratch import checkpoint

BLOCK_SYMBOLS = 1_000
# Correlations that agree to this many decimals are ties.
TIE_DECIMALS = 9
# A variance this small relative to its sum of squares has lost too much precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True)
class _Tile:
    """Correlations between the ``left`` symbols (rows) and the ``right`` symbols (columns); NaN where undefined."""

    left: np.ndarray
    right: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray
    is_diagonal: bool


def _as_matrix(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    matrix = np.full((len(series), len(calendar)), np.nan)
    rows = np.repeat(np.arange(len(series)), series["days"].map(len))
    matrix[rows, np.searchsorted(calendar, np.concatenate(series["days"].tolist()))] = (
        np.concatenate(series["returns"].tolist())
    )
    return matrix


def _value_ranks(matrix: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value within its row, or 0 for missing values."""
    order = np.argsort(matrix, axis=1)
    sorted_values = np.take_along_axis(matrix, order, axis=1)
    ranks = np.zeros(matrix.shape)
    np.put_along_axis(
        ranks,
        order[:, 1:],
        np.cumsum(sorted_values[:, 1:] != sorted_values[:, :-1], axis=1),
        axis=1,
    )
    return np.where(np.isnan(matrix), 0, ranks)


def _moments(
    matrix: np.ndarray, other_mask: np.ndarray, common_days: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the centred ``matrix`` and, over each pair's common days, its sum, sum of squares and non-constant flag.

    The flag is computed from ranks because their sums are exact.
    """
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    ranks = _value_ranks(matrix)
    rank_sum, rank_sum_sq = (
        (values @ other_mask.T).astype(np.int64) for values in (ranks, ranks**2)
    )
    return (
        centred,
        centred @ other_mask.T,
        centred**2 @ other_mask.T,
        common_days * rank_sum_sq != rank_sum**2,
    )


def _pairwise_centred_correlations(
    series: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Correlate one series with several others, centring each pair on its common days to avoid cancellation."""
    missing = np.isnan(series) | np.isnan(others)
    masked = (np.where(missing, np.nan, values) for values in (series, others))
    x, y = (values - np.nanmean(values, axis=1, keepdims=True) for values in masked)
    return np.nansum(x * y, axis=1) / np.sqrt(
        np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1)
    )


def _pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation over those days for each ``left``, ``right`` row pair."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    common_days = (left_mask @ right_mask.T).astype(np.int64)
    x, x_sum, x_sum_sq, x_varies = _moments(left, right_mask, common_days)
    y, y_sum, y_sum_sq, y_varies = (
        moment.T for moment in _moments(right, left_mask, common_days.T)
    )
    defined = (common_days >= min_days) & x_varies & y_varies
    with np.errstate(all="ignore"):
        x_sq_dev = x_sum_sq - x_sum**2 / common_days
        y_sq_dev = y_sum_sq - y_sum**2 / common_days
        correlation = (x @ y - x_sum * y_sum / common_days) / np.sqrt(
            x_sq_dev * y_sq_dev
        )
    imprecise = defined & (
        (x_sq_dev <= _CANCELLATION_THRESHOLD * x_sum_sq)
        | (y_sq_dev <= _CANCELLATION_THRESHOLD * y_sum_sq)
    )
    for row in np.flatnonzero(imprecise.any(axis=1)):
        correlation[row, imprecise[row]] = _pairwise_centred_correlations(
            left[row], right[imprecise[row]]
        )
    return common_days, np.where(defined, np.clip(correlation, -1, 1), np.nan)


def _map_tiles(
    returns: DataFrame,
    groups: DataFrame,
    min_days: int,
    block_size: int,
    reduce_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to every tile. Tile ``(low, high)`` receives the series of blocks ``low`` and ``high``."""
    points = F.collect_list(
        F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
    )
    series = checkpoint(
        returns.groupBy("symbol")
        .agg(points.alias("points"))
        .where(F.size("points") >= min_days)
        .join(groups.where("group IS NOT NULL"), "symbol")
        .selectExpr(
            "group", "symbol", "points.day AS days", "points.daily_return AS returns"
        )
    )
    block_counts = series.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    tiled_series = (
        series.join(prepare_skew_join(block_counts), "group")
        .selectExpr(
            "*",
            "pmod(xxhash64(symbol), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )

    def process_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("symbol")
        left, right = (pdf[pdf["block"] == pdf[side]] for side in ("low", "high"))
        if left.empty or right.empty:
            return pd.DataFrame()
        calendar = np.unique(np.concatenate(pdf["days"].tolist()))
        days, correlation = _pearson(
            _as_matrix(left, calendar), _as_matrix(right, calendar), min_days
        )
        is_diagonal = len(left) == len(pdf)
        if is_diagonal:
            np.fill_diagonal(correlation, np.nan)
        return reduce_fn(
            _Tile(
                left["symbol"].to_numpy(),
                right["symbol"].to_numpy(),
                days,
                correlation,
                is_diagonal,
            )
        )

    # Repartition explicitly, or Spark would leave a group's tiles in its join partition or coalesce small partitions.
    tile_key = ["group", "low", "high"]
    num_partitions = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_series.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(process_tile, schema)
    )


def _top_peers_per_row(tile: _Tile, top_k: int) -> Iterator[pd.DataFrame]:
    """Yield each left symbol's ``top_k`` peers, one DataFrame per rank. Ties are broken by ascending peer name."""
    scores = np.nan_to_num(tile.correlation.round(TIE_DECIMALS), nan=-np.inf)
    for _ in range(top_k):
        rows = np.flatnonzero(scores.max(axis=1) > -np.inf)
        columns = scores.argmax(axis=1)[rows]
        scores[rows, columns] = -np.inf
        peers = (
            tile.left[rows],
            tile.right[columns],
            tile.common_days[rows, columns],
            tile.correlation[rows, columns],
        )
        yield pd.DataFrame(
            dict(
                zip(
                    ("symbol", "peer", "common_days", "correlation"), peers, strict=True
                )
            )
        )


def closest_peers(
    returns: DataFrame,
    groups: DataFrame,
    top_k: int,
    min_days: int,
    block_size: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's ``top_k`` most correlated peers within its group, with their rank as ``place``.

    ``returns`` has ``symbol``, ``trade_date`` and ``daily_return``; ``groups`` has one ``group`` per ``symbol``.
    A pair is compared over its common days, provided there are at least ``min_days`` and both series vary on them.
    """

    def get_top_peers(tile: _Tile) -> pd.DataFrame:
        transposed = _Tile(
            tile.right, tile.left, tile.common_days.T, tile.correlation.T, False
        )
        sides = [tile] if tile.is_diagonal else [tile, transposed]
        return pd.concat(
            peers for side in sides for peers in _top_peers_per_row(side, top_k)
        )

    schema = "symbol string, peer string, common_days bigint, correlation double"
    candidates = _map_tiles(
        returns, groups, min_days, block_size, get_top_peers, schema
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.rint(F.col("correlation") * 10**TIE_DECIMALS).desc(), "peer"
    )
    ranked = candidates.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_k
    )
    return ranked.select("symbol", "place", "peer", "common_days", "correlation")


def _spanning_forest(tile: _Tile, threshold: float) -> pd.DataFrame:
    """Connect each non-isolated symbol to the first left symbol of its component, using breadth-first search."""
    adjacency = tile.correlation >= threshold
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    edges = []
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        root, component = tile.left[rows[0]], set()
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_rows[rows], unvisited_columns[columns] = False, False
            component.update(tile.left[rows], tile.right[columns])
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
        edges += [(node, root) for node in sorted(component - {root})]
    return pd.DataFrame(edges, columns=["node", "neighbour"])


def build_correlation_edges(
    returns: DataFrame,
    groups: DataFrame,
    threshold: float,
    min_days: int,
    block_size: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same components as the graph of correlations >= ``threshold``."""
    schema = "node string, neighbour string"
    return _map_tiles(
        returns,
        groups,
        min_days,
        block_size,
        lambda tile: _spanning_forest(tile, threshold),
        schema,
    )
