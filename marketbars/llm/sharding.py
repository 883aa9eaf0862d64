"""Partition documents into balanced shards that co-locate linked documents, using balanced label propagation.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013. Linked documents start
in random shards of equal size. Each iteration proposes moving them to the shard that holds most of their neighbours,
and accepts as many moves as shard capacity allows. Unlinked documents can go anywhere, so they are assigned last to
balance the load.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.documents import deduplicate_by_key
from marketbars.llm.spreading import with_random_order, uniform
from marketbars.operators.hints import prepare_skew_join
from marketbars.operators.running import with_running_sums
from marketbars.sources.scratch import materialize, materialized

# Moves are accepted in buckets keyed by source shard, target shard, gain class and a hash salt (``ticket``). Each class
# has about this many buckets, or one per pair of shards if that is more, regardless of the number of proposed moves.
_BUCKETS_PER_CLASS = 2**16
_GAIN_CLASSES = 4
_MOVE_BUCKET_KEY = ["shard", "target", "gain_class", "ticket"]


def links_within_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Link each ``doc_id`` to its group's minimum id as ``neighbour``, forming a star graph rather than all pairs."""
    hubs = members.groupBy(group_col).agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("n_members")
    )
    linked = members.select("doc_id", group_col).join(
        prepare_skew_join(hubs.filter("n_members > 1")), group_col
    )
    return linked.filter("doc_id <> neighbour").select("doc_id", "neighbour")


def _shard_at(
    position: Column, boundaries: Sequence[float], first_shard: int = 0
) -> Column:
    """Build a binary search expression that counts the ``boundaries`` at or below ``position``."""
    if not boundaries:
        return F.lit(first_shard)
    mid = len(boundaries) // 2
    upper = _shard_at(position, boundaries[mid + 1 :], first_shard + mid + 1)
    return F.when(
        position < boundaries[mid], _shard_at(position, boundaries[:mid], first_shard)
    ).otherwise(upper)


def _fill_shards(nodes: DataFrame, total_size: float, loads: np.ndarray) -> DataFrame:
    """Assign each node a ``shard`` by water-filling, balancing the loads to within the size of one node."""
    target_load = np.min(
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    boundaries = np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
    summed = with_running_sums(
        with_random_order(nodes, "doc_id"),
        [],
        ["lot", "doc_id"],
        {"poured": F.col("size")},
    )
    return summed.select(
        "doc_id",
        "size",
        _shard_at(F.col("poured") - F.col("size") / 2, boundaries).alias("shard"),
    )


def _compute_shard_loads(nodes: DataFrame, n_shards: int) -> np.ndarray:
    loads = dict(nodes.groupBy("shard").sum("size").collect())
    return np.array([loads.get(shard, 0) for shard in range(n_shards)], float)


def _propose_moves(nodes: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Return the nodes with more neighbours in a ``target`` shard, with the ``gain`` and a random ``precedence``."""
    neighbour_shards = edges.join(
        nodes.selectExpr("doc_id AS neighbour", "shard AS target"), "neighbour"
    )
    counts = neighbour_shards.groupBy("doc_id", "target").count().join(nodes, "doc_id")
    best = F.max(F.struct("count", uniform("doc_id", "target", F.lit(step)), "target"))
    gain = best["count"] - F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    proposals = counts.groupBy("doc_id", "size", "shard").agg(
        best["target"].alias("target"), gain.alias("gain")
    )
    # High gains rank first in even steps and last in odd ones, so a move that is always rejected cannot starve others.
    precedence = F.col("gain") * (-1) ** step + uniform("doc_id", F.lit(step))
    return proposals.filter("gain > 0").withColumn("precedence", precedence)


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, n_shards: int, step: int
) -> DataFrame:
    """Drop conflicting moves and bucket the rest. If neighbours target different shards, only one may move."""
    others = proposals.selectExpr(
        "doc_id AS neighbour",
        "target AS other_target",
        "precedence AS other_precedence",
    )
    move_pairs = edges.join(others, "neighbour").join(proposals, "doc_id")
    blocked = (
        move_pairs.filter("target <> other_target AND precedence <= other_precedence")
        .select("doc_id")
        .distinct()
    )
    gain_class = F.least(F.floor(F.log2("gain")), F.lit(_GAIN_CLASSES - 1))
    salt = F.pmod(
        F.xxhash64(F.lit(step), "doc_id"), max(1, _BUCKETS_PER_CLASS // n_shards**2)
    )
    return proposals.join(blocked, "doc_id", "left_anti").withColumns(
        {"gain_class": gain_class, "ticket": salt}
    )


def admit_moves(
    buckets: pa.Table, loads: np.ndarray, capacity: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the accepted move buckets and the resulting loads. No shard grows beyond ``capacity``.

    All buckets are accepted initially, so that full shards can still swap nodes. An overloaded shard then rolls back
    its lowest-gain incoming moves, which may cascade to their source shards.
    """
    buckets = buckets.sort_by(
        [(name, "descending") for name in ("gain_class", "ticket", "shard", "target")]
    )
    sources, targets, sizes = (
        buckets[name].to_numpy() for name in ("shard", "target", "size")
    )
    limits = np.maximum(loads, capacity)
    accepted = np.ones(len(buckets), bool)
    loads = (
        loads
        + np.bincount(targets, sizes, len(loads))
        - np.bincount(sources, sizes, len(loads))
    )
    incoming = [
        np.flatnonzero(targets == shard).tolist() for shard in range(len(loads))
    ]
    while (excess := loads - limits).max() > 0:
        bucket = incoming[excess.argmax()].pop()
        accepted[bucket] = False
        loads[[sources[bucket], targets[bucket]]] += sizes[bucket], -sizes[bucket]
    for bucket in np.flatnonzero(~accepted):
        if loads[targets[bucket]] + sizes[bucket] <= limits[targets[bucket]]:
            accepted[bucket] = True
            loads[[targets[bucket], sources[bucket]]] += sizes[bucket], -sizes[bucket]
    return buckets.filter(accepted), loads


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, n_shards: int, capacity: float, max_steps: int
) -> tuple[DataFrame, np.ndarray]:
    """Iteratively move nodes to their neighbours' shards. Every move reduces the number of cross-shard edges."""
    loads = _compute_shard_loads(nodes, n_shards)
    idle_steps = 0
    for step in range(max_steps):
        with materialized(_propose_moves(nodes, edges, step)) as proposals:
            if proposals.isEmpty():
                break
            with materialized(
                _resolve_move_conflicts(proposals, edges, n_shards, step)
            ) as moves:
                buckets, loads = admit_moves(
                    moves.groupBy(*_MOVE_BUCKET_KEY)
                    .agg(F.sum("size").alias("size"))
                    .toArrow(),
                    loads,
                    capacity,
                )
                idle_steps = 0 if len(buckets) else idle_steps + 1
                if idle_steps == 2:
                    break
                accepted = F.broadcast(
                    nodes.sparkSession.createDataFrame(buckets.select(_MOVE_BUCKET_KEY))
                )
                moved = nodes.join(
                    moves.join(accepted, _MOVE_BUCKET_KEY).select("doc_id", "target"),
                    "doc_id",
                    "left",
                )
                nodes = materialize(
                    moved.selectExpr(
                        "doc_id", "size", "coalesce(target, shard) AS shard"
                    )
                )
    return nodes, loads


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_steps: int = 8,
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard`` and ``slot``, a contiguous 0-based index in the shard.

    ``links`` holds undirected edges between ``doc_id`` and ``neighbour``. No shard exceeds the mean size by more than
    the fraction ``slack`` or one document, whichever is greater. A group too large for one shard fills it, and its
    other members stay spread across shards. Slots are ordered by a hash of the id, so a shard is read in shuffled
    order. Ties are broken by hash, so the result is deterministic.

    Null or negative sizes are treated as 0. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the largest
    size. Duplicate links, self-loops, links to unknown documents and extra columns are ignored. Empty input produces
    empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    sizes = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "greatest(bigint(size), 0) AS size")
    )
    pairs = links.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(neighbour) AS neighbour"
    ).filter("doc_id <> neighbour")
    bidirectional_expr = (
        "inline(array((doc_id, neighbour), (neighbour AS doc_id, doc_id AS neighbour)))"
    )
    edges = materialize(pairs.selectExpr(bidirectional_expr).distinct())
    endpoints = edges.select("doc_id").distinct().withColumn("linked", F.lit(True))
    nodes = materialize(sizes.join(endpoints, "doc_id", "left").fillna(False))
    totals = {True: 0, False: 0} | dict(nodes.groupBy("linked").sum("size").collect())

    capacity = (1 + slack) * sum(totals.values()) / n_shards
    linked = materialize(
        _fill_shards(nodes.filter("linked"), totals[True], np.zeros(n_shards))
    )
    linked, loads = _propagate_labels(linked, edges, n_shards, capacity, max_steps)
    assigned = materialize(
        linked.union(_fill_shards(nodes.filter("NOT linked"), totals[False], loads))
    )
    shuffled = with_random_order(assigned, "shard", "doc_id")
    numbered = with_running_sums(
        shuffled, ["shard"], ["lot", "doc_id"], {"number": F.lit(1)}
    )
    return numbered.selectExpr("doc_id", "size", "shard", "number - 1 AS slot")
