"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles, using prefix trees.

1. Shingles are ordered globally, rarest first. Documents with identical shingle sets share one representative.
2. Two similar sets share several shingles within short prefixes in that order. The *anchor* of a shared prefix shingle
   is the lowest ID among the sets that share it, and sets with the same anchor form a *block*. Every similar pair
   shares a block, and a group of near duplicates needs only a few blocks regardless of how many shingles it shares.
3. Large blocks are split into *stripes* of bounded size. For each *tile* (pair of stripes), a task builds a prefix tree
   from one stripe and probes it with the other. It emits each set's link count and lowest reachable ID, never pairs.
4. Connected components merge the per-tile results.

Sets already known to be in the same component need not be compared. A large block is therefore compared first with a
sample of itself, then only with its sets outside its largest component, so large near-duplicate groups take linear work.

Only prefixes are shuffled for all documents. Full sets are shuffled only for block members, and text is never shuffled.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marketbars.llm.documents import (
    Batches,
    lengths_to_offsets,
    deduplicate_by_key,
    map_texts,
    select_texts,
)
from marketbars.llm.prefix_tree import PrefixTree
from marketbars.llm.shingles import rank_slots, shingle_sets
from marketbars.llm.spreading import (
    shuffle_partitions,
    bloom_filter_rows,
    uniform,
    without,
)
from marketbars.operators.components import connected_components
from marketbars.operators.hints import prepare_skew_join
from marketbars.sources.scratch import materialize, materialized

# Prefixes are long enough to share _WITNESSES shingles with any similar set, plus one per _SHINGLES_PER_WITNESS
# shingles in the set. This keeps unrelated documents that share a few shingles by chance out of the same block.
_WITNESSES = 2
_SHINGLES_PER_WITNESS = 20
# Fixed overhead added to each set's shingle count, which limits the number of small sets in a stripe.
_SET_WEIGHT = 512
_TILE = ["anchor", "low", "high"]
_JOINED = "set_id long, lowest long, links long"


@dataclass(frozen=True)
class _JoinParams:
    width: int
    threshold: Fraction
    slot_ranks: np.ndarray
    stripe_weight: int

    def sets(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        return shingle_sets(rows["text"], self.width, self.slot_ranks)

    def prefix(self, shingles: np.ndarray) -> np.ndarray:
        min_overlap = -(
            -len(shingles) * self.threshold.numerator // self.threshold.denominator
        )
        return shingles[
            : len(shingles)
            - min_overlap
            + _WITNESSES
            + len(shingles) // _SHINGLES_PER_WITNESS
        ]

    def witnesses(self, size: str) -> Column:
        """Return the minimum prefix overlap between a set and any similar set, including the smallest possible one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = f"(({size} * {numerator} + {denominator - 1}) div {denominator})"
        return F.expr(
            f"least({min_overlap}, {_WITNESSES} + {min_overlap} div {_SHINGLES_PER_WITNESS})"
        )


def _compute_signatures(rows: DataFrame, join: _JoinParams) -> DataFrame:
    """Compute the size, fingerprint and prefix of each document's shingle set."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in batches:
            sets = join.sets(batch)
            prefixes = list(map(join.prefix, sets))
            offsets = lengths_to_offsets(list(map(len, prefixes))).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "prefix": pa.ListArray.from_arrays(
                        offsets, np.concatenate(prefixes).view(np.int64)
                    ),
                }
            )

    return map_texts(
        rows,
        compute_batch_signatures,
        "doc_id long, n_shingles long, fingerprint binary, prefix array<long>",
    )


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Assign each document a ``set_id`` (the lowest ID with the same non-empty set) and a group size, ``copies``."""
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    return signatures.join(
        prepare_skew_join(duplicates), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(set_id, doc_id) AS set_id",
        "coalesce(copies, 1) AS copies",
    )


def _block_entries(
    signatures: DataFrame, members: DataFrame, join: _JoinParams
) -> DataFrame:
    """Return one row per candidate representative and block ``anchor``, with the set's ``weight``.

    A set shares at least ``k = join.witnesses(...)`` prefix shingles with every similar set, so its ``k - 1`` most
    frequent shared shingles can be skipped.
    """
    representatives = members.filter("doc_id = set_id")
    prefixes = without(signatures, members.filter("doc_id <> set_id"))
    postings = prefixes.select("doc_id", F.explode("prefix").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("doc_id").alias("anchor")
    )
    shared_shingles = materialize(shingle_counts.filter("sets > 1"))
    matched = bloom_filter_rows(postings, shared_shingles, "shingle").join(
        shared_shingles, "shingle"
    )
    doc_anchors = matched.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("sets", "anchor"))).alias("shared")
    )
    n_required = (F.size("shared") - join.witnesses("n_shingles") + 1).cast("int")
    anchors = F.explode(
        F.array_distinct(F.slice("shared.anchor", 1, F.greatest(n_required, F.lit(0))))
    ).alias("anchor")
    weight = (F.col("n_shingles") + _SET_WEIGHT).alias("weight")
    entries = materialize(
        doc_anchors.join(representatives, "doc_id").select(
            "doc_id", "copies", weight, anchors
        )
    )
    blocks = entries.groupBy("anchor").agg(F.sum("weight").alias("block_weight"))
    return entries.join(prepare_skew_join(blocks), "anchor").filter(
        "weight < block_weight"
    )


def _seats(entries: DataFrame, stripe_weight: int) -> DataFrame:
    """Assign each set to a stripe in each of its blocks, collected in ``seats`` as ``(anchor, stripe, meets)``.

    A set is compared with the first ``meets`` stripes of the block. Sets flagged ``lead`` are hashed into the first
    stripes and compared with all stripes. The other sets are compared only with the ``lead`` stripes.
    """

    def count_stripes(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / stripe_weight),
            F.count_if(condition),
        )

    is_lead = F.col("lead")
    blocks = entries.groupBy("anchor").agg(
        count_stripes(is_lead).alias("front"), count_stripes(~is_lead).alias("back")
    )
    assignments = entries.join(
        prepare_skew_join(blocks.filter("front > 0")), "anchor"
    ).selectExpr(
        "*",
        "if(lead, pmod(xxhash64(doc_id), front), front + pmod(xxhash64(doc_id), back)) AS stripe",
        "if(lead, front + back, front) AS meets",
    )
    return assignments.groupBy("doc_id", "copies").agg(
        F.expr("collect_list((anchor, stripe, meets)) AS seats")
    )


def _compare_blocks(
    rows: DataFrame, entries: DataFrame, join: _JoinParams
) -> DataFrame:
    """Compare each block's ``lead`` sets with all sets in that block, using ``_join_tile``."""

    def serialize_sets(batches: Batches) -> Batches:
        for batch in batches:
            serialized = [shingles.tobytes() for shingles in join.sets(batch)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": serialized})

    assignments = materialize(_seats(entries, join.stripe_weight))
    sets = map_texts(
        bloom_filter_rows(rows, assignments, "doc_id"),
        serialize_sets,
        "doc_id long, shingles binary",
    )
    # Use a hash join to avoid sorting the shingle sets.
    assigned_sets = sets.join(assignments.hint("shuffle_hash"), "doc_id").select(
        "*", F.inline("seats")
    )
    tiles = assigned_sets.selectExpr(
        "*", "explode(sequence(0, meets - 1)) AS other"
    ).selectExpr(
        "anchor",
        "least(stripe, other) AS low",
        "greatest(stripe, other) AS high",
        "stripe <= other AS stored",
        "stripe >= other AS probing",
        "doc_id",
        "copies",
        "filter(seats.anchor, earlier -> earlier < anchor) AS earlier_anchors",
        "shingles",
    )
    by_tile = tiles.repartition(shuffle_partitions(rows.sparkSession), *_TILE).groupBy(
        *_TILE
    )
    return materialize(
        by_tile.applyInArrow(lambda tile: _join_tile(tile, join.threshold), _JOINED)
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's ``lowest`` reachable set ID and number of linked documents within a tile.

    Pairs that also share a block with an earlier anchor are skipped here, so each link is counted once.
    """
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_anchors = tile["earlier_anchors"].to_pylist()
    build_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("stored", "probing")
    )
    sets = [
        np.frombuffer(serialized, np.uint64)
        for serialized in tile["shingles"].to_pylist()
    ]
    in_block = defaultdict(lambda: np.zeros(len(ids), bool))
    for row, anchors in enumerate(earlier_anchors):
        for anchor in anchors:
            in_block[anchor][row] = True

    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    is_self_join = len(build_rows) == len(ids)
    if len(build_rows) and len(probe_rows):
        tree = PrefixTree([sets[row] for row in build_rows])
        for member, found in tree.partners(
            [sets[row] for row in probe_rows], threshold
        ):
            row, matches = (
                build_rows[member],
                probe_rows[found[found > member] if is_self_join else found],
            )
            for anchor in earlier_anchors[row]:
                matches = matches[~in_block[anchor][matches]]
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "lowest": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_roots(found: DataFrame) -> DataFrame:
    """Map each linked, non-root ``set_id`` to its root, the ``lowest`` ID in its connected component."""
    return connected_components(
        found.selectExpr("set_id AS node", "lowest AS neighbour")
    ).toDF("set_id", "lowest")


def _find_roots_skipping_known_pairs(
    rows: DataFrame, entries: DataFrame, join: _JoinParams
) -> DataFrame:
    is_large = F.col("block_weight") > join.stripe_weight
    in_sample = (
        uniform("anchor", "doc_id") * F.col("block_weight") < join.stripe_weight / 2
    )
    roots = _find_roots(
        _compare_blocks(rows, entries.withColumn("lead", ~is_large | in_sample), join)
    )
    large_block_entries = entries.filter(is_large)
    if large_block_entries.isEmpty():
        return roots
    with_roots = large_block_entries.join(
        roots, F.col("doc_id") == F.col("set_id"), "left"
    )
    with_roots = materialize(
        with_roots.withColumn("lowest", F.coalesce("lowest", "doc_id"))
    )
    component_sizes = with_roots.groupBy("anchor", "lowest").count()
    largest = component_sizes.groupBy("anchor").agg(
        F.max_by("lowest", F.struct("count", "lowest")).alias("main")
    )
    flagged_entries = with_roots.join(prepare_skew_join(largest), "anchor").withColumn(
        "lead", F.col("lowest") != F.col("main")
    )
    return _find_roots(
        roots.union(
            _compare_blocks(rows, flagged_entries, join).select("set_id", "lowest")
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    stripe_weight: int = 2**19,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the lowest ID in the connected component) for each ``doc_id``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``,
    compared using integer arithmetic. Shingles come from the full text; see ``shingle_sets``. Clusters are exact, up to
    64-bit hash collisions. ``count_links`` adds each document's ``n_links``; no pair can then be skipped, so ``n``
    distinct near duplicates take work of order ``n²``, distributed across tasks. ``stripe_weight`` is the approximate
    number of shingles per stripe and does not affect the result.

    Text that is null or has no words has no links. Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the
    text that sorts last. Other columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    rows = deduplicate_by_key(select_texts(docs))
    join = _JoinParams(
        width,
        Fraction(threshold).limit_denominator(10**6),
        rank_slots(rows, width),
        stripe_weight,
    )
    with materialized(_compute_signatures(rows, join)) as signatures:
        members = materialize(_with_representatives(signatures))
        entries = materialize(_block_entries(signatures, members, join))

    columns = ["doc_id", "n_shingles", "coalesce(lowest, set_id) AS component_id"]
    if count_links:
        matches = _compare_blocks(rows, entries.withColumn("lead", F.lit(True)), join)
        linked = (
            matches.groupBy("set_id")
            .agg(F.sum("links").alias("links"))
            .join(_find_roots(matches), "set_id", "left")
        )
        columns.append("copies - 1 + coalesce(links, 0) AS n_links")
    else:
        linked = _find_roots_skipping_known_pairs(rows, entries, join)
    return members.join(prepare_skew_join(linked), "set_id", "left").selectExpr(
        *columns
    )
