"""Approximate nearest neighbour search in Euclidean distance, using LSH collision counting on single projections.

See Gan et al., "Locality-Sensitive Hashing Scheme Based on Dynamic Collision Counting", 2012, and Huang et al.,
"Query-Aware Locality-Sensitive Hashing", 2015. The index keeps the vectors sorted along each of many random
directions. A vector *collides* with a query along a direction if it lies in a window centred on the query. Windows
widen with the search radius without reindexing, and exact distances are computed for vectors with enough collisions.

The index is a table of bounded-size *segments*. Queries are grouped into blocks, and each task searches one segment
for one block, so neither side is broadcast or has to fit in memory. A segment is shuffled once per block, so it stores
only the vectors and their sort order along each direction. The projections are recomputed with one matrix product.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketbars.llm.documents import deduplicate_by_key
from marketbars.llm.spreading import shuffle_partitions
from marketbars.sources.scratch import materialize

SEGMENT_SCHEMA = "dims int, segment long, ids binary, vectors binary, members binary"

_TILE_KEY = ["dims", "segment", "block"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 256
_RADIUS_PROBES = 16
_MEMBER_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LshConfig:
    """Parameters for building and searching an LSH index.

    A window extends ``half_width`` radii to either side, and the radius grows by a factor of ``growth``. The collision
    threshold is ``margin`` standard deviations below the expected count for a vector at the radius, so a larger margin
    improves recall at the cost of more distance computations. Directions are random and independent of the data.
    """

    projections: int = 128
    half_width: float = 1.3
    growth: float = 1.15
    margin: float = 1.2
    segment_rows: int = 8192
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.segment_rows <= np.iinfo(_MEMBER_DTYPE).max // 2:
            raise ValueError("segment_rows must be from 1 to 32767")

    def directions(self, dims: int) -> np.ndarray:
        """Return rows of random orthogonal bases, scaled so that a distance d projects with standard deviation d."""
        rng = np.random.default_rng([self.seed, dims])
        shape = (dims, min(dims, self.projections))
        bases = [
            np.linalg.qr(rng.normal(size=shape))[0].T
            for _ in range(-(-self.projections // dims))
        ]
        return np.vstack(bases)[: self.projections] * math.sqrt(dims)

    @property
    def threshold(self) -> int:
        """The minimum collision count at which a vector's exact distance is computed."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            1, math.floor(self.projections * collision_prob - self.margin * stddev)
        )


DEFAULT_LSH_CONFIG = LshConfig()


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a double-precision ``embedding``, dropping vectors that are null, zero or not all finite.

    Rows with a null ``vec_id`` are dropped, and the greatest vector is kept for duplicate ids.
    """
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return deduplicate_by_key(
        df.filter(f"{is_finite} AND exists(embedding, x -> x <> 0)"), "vec_id"
    )


def _assign_hash_groups(
    df: DataFrame, group_rows: int, group_col: str
) -> tuple[DataFrame, int]:
    """Add ``dims`` and a group column, and return the result with the number of groups.

    Groups are assigned by hashing the id, so duplicate vectors are spread across groups.
    """
    n_groups = max(1, math.ceil(df.count() / group_rows))
    return (
        df.withColumns(
            {
                "dims": F.size("embedding"),
                group_col: F.pmod(F.xxhash64("vec_id"), n_groups),
            }
        ),
        n_groups,
    )


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32 if that is lossless; otherwise return them unchanged."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def build_index(df: DataFrame, config: LshConfig = DEFAULT_LSH_CONFIG) -> DataFrame:
    """Index the output of ``select_valid_vectors`` as ``SEGMENT_SCHEMA`` rows, which can be stored like any table."""

    def build_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        vectors = _embedding_matrix(group)
        members = np.argsort(config.directions(vectors.shape[1]) @ vectors.T, axis=1)
        arrays = {
            "ids": group["vec_id"].to_numpy(),
            "vectors": _downcast_if_lossless(vectors),
            "members": members.astype(_MEMBER_DTYPE),
        }
        serialized = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table(
            {"dims": group["dims"][:1], "segment": group["segment"][:1], **serialized}
        )

    grouped, _ = _assign_hash_groups(
        select_valid_vectors(df), config.segment_rows, "segment"
    )
    return materialize(
        grouped.groupBy("dims", "segment").applyInArrow(build_segment, SEGMENT_SCHEMA)
    )


class _Segment:
    """A deserialized index segment, with vectors sorted by id.

    For each direction, ``_positions`` holds the sorted projections and ``_members`` the corresponding vector indices.
    """

    def __init__(self, row: dict, config: LshConfig) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self._hashing = config
        itemsize = len(row["vectors"]) // (len(self.ids) * row["dims"])
        self._vectors = (
            np.frombuffer(row["vectors"], f"f{itemsize}")
            .reshape(len(self.ids), -1)
            .astype(float)
        )
        self._members = np.frombuffer(row["members"], _MEMBER_DTYPE)
        self._directions = config.directions(row["dims"])
        projected = self._directions @ self._vectors.T
        positions = np.take_along_axis(
            projected, self._members.reshape(projected.shape), axis=1
        )
        # Keep the projections sorted even if this machine rounds the matrix product differently.
        self._positions = np.maximum.accumulate(positions, axis=1)

    def _distances(self, indices: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self._vectors[indices] - query).sum(axis=1))

    def _first_radius(self, k: int) -> float:
        """Return the smallest positive k-th neighbour distance among a few probe vectors. This only affects speed."""
        radii = [
            np.sort(self._distances(slice(None), probe))[: k + 1][-1]
            for probe in self._vectors[:_RADIUS_PROBES]
        ]
        return min(filter(None, radii), default=np.abs(self._vectors).max())

    def _windows(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the window start and stop offsets into ``_members`` for each query and direction."""
        half_widths = self._hashing.half_width * radii
        bounds = [
            [
                values.searchsorted(centre - half_widths, "left"),
                values.searchsorted(centre + half_widths, "right"),
            ]
            for values, centre in zip(self._positions, centres, strict=True)
        ]
        return np.transpose(bounds) + np.arange(len(centres)) * len(self.ids)

    def _collisions(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        member_slices = map(
            self._members.__getitem__, map(slice, starts.tolist(), stops.tolist())
        )
        return np.bincount(
            np.concatenate(list(member_slices)), minlength=len(self.ids)
        ).astype(np.int16)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's neighbour indices and distances, stopping once ``k`` lie within its search radius."""
        centres = self._directions @ queries.T
        threshold = self._hashing.threshold
        counts = np.zeros((len(queries), len(self.ids)), np.int16)
        unverified = query_ids[:, None] != self.ids
        nearest = [(np.zeros(0, np.intp), np.zeros(0))] * len(queries)
        radii = np.full(len(queries), self._first_radius(k))
        is_active = np.ones(len(queries), bool)
        prev_windows = self._windows(centres, np.zeros(len(queries)))[:, [0, 0]]
        while len(active := np.flatnonzero(is_active)):
            for query, (starts, stops) in zip(
                active, self._windows(centres[:, active], radii[active]), strict=True
            ):
                prev_starts, prev_stops = prev_windows[query]
                counts[query] += self._collisions(
                    np.append(starts, prev_stops), np.append(prev_starts, stops)
                )
                prev_windows[query] = starts, stops
                candidates = np.flatnonzero(
                    (counts[query] >= threshold) & unverified[query]
                )
                unverified[query, candidates] = False
                indices = np.append(nearest[query][0], candidates)
                distances = np.append(
                    nearest[query][1], self._distances(candidates, queries[query])
                )
                top_k = np.lexsort((indices, distances))[:k]
                nearest[query] = indices[top_k], distances[top_k]
                kth_distance = distances[top_k[-1]] if len(top_k) == k else np.inf
                is_active[query] = (
                    kth_distance > radii[query] and unverified[query].any()
                )
                radii[query] = min(radii[query] * self._hashing.growth, kth_distance)
        return nearest


def search(
    index: DataFrame, queries: DataFrame, k: int, config: LshConfig = DEFAULT_LSH_CONFIG
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact distance as ``score``.

    ``config`` must match the one used to build the index. Queries are filtered by ``select_valid_vectors``, and other
    columns are ignored. Each query is compared with vectors of the same dimension, excluding its own id; if there are
    fewer than ``k``, all are returned. Ties are broken by the smaller id. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tile(segments: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        for segment in (_Segment(row, config) for row in segments.to_pylist()):
            for offset in range(0, len(query_block), _QUERIES_PER_BATCH):
                batch = query_block.slice(offset, _QUERIES_PER_BATCH)
                query_ids = batch["vec_id"].to_numpy()
                indices, distances = zip(
                    *segment.search(query_ids, _embedding_matrix(batch), k), strict=True
                )
                ids = [
                    np.repeat(query_ids, list(map(len, indices))),
                    segment.ids[np.concatenate(indices)],
                ]
                results.append(
                    pa.table([*ids, np.concatenate(distances)], _RESULT_SCHEMA.names)
                )
        return pa.concat_tables(results)

    def replicate_to_tiles(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
        replicated = df.withColumn(
            group_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1)))
        )
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), *_TILE_KEY
        ).groupBy(*_TILE_KEY)

    query_blocks, n_blocks = _assign_hash_groups(
        select_valid_vectors(queries), config.block_rows, "block"
    )
    n_segments = (index.select(F.max("segment")).first()[0] or 0) + 1
    tiles = replicate_to_tiles(index, "block", n_blocks).cogroup(
        replicate_to_tiles(query_blocks, "segment", n_segments)
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
