"""A prefix tree over globally ordered sets, used for Jaccard similarity search.

The tree is path-compressed: an edge holds all elements shared at that depth by the sets below it. Probe sets traverse
the tree in batches. The overlap with an edge is computed once for the whole subtree, and a subtree is pruned for a
probe as soon as the elements remaining on both sides can no longer bring the similarity up to the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from marketbars.llm.documents import lengths_to_offsets

# Probes are batched so that the membership matrix (tree elements by probes) fits in this many cells.
_TABLE_CELLS = 2**25


@dataclass
class _Node:
    """A tree node whose ``edge`` spans depths ``start`` to ``stop``.

    ``members`` lists the sets that end here; ``shortest`` and ``longest`` bound the set sizes in the subtree.
    """

    members: list[int]
    start: int
    stop: int = 0
    edge: Sequence[int] = ()
    shortest: int = 0
    longest: int = 0
    children: list["_Node"] = field(default_factory=list)


def _common_depth(sets: Sequence[np.ndarray], start: int) -> int:
    first, depth = sets[0], min(map(len, sets))
    for other in sets[1:]:
        mismatches = first[start:depth] != other[start:depth]
        if mismatches.any():
            depth = start + int(mismatches.argmax())
    return depth


class PrefixTree:
    """A compressed prefix tree of one or more non-empty sets, each given as an array in ascending order."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(codes, np.cumsum(list(map(len, sets)))[:-1])
        self._root = _Node(list(range(len(sets))), 0)
        stack = [self._root]
        while stack:
            stack += self._branch(stack.pop())

    def _branch(self, node: _Node) -> list[_Node]:
        """Move the sets that extend past a node's edge into new child nodes, and return the children."""
        sets = [self._sets[set_id] for set_id in node.members]
        node.shortest, node.longest = min(map(len, sets)), max(map(len, sets))
        node.stop = _common_depth(sets, node.start)
        node.edge = sets[0][node.start : node.stop]
        by_next_element = {}
        for set_id, elements in zip(node.members, sets, strict=True):
            by_next_element.setdefault(
                elements[node.stop] if len(elements) > node.stop else None, []
            ).append(set_id)
        node.members = by_next_element.pop(None, [])
        node.children = [
            _Node(set_ids, node.stop) for set_ids in by_next_element.values()
        ]
        return node.children

    def partners(
        self, probes: Sequence[np.ndarray], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` with Jaccard similarity of at least ``threshold``. Pairs are unique."""
        batch_size = max(1, _TABLE_CELLS // len(self._elements))
        for offset in range(0, len(probes), batch_size):
            for set_id, matches in self._walk(
                probes[offset : offset + batch_size], threshold
            ):
                yield set_id, offset + matches

    def _walk(
        self, probes: Sequence[np.ndarray], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        sizes = np.array(list(map(len, probes)))
        elements = np.concatenate(probes)
        n_codes = len(self._elements)
        codes = np.searchsorted(self._elements, elements) % n_codes
        in_tree = self._elements[codes] == elements
        codes = codes[in_tree]
        probe_ids = np.repeat(np.arange(len(probes)), sizes)[in_tree]
        membership = np.zeros((n_codes, len(probes)), np.uint8)
        membership[codes, probe_ids] = 1
        keys = probe_ids * n_codes + codes
        ends = lengths_to_offsets(np.bincount(probe_ids, minlength=len(probes)))[1:]

        def meets_threshold(
            overlap: np.ndarray, summed_sizes: np.ndarray
        ) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (summed_sizes - overlap) * threshold.numerator
            )

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, candidates, overlap = stack.pop()
            if len(node.edge):
                overlap = (
                    overlap
                    + membership[node.edge].sum(axis=0, dtype=np.uint32)[candidates]
                )
                remaining = ends[candidates] - np.searchsorted(
                    keys, candidates * n_codes + node.edge[-1], side="right"
                )
                max_overlap = overlap + np.minimum(remaining, node.longest - node.stop)
                can_match = meets_threshold(
                    max_overlap, sizes[candidates] + node.shortest
                )
                candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates):
                for set_id in node.members:
                    yield set_id, candidates[
                        meets_threshold(overlap, sizes[candidates] + node.stop)
                    ]
                stack += [(child, candidates, overlap) for child in node.children]
