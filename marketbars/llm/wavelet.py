"""Wavelet matrix: an integer sequence stored as bit-planes that support access, rank and select queries.

See Claude and Navarro, "The Wavelet Matrix", 2012. Plane 0 holds the highest bit of every value. The values are then
stably sorted by that bit, plane 1 holds their next bit, and so on. Equal values end up contiguous.
"""

from collections.abc import Iterator

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
# Positions take eight bytes each, so values are processed in chunks of this size to bound memory use.
_CHUNK_SIZE = 2**16


class BitPlane:
    """A vector of ``length`` bits, packed in little-endian bit order, with a rank index entry per 64-bit word."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.length = length
        self._words = np.frombuffer(
            packed.ljust(8 * (length // 64 + 1), b"\0"), _WORD_DTYPE
        )
        self._ones_before = np.zeros(len(self._words), np.min_scalar_type(length))
        np.cumsum(
            np.bitwise_count(self._words[:-1]),
            dtype=self._ones_before.dtype,
            out=self._ones_before[1:],
        )
        self.zeros = length - int(self.rank(np.array([length]))[0])

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self._words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(_WORD_DTYPE) & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        low_bits = self._words[positions >> 6] & (
            np.uint64(1) << (positions & 63).astype(_WORD_DTYPE)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6].astype(np.int64) + np.bitwise_count(
            low_bits
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given 0-based ranks."""
        word_ranks = self._ones_before.astype(np.int64)
        word_ranks = word_ranks if bit else 64 * np.arange(len(word_ranks)) - word_ranks
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        bits = np.unpackbits(
            self._words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        prefix_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word_idx + (
            prefix_counts <= (ranks - word_ranks[word_idx]).astype(np.uint8)[:, None]
        ).sum(axis=1)

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, following the values that have the given bits in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _sorting_moves(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield a stable sort by ``bits`` in chunks, as (chunk start, relative source positions, target slice)."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = bits[start : start + _CHUNK_SIZE]
        for bit, positions in enumerate(map(np.flatnonzero, (~chunk, chunk))):
            yield start, positions, slice(
                write_offsets[bit], write_offsets[bit] + len(positions)
            )
            write_offsets[bit] += len(positions)


def encode_planes(values: np.ndarray, bit_width: int) -> Iterator[bytes]:
    """Yield the packed bit-planes of unsigned values that fit in ``bit_width`` bits."""
    for shift in reversed(range(bit_width)):
        bits = (values & 1 << shift) != 0
        ordered = np.empty_like(values)
        yield np.packbits(bits, bitorder="little").tobytes()
        for start, positions, target in _sorting_moves(bits):
            # Positions are always in bounds; "clip" mode is used because it writes to ``out`` without buffering.
            values[start:].take(positions, out=ordered[target], mode="clip")
        values = ordered


class WaveletMatrix:
    """A sequence of ``length`` values. Accessing or counting one value takes constant time per plane."""

    def __init__(self, planes: list[bytes], length: int) -> None:
        self.length = length
        self._planes = [BitPlane(packed, length) for packed in planes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.descend(bits, positions)
        return values

    def decode(self) -> np.ndarray:
        """Decode all values by inverting the sorts from the last plane up, which is faster than accessing each."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            values[plane.zeros :] |= 1 << shift
            restored = np.empty_like(values)
            for start, positions, target in _sorting_moves(plane.unpacked()):
                restored[start:][positions] = values[target]
            values = restored
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``value`` in positions ``[start, stop)``."""
        return len(self._run(value, start, self.length if stop is None else stop))

    def find(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        run = self._run(value, 0, self.length)
        positions = np.arange(run.start, run.stop)
        for shift, plane in enumerate(reversed(self._planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run(self, value: int, start: int, stop: int) -> range:
        """Return the range that the occurrences of ``value`` in ``[start, stop)`` occupy after the final sort."""
        if value >> len(self._planes):
            return range(0)
        bounds = np.array([start, stop])
        for shift, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            bounds = plane.descend(value >> shift & 1, bounds)
        return range(*bounds.tolist())
