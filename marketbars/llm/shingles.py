"""Word shingle sets as 64-bit hashes, with a global frequency ordering that puts rare shingles first."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketbars.llm.documents import Batches, lengths_to_offsets, map_texts

_SLOT_BITS = 18
_SLOTS = 2**_SLOT_BITS
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values *= multiplier
        values ^= values >> 31
    return values


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(
    texts: pa.Array, width: int, slot_ranks: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words yields
    one shingle, and a text with no words yields none. With ``slot_ranks``, each hash drops its slot bits and takes the
    slot's rank as its leading bits. This adds no collisions and sorts the rarest shingles first.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()[is_word]],
        np.repeat(offsets[1:], width - 1),
        0,
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        hashes = _mix_hashes(hashes + padded[i : i + len(hashes)])
    if slot_ranks is not None:
        hashes = (
            slot_ranks[hashes & _SLOTS - 1].astype(np.uint64) << 64 - _SLOT_BITS
            | hashes >> _SLOT_BITS
        )

    sets = []
    for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + text_idx * (width - 1)
        count = max(stop - start - width + 1, min(stop - start, 1))
        sets.append(_sorted_unique(hashes[padded_start : padded_start + count]))
    return sets


def rank_slots(df: DataFrame, width: int) -> np.ndarray:
    """Count the shingles of every ``text`` in a fixed number of hash slots, and rank the slots by count.

    A shingle shared by many documents raises its slot's count above the collision noise, so boilerplate ranks last.
    """

    def count_slots(batches: Batches) -> Batches:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            slots = np.concatenate(shingle_sets(batch["text"], width)) & _SLOTS - 1
            counts += np.bincount(slots.view(np.int64), minlength=_SLOTS)
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_texts(df.select("text"), count_slots, "slot long, n long")
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["slot"].to_numpy(), totals["n"].to_numpy(), _SLOTS)
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)
