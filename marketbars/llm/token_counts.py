"""Count tokens by applying BPE merges with a heap and a linked list, without looking up token ids."""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from marketbars.llm.documents import (
    Batches,
    lengths_to_offsets,
    map_texts,
    select_texts,
)
from marketbars.llm.vocabulary import Vocabulary, WordCache


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word in O(n log n), merging the lowest rank first and the leftmost pair on ties.

    A symbol spans ``start`` to ``next_start[start]``. A merge leaves stale heap entries for its former neighbours;
    they are detected by their outdated offsets and skipped when popped.
    """
    length, get_rank = len(word), ranks.get
    pair_ranks = enumerate(map(get_rank, zip(word, word[1:], strict=False)))
    heap = [
        (rank, start, start + 1, start + 2)
        for start, rank in pair_ranks
        if rank is not None
    ]
    heapify(heap)
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    n_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, None, start
        n_merges += 1
        merged = word[start:end]
        previous = prev_start[start]
        if (
            previous >= 0
            and (rank := get_rank((word[previous:start], merged))) is not None
        ):
            heappush(heap, (rank, previous, start, end))
        if (
            end < length
            and (rank := get_rank((merged, word[end : next_start[end]]))) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    return n_merges


def _word_counter(vocabulary: Vocabulary) -> WordCache:
    merges = json.loads(vocabulary.definition)["model"]["merges"]
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(merges)
    }
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_word(word: str) -> int:
        segments = special_pattern.split(word)
        pre_tokens = [
            symbols for segment in segments for symbols, _ in pre_tokenize(segment)
        ]
        return (
            len(segments)
            - 1
            + sum(len(symbols) - count_merges(symbols, ranks) for symbols in pre_tokens)
        )

    return WordCache(
        lambda words: pa.array(
            map(count_word, words.to_numpy(zero_copy_only=False)), pa.int64()
        )
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, in one pass without a shuffle.

    The token count is the number of bytes minus the number of merges. A special token counts as one token, as in
    the ``tokenizers`` library. Null or empty text has zero tokens. Every input row yields one output row, including
    duplicates and rows with a null ``doc_id``. Extra columns are ignored, and empty input produces empty output.
    """

    def count_partition(batches: Batches) -> Batches:
        word_counter = _word_counter(vocabulary)
        for batch in batches:
            words = vocabulary.words(batch["text"])
            token_offsets = lengths_to_offsets(
                word_counter(words.distinct).to_numpy()[words.codes]
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = np.diff(token_offsets[words.bounds])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_texts(
        select_texts(docs), count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
