"""Byte-level BPE vocabularies, applied once per distinct word instead of once per occurrence.

A byte-level BPE tokenizer always splits at the end of a run of letters, before the last whitespace character preceding
a visible one, and after that whitespace if it is a newline. Texts are split at these boundaries with vectorized
operations, wherever ASCII alone identifies them and no special token is affected. Only uncached words are tokenized.
"""

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketbars.llm.documents import as_binaries, as_bytes, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_MEMO_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[code]`` for each of ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. It is serialized with the tasks, so executors do not need the file."""

    definition: str
    specials: tuple[str, ...]
    token_bytes: np.ndarray

    @staticmethod
    def load(path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
        )
        return Vocabulary(
            definition,
            tuple(token["content"] for token in config["added_tokens"]),
            token_bytes,
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return len(self.token_bytes)

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` without truncation or padding, leaving parallelism to Spark by default."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def words(self, texts: pa.Array) -> Words:
        """Split texts into words that tokenize the same in isolation as in context."""
        data, text_offsets = as_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        encoded = as_binaries(data, word_offsets).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_string())
        return Words(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_visible = np.arange(256) > ord(" ")
        is_terminator = np.arange(256) < 128
        is_visible[
            [*_WIDE_SPACE_LEADS, *(special.encode()[0] for special in self.specials)]
        ] = False
        is_terminator[list("".join(self.specials).encode())] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True

        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        last_spaces = spaces[is_visible[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        is_boundary[last_spaces] = is_boundary[
            last_spaces[data[last_spaces] == ord("\n")] + 1
        ] = True
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        letter_run_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
        )
        is_boundary[letter_run_ends[is_terminator[data[letter_run_ends]]]] = True
        return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        model.get("ignore_merges"),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    is_byte_bpe = (
        model.get("type") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    return is_byte_bpe and pre_tokenizer.get("use_regex", True) and not any(unsupported)


class WordCache:
    """Memoizes a per-word function in Arrow arrays, clearing the cache when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each of the distinct ``words``, computing only cache misses."""
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._forget()
        # Look up the cached words in the input rather than the reverse, as the input's hash table is much smaller.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        return self._values.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._values = self._compute(self._words)


class Encoder:
    """Encodes texts to the same ids as ``tokenizers``, adding no special tokens except ``end_id`` after each text."""

    def __init__(self, vocabulary: Vocabulary, end_id: int) -> None:
        self._vocabulary = vocabulary
        self._end_id = end_id
        self._ids_of = WordCache(
            partial(_encode_words, vocabulary.tokenizer(), vocabulary.token_bytes)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = self._vocabulary.words(texts)
        data, word_offsets = as_bytes(self._ids_of(words.distinct).take(words.codes))
        offsets = word_offsets[words.bounds] // TOKEN_ID.itemsize
        return np.insert(
            data.view(TOKEN_ID), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return each word's packed ids. Words starting with a space and a letter cannot merge, so are encoded jointly."""
    is_joinable = pc.match_substring_regex(words, "^ [A-Za-z]").to_numpy(
        zero_copy_only=False
    )
    order = np.argsort(is_joinable, kind="stable")
    n_separate = np.count_nonzero(~is_joinable)
    reordered = words.take(order)
    strings = reordered.to_numpy(zero_copy_only=False)
    ids = array("I")
    joined = (
        ["".join(group)] for group in batched(strings[n_separate:], _WORDS_PER_CALL)
    )
    for texts in chain(batched(strings[:n_separate], _WORDS_PER_CALL), joined):
        ids.fromlist(
            tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        )
    ids = np.array(ids, TOKEN_ID)
    offsets = np.searchsorted(
        lengths_to_offsets(token_bytes[ids]),
        lengths_to_offsets(pc.binary_length(reordered).to_numpy()),
    )
    return as_binaries(ids, offsets).take(np.argsort(order))
