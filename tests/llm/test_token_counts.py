"""Tests that per-word tokenization and token counts match the tokenizer library's output for the full text."""

import json

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import queries
from marketbars.llm import vocabulary as vocabulary_module
from marketbars.llm.documents import text_slices
from marketbars.llm.token_counts import count_merges, count_tokens
from marketbars.llm.vocabulary import Encoder, Vocabulary, WordCache
from tests.llm.corpus import write_documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|>1aZé汉\u00a0\u0085\u2003\u3000\x1c\x7f😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return Encoder(vocabulary, end_id=7)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_tokenizer_library(encode, library_ids, texts):
    ids, offsets = encode(pa.array(["ignored", *texts])[1:])
    actual = [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [[*library_ids(text), 7] for text in texts]


def test_count_merges_prefers_lowest_rank_then_leftmost_pair():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("abcd", {("a", "b"): 0, ("b", "c"): 1, ("c", "d"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_token_counts_match_tokenizer_library(spark, tmp_path, library_ids):
    combinations = [
        first + second + third
        for first in TEXT_FRAGMENTS
        for second in TEXT_FRAGMENTS
        for third in (" x", "\nx", "'s", "")
    ]
    rows = with_edge_case_rows(
        [*combinations, generate_text(1, 20_000), " a" * 512, " a" * 513]
    )
    counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, write_documents(tmp_path, rows)),
        [(*row, row[2] > 512) for row in counts],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, vocabulary, library_ids
):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(
        count_tokens(invalid_utf8_df, vocabulary),
        [(1, 5, len(library_ids("a\ufffdb")))],
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(vocabulary_module, "_MEMO_BYTES", 100)
    cache_misses, long_word = [], "c" * 100
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.binary_length(words)
    )
    batches = (["a", "bb"], [long_word, "bb"], ["a"])
    assert [
        cache(pa.array(words, pa.large_string())).to_pylist() for words in batches
    ] == [[1, 2], [100, 2], [1]]
    assert cache_misses == ["a", "bb", long_word, "a"]


def test_text_slices_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["x" * 2_000_000, "", "y" * 9_000_000, "z"]})
    slices = list(text_slices([batch.slice(0, 0), batch]))
    assert len(slices) > 1
    assert pa.concat_batches(slices) == batch


def test_rejects_tokenizer_with_normalizer(vocabulary, tmp_path):
    definition = json.loads(vocabulary.definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{tmp_path}/lower.json")
