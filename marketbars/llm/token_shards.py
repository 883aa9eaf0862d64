"""Store a tokenized corpus as wavelet matrices, which can be read in full or searched without decoding.

A *shard* is one Zstandard-compressed Parquet file with a single row: a range of consecutive documents, their
lengths, and the bit-planes of their token ids. Spark writes and commits the files, so any file system it supports
works, and task retries leave no duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.documents import (
    Batches,
    as_binaries,
    lengths_to_offsets,
    deduplicate_by_key,
    map_texts,
    select_texts,
)
from marketbars.llm.vocabulary import TOKEN_ID, Encoder, Vocabulary
from marketbars.llm.wavelet import WaveletMatrix, encode_planes
from marketbars.operators.running import assign_range_chunks, with_running_sums

SHARD_SCHEMA = "first_doc_id long, last_doc_id long, doc_ids array<long>, doc_tokens array<long>, planes array<binary>"
_DOCUMENTS_PER_BATCH = 256


def _shard_row(chunks: list[tuple[np.ndarray, ...]], bit_width: int) -> pa.RecordBatch:
    doc_ids, doc_tokens, ids = map(np.concatenate, zip(*chunks, strict=True))
    columns = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "doc_tokens": doc_tokens,
    }
    columns["planes"] = list(encode_planes(ids, bit_width))
    return pa.RecordBatch.from_pylist([columns])


def write_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = 2**23,
) -> "TokenShards":
    """Write each document's token ids followed by ``end_id``, sorted by ``doc_id``. ``path`` must not exist yet.

    A shard is flushed at the end of its partition, or after the document that brings it to ``shard_tokens``, so
    documents are never split. Null or empty text encodes to just ``end_id``. Rows with a null ``doc_id`` are dropped,
    and duplicate ids keep the maximum text. Extra columns are ignored. Empty input writes a directory with no shards.
    """
    bit_width = max(vocabulary.size - 1, end_id).bit_length()
    id_dtype = np.min_scalar_type(2**bit_width - 1)

    def build_shards(batches: Batches) -> Batches:
        encode = Encoder(vocabulary, end_id)
        chunks = []
        remaining = shard_tokens
        for batch in batches:
            (ids, offsets), doc_ids, start = (
                encode(batch["text"]),
                batch["doc_id"].to_numpy(),
                0,
            )
            while start < len(batch):
                stop = min(
                    np.searchsorted(offsets, offsets[start] + max(remaining, 1)),
                    len(batch),
                )
                chunk_offsets = offsets[start : stop + 1]
                chunks.append(
                    (
                        doc_ids[start:stop].copy(),
                        np.diff(chunk_offsets),
                        ids[chunk_offsets[0] : chunk_offsets[-1]].astype(id_dtype),
                    )
                )
                start = stop
                remaining = remaining - (chunk_offsets[-1] - chunk_offsets[0])
                if remaining <= 0:
                    yield _shard_row(chunks, bit_width)
                    chunks, remaining = [], shard_tokens
        if chunks:
            yield _shard_row(chunks, bit_width)

    sorted_docs = (
        deduplicate_by_key(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = map_texts(sorted_docs, build_shards, SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).parquet(
        path, mode="errorifexists", compression="zstd"
    )
    return TokenShards(docs.sparkSession, path)


def _decode_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, WaveletMatrix]]:
    """Yield each shard's document ids, document offsets and wavelet matrix of token ids."""
    for batch in batches:
        for doc_ids, doc_tokens, planes in zip(
            batch["doc_ids"], batch["doc_tokens"], batch["planes"], strict=True
        ):
            offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
            yield doc_ids.values.to_numpy(), offsets, WaveletMatrix(
                planes.as_py(), int(offsets[-1])
            )


def _document_rows(
    doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "ids": as_binaries(ids.astype(TOKEN_ID), offsets).cast(pa.binary()),
        }
    )


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of shards. ``ids`` in results are little-endian unsigned 32-bit integers."""

    spark: SparkSession
    folder: str

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.folder)

    def directory(self) -> DataFrame:
        """Return each ``doc_id`` with its global token offset ``start`` and ``n_tokens``, without reading planes."""
        lengths = (
            self._shards()
            .select(F.inline(F.arrays_zip("doc_ids", "doc_tokens")))
            .toDF("doc_id", "n_tokens")
        )
        summed = with_running_sums(
            assign_range_chunks(lengths, "doc_id"),
            [],
            ["doc_id"],
            {"end": F.col("n_tokens")},
        )
        return summed.select(
            "doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for every document."""

        def decode_documents(batches: Batches) -> Batches:
            for doc_ids, offsets, matrix in _decode_shards(batches):
                ids = matrix.decode()
                for start in range(0, len(doc_ids), _DOCUMENTS_PER_BATCH):
                    batch_offsets = offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
                    yield _document_rows(
                        doc_ids[start : start + len(batch_offsets) - 1],
                        ids[batch_offsets[0] : batch_offsets[-1]],
                        batch_offsets - batch_offsets[0],
                    )

        return self._shards().mapInArrow(decode_documents, "doc_id long, ids binary")

    def document(self, doc_id: int) -> DataFrame:
        """Return a document's ``doc_id`` and ``ids``, if it exists. Reads one shard and decodes only that document."""

        def read_document(batches: Batches) -> Batches:
            for doc_ids, offsets, matrix in _decode_shards(batches):
                for doc_idx in np.flatnonzero(doc_ids == doc_id):
                    ids = matrix.access(
                        np.arange(offsets[doc_idx], offsets[doc_idx + 1])
                    )
                    yield _document_rows(
                        doc_ids[[doc_idx]], ids, np.array([0, len(ids)])
                    )

        matching_shard = self._shards().filter(
            (F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id)
        )
        return matching_shard.mapInArrow(read_document, "doc_id long, ids binary")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``occurrences`` for each given id, using two rank queries per plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(batches: Batches) -> Batches:
            for _, _, matrix in _decode_shards(batches):
                token_counts = np.array(
                    [matrix.count(token_id) for token_id in unique_ids], np.int64
                )
                yield pa.record_batch(
                    {"token_id": np.array(unique_ids, np.int64), "found": token_counts}
                )

        shard_counts = self._shards().mapInArrow(
            count_occurrences, "token_id long, found long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``doc_id`` and in-document ``position`` of every occurrence of a token, using select queries."""

        def find_occurrences(batches: Batches) -> Batches:
            for doc_ids, offsets, matrix in _decode_shards(batches):
                positions = matrix.find(token_id)
                doc_indices = np.searchsorted(offsets, positions, side="right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_indices],
                        "position": positions - offsets[doc_indices],
                    }
                )

        return self._shards().mapInArrow(find_occurrences, "doc_id long, position long")
