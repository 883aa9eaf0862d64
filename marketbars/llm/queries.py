"""Corpus operators configured with their production parameters, exposed as functions of ``(spark, data_dir)``.

For operators that produce token ids or spans, the queries report digests, which are easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import neighbours
from marketbars.llm.credentials import find_credentials
from marketbars.llm.documents import (
    deduplicate_by_key,
    load_table,
    text_or_empty,
    select_texts,
)
from marketbars.llm.exact_dedup import find_exact_duplicates, lower_ascii
from marketbars.llm.jaccard_join import cluster_near_duplicates
from marketbars.llm.language_id import train_language_model, identify_languages
from marketbars.llm.mixing import mix_sources, cyclic_weights
from marketbars.llm.packing import split_into_pieces, place_pieces
from marketbars.llm.sharding import assign_shards, links_within_groups
from marketbars.llm.token_counts import count_tokens
from marketbars.llm.token_shards import write_shards
from marketbars.llm.vocabulary import Vocabulary
from marketbars.sources.scratch import materialize, create_scratch_dir

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 1.5 times the corpus word count, with cyclic weights 5, 2, 1 and at most 2 copies per document."""
    n_words = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).alias("size")
    return mix_sources(
        docs.select("doc_id", "source", n_words),
        cyclic_weights([5, 2, 1]),
        budget=1.5,
        max_repeats=2,
    )


def pattern_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the placement of each piece."""
    vocabulary = Vocabulary.load(tokenizer_file)
    pieces = split_into_pieces(
        load_table(spark, data_dir), vocabulary, SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(load_table(spark, data_dir), Vocabulary.load(tokenizer_file))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, mark the document to keep in each group and add the text digest."""
    docs = deduplicate_by_key(select_texts(load_table(spark, data_dir)))
    digests = docs.select(
        "doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs, lower_ascii).join(digests, "doc_id")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by at least 85% Jaccard similarity on four-word shingles."""
    return cluster_near_duplicates(load_table(spark, data_dir), width=4, threshold=0.85)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training to measure accuracy."""
    docs = load_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    doc_metadata = deduplicate_by_key(
        select_texts(load_table(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "unhex(sha2(text, 256)) AS digest",
    )
    doc_metadata = materialize(doc_metadata)
    assignments = assign_shards(
        doc_metadata, links_within_groups(doc_metadata, "digest"), n_shards
    )
    return assignments.join(
        doc_metadata.select("doc_id", "text_crc32"), "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential counts, a digest of strong matches, and all ``spans`` as ``kind:start:end``."""
    strong_spans = F.filter("spans", lambda span: span.strong)
    kinds = ("assign", "access", "hex")
    return find_credentials(load_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        F.sha2(_format_spans(strong_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def wavelet_token_files(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the corpus as token shards in scratch space, then read back each document's metadata and checksum."""
    output_dir = f"{create_scratch_dir(spark)}/shards"
    shards = write_shards(
        load_table(spark, data_dir),
        output_dir,
        Vocabulary.load(tokenizer_file),
        end_id=0,
    )
    return shards.directory().join(
        shards.documents().select("doc_id", F.crc32("ids").alias("ids_crc32")), "doc_id"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by 100."""
    vectors = load_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    mixed = standard_mix(load_table(spark, data_dir))
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


QUERIES = (
    pattern_packing,
    token_counts,
    exact_duplicates,
    jaccard_classes,
    language_predictions,
    balanced_shards,
    credential_scan,
    wavelet_token_files,
    nearest_neighbours,
    source_mix,
)
