"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
only the ``documents`` columns, drop rows with a null ``doc_id``, and deduplicate by ``doc_id``, keeping the greatest
row per key. Every stage returns an empty result for empty input.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.documents import deduplicate_by_key, load_table
from marketbars.llm.exact_dedup import find_exact_duplicates, lower_ascii
from marketbars.llm.jaccard_join import cluster_near_duplicates
from marketbars.llm.language_id import (
    LETTER,
    UNDETERMINED,
    train_language_model,
    identify_languages,
)
from marketbars.llm.packing import split_into_pieces, assemble_sequences, place_pieces
from marketbars.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, standard_mix
from marketbars.llm.spreading import without
from marketbars.llm.vocabulary import Vocabulary
from marketbars.session import build_session
from marketbars.sources.scratch import materialize, materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Below this score no language accounts for a significant share of the text. An even mix of two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def _load_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language prediction.

    The model is trained on the labelled rows. A null ``lang`` alone does not exclude a row. If no row is labelled,
    every text containing a letter is kept.
    """
    docs = _load_documents(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return without(docs, materialize(identify_languages(docs, model).filter(~is_known)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    docs = _load_documents(docs)
    duplicate_ids = (
        find_exact_duplicates(docs, lower_ascii).filter("NOT kept").select("doc_id")
    )
    return without(docs, materialize(duplicate_ids))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 80% Jaccard similarity on five-word shingles.

    Texts without words are always kept.
    """
    docs = _load_documents(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, width=5, threshold=0.8)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return without(docs, materialize(duplicate_ids))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document zero, one or two times with its original id.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    docs = _load_documents(docs)
    copy_counts = materialize(
        standard_mix(docs).filter("copies > 0").select("doc_id", "copies")
    )
    # Use a shuffle hash join to avoid sorting rows that carry the full text.
    sampled_docs = docs.join(copy_counts.hint("shuffle_hash"), "doc_id")
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and split every row, returning each piece with its token ``ids`` and its position in a sequence.

    Duplicates and rows with null ids are included. A null or empty text yields one piece containing only the end
    token. Use ``packing.assemble_sequences`` to combine the result into one row per sequence.
    """
    pieces = split_into_pieces(
        docs, Vocabulary.load(), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in scratch space and deleted once the next has been written.
    """
    docs, (*upstream_stages, (_, final_stage)) = load_table(spark, sf_dir), STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in upstream_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        metavar="PATH",
        required=True,
        help="a folder that holds the table documents",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        required=True,
        help="a folder that does not exist yet",
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session("corpus pipeline"), args.data)).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
