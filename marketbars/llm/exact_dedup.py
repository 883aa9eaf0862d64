"""Find exact duplicates in stages: compare lengths, then prefix hashes, then full content hashes.

Each stage processes only the groups that still have more than one member. Text is never shuffled, and every grouping
is an aggregation, so large duplicate groups are reduced map-side.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.documents import deduplicate_by_key, select_texts
from marketbars.llm.spreading import bloom_filter_rows
from marketbars.operators.hints import prepare_skew_join
from marketbars.sources.scratch import materialize


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key combination occurs more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return df.join(prepare_skew_join(duplicate_keys), list(keys), "left_semi")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    prefix_chars: int = 64,
) -> DataFrame:
    """Return ``keep_id`` (the largest ID with the same text), ``group_size`` and a ``kept`` flag for each ``doc_id``.

    Texts are compared after ``normalize``, which must work character by character and preserve byte length.
    The first pass records each text's length and hashes its first ``prefix_chars`` characters. The second normalizes
    the full text of the remaining candidates and hashes it with SHA-256. Candidates are selected with
    ``bloom_filter_rows``, whose false positives only form singleton groups.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the text that sorts
    last. Other columns are ignored, and empty input produces empty output.
    """
    rows = deduplicate_by_key(select_texts(docs))
    prefix_hash = F.xxhash64(normalize(F.substring("text", 1, prefix_chars))).alias(
        "prefix_hash"
    )
    signatures = materialize(
        rows.select("doc_id", F.octet_length("text").alias("length"), prefix_hash)
    )
    candidates = _filter_duplicate_keys(
        materialize(_filter_duplicate_keys(signatures, "length")),
        "length",
        "prefix_hash",
    )

    full_hash = F.unhex(F.sha2(normalize(F.col("text")), 256)).alias("full_hash")
    hashed = materialize(
        bloom_filter_rows(rows, candidates, "doc_id").select("doc_id", full_hash)
    )
    groups = hashed.groupBy("full_hash").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicates = hashed.join(
        prepare_skew_join(groups.filter("group_size > 1")), "full_hash"
    )
    all_docs = signatures.select("doc_id").join(duplicates, "doc_id", "left")
    return all_docs.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )
