"""Helpers that limit skew and shuffle cost: deterministic chunked ordering and Bloom pre-filtering for joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.running import CHUNK

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size regardless of the key count.
BLOOM_FILTER_WORDS = 2**19


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def with_random_order(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Add ``lot``, a sort key hashed from the columns, and a ``chunk`` that is monotonic in it, for running sums.

    The order does not depend on the number of chunks, so results are the same on clusters of any size.
    """
    n_chunks = shuffle_partitions(df.sparkSession)
    return df.withColumn("lot", uniform(*columns)).withColumn(
        CHUNK, F.floor(F.col("lot") * n_chunks)
    )


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 18), BLOOM_FILTER_WORDS)
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_idx.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (F.col("sieve_word") == word_idx) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df``, without shuffling ``df``. The key types must match.

    Uses a blocked Bloom filter of bounded size. The false positive rate is under 1% for a million keys and rises
    with the key count, so an exact join or aggregation must follow.
    """
    return _bloom_join(df, keys_df, key, "left_semi")


def without(df: DataFrame, excluded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the exact anti-join of ``df`` with ``excluded``, shuffling only the rows that match a Bloom filter."""
    excluded = excluded.select(F.col(key).cast(df.schema[key].dataType))
    false_positives = bloom_filter_rows(df, excluded, key).join(
        excluded, key, "left_anti"
    )
    return _bloom_join(df, excluded, key, "left_anti").unionByName(false_positives)
