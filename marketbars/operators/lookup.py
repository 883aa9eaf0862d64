"""A lookup join that handles key skew where adaptive query execution does not: in a stateful stream, or before an
aggregation on the join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``df`` to a snapshot of ``lookup``.

    The lookup is broadcast if its estimated size is at most ``max_broadcast_bytes``. Otherwise the join is salted:
    each key's rows are spread over several buckets, and its lookup row is replicated to each bucket.
    """
    lookup = checkpoint(lookup)
    lookup_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup), list(keys))
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))
    )
    return (
        df.withColumn("salt", F.pmod(F.hash(*df.columns), _SALT_BUCKETS))
        .join(salted_lookup, [*keys, "salt"])
        .drop("salt")
    )
