"""Weighted source mixing: compute a target size for each source and sample documents to meet it.

A source whose target is 1.3 times its size contributes every document once, plus a sample with inclusion probability
0.3. The cube method balances that sample so that its total size and document count match their expected values.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.cube import run_flight_phase, run_landing_phase
from marketbars.llm.documents import deduplicate_by_key
from marketbars.operators.running import assign_range_chunks, with_running_sums
from marketbars.sources.scratch import materialize

# Number of blocks whose undecided units are merged into one block for the next flight phase.
_BLOCKS_PER_MERGE = 128
_UNITS = "doc_id long, size long, source_no long, whole long, chance double, block long, blocks long"


def cyclic_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda _, index: F.get(
        F.lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def source_targets(
    units: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    budget: float,
    max_repeats: float,
) -> DataFrame:
    """Return ``source_no``, ``source_size``, ``source_rows`` and ``target`` for each ``source``.

    ``budget`` times the total size is allocated by weight. Each source is capped at ``max_repeats`` times its own
    size, and the excess is redistributed (water-filling). All sources below their cap get the same amount per unit
    of weight, which is computed in a single pass over the sources in the order in which they reach their caps.
    """
    sizes = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    name_order = ["unnamed", "source"]
    sizes = assign_range_chunks(
        materialize(sizes.withColumn("unnamed", F.isnull("source"))), *name_order
    )
    numbered = with_running_sums(sizes, [], name_order, {"number": F.lit(1)})
    sources = numbered.selectExpr(
        "source", "source_size", "source_rows", "number - 1 AS source_no"
    )
    weight = F.greatest(
        weight_fn(F.col("source"), F.col("source_no")).cast("double"), F.lit(0.0)
    )
    sources = sources.withColumns(
        {"weight": weight, "most": F.col("source_size") * float(max_repeats)}
    )

    cap_order = ["full_at", "source_no"]
    sources = assign_range_chunks(
        materialize(sources.withColumn("full_at", F.try_divide("most", "weight"))),
        *cap_order
    )
    amounts = {
        "sizes": F.col("source_size"),
        "weights": F.col("weight"),
        "limits": F.expr("if(weight > 0, most, 0)"),
    }
    cumulative = with_running_sums(sources, [], cap_order, amounts).filter("weight > 0")
    remaining = F.col("sizes_total") * float(budget) - F.expr("limits - most")
    per_weight = (
        cumulative.select(
            F.max(remaining / F.expr("weights_total - weights + weight"))
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("weight") * per_weight, "most").alias("target")
    return materialize(
        sources.select("source", "source_no", "source_size", "source_rows", target)
    )


def _run_block_flights(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Run the flight phase on each block, followed by the landing phase if the source has only one block."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        rng = np.random.default_rng([seed, level, block["doc_id"][0].as_py() % 2**64])
        probabilities = run_flight_phase(
            block["chance"].to_numpy(), block["size"].to_numpy(), rng
        )
        if block["blocks"][0].as_py() == 1:
            probabilities = run_landing_phase(
                probabilities, block["size"].to_numpy(), rng
            )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probabilities)
        )

    return materialize(
        units.groupBy("source_no", "block").applyInArrow(sample_block, _UNITS)
    )


def _round_probabilities(units: DataFrame, seed: int, level: int = 0) -> DataFrame:
    """Round every ``chance`` to 0 or 1 by sampling per block, then merging undecided units into fewer blocks."""
    sampled = _run_block_flights(units, seed, level)
    is_undecided = F.expr("chance > 0 AND chance < 1")
    if sampled.filter(is_undecided).isEmpty():
        return sampled
    block = F.floor(F.col("block") / _BLOCKS_PER_MERGE)
    n_blocks = F.ceil(F.col("blocks") / _BLOCKS_PER_MERGE)
    merged = sampled.filter(is_undecided).withColumns(
        {"block": block, "blocks": n_blocks}
    )
    return sampled.filter(~is_undecided).union(
        _round_probabilities(merged, seed, level + 1)
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    budget: float = 1.0,
    max_repeats: float = 4,
    seed: int = 0,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``size``, ``source``, ``source_size``, the source's ``target`` and the sampled ``copies`` per ``doc_id``.

    ``docs`` requires ``doc_id``, ``source`` and a ``size`` in words or tokens. ``weight_fn`` receives a source's name
    and zero-based index (code point order, nulls last); see ``source_targets``. A source's sampled size deviates from
    its target by at most about half its largest document. Sources of any size are sampled in blocks of about
    ``block_rows`` documents, and the result is deterministic for a given ``seed`` regardless of partitioning.

    A null source is treated as its own source. Null or negative sizes and weights count as 0, and a source of size 0
    contributes nothing. Documents of equal size have equal inclusion probabilities. Rows with a null ``doc_id`` are
    dropped, and the greatest row is kept for duplicate ids. Other columns are ignored. Empty input returns no rows.
    """
    columns = [
        "bigint(doc_id) AS doc_id",
        "greatest(bigint(size), 0) AS size",
        "string(source) AS source",
    ]
    units = deduplicate_by_key(materialize(docs.selectExpr(*columns)))
    targets = source_targets(units, weight_fn, budget, max_repeats)
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    n_blocks = F.ceil(F.col("source_rows") / block_rows)
    units = units.join(targets, units.source.eqNullSafe(targets.source)).select(
        "doc_id",
        "size",
        "source_no",
        F.floor(rate).alias("whole"),
        (rate % 1).alias("chance"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_blocks).alias("block"),
        n_blocks.alias("blocks"),
    )
    mixed = _round_probabilities(units, seed).join(targets, "source_no")
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        "whole + bigint(chance) AS copies",
    )
