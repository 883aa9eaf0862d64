"""Exact exponential moving averages (EMAs) over series of any length, using only built-in expressions.

The recurrence ``y = a * x + (1 - a) * previous y`` is linear, so each symbol's bars can be split into short blocks.
The EMA at step k of a block is ``(1 - a) ** k * (seed + the sum of a * x / (1 - a) ** j over the steps 1..k)``. The
sum is a window aggregate within the block, and ``seed`` is the EMA at the block's first bar. Only the seeds are
computed sequentially, from one summary per block. The calendar limits these to a few hundred per symbol per year.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.blocks import (
    BLOCK_KEY,
    assign_blocks,
    join_blocks,
    week_window,
)

# Up to this weight, (1 - a) ** -k stays well within the range of a double at every step of a block.
_MAX_WEIGHT = 0.4


@dataclass(frozen=True)
class EmaSpec:
    """An EMA definition with output column ``name`` and smoothing factor ``weight``.

    ``value`` takes the current and previous bars as structs. The previous bar is null for a symbol's first bar.
    """

    name: str
    weight: float
    value: Callable[[Column, Column], Column]

    def __post_init__(self) -> None:
        if not 0 < self.weight <= _MAX_WEIGHT:
            raise ValueError(
                f"the weight of {self.name} must be above 0 and at most {_MAX_WEIGHT}"
            )

    def decay(self, steps: Column) -> Column:
        """Return the decay factor after ``steps`` bars."""
        return F.pow(F.lit(1 - self.weight), steps)


def _with_terms(
    blocks: DataFrame, columns: Sequence[str], specs: Sequence[EmaSpec]
) -> DataFrame:
    """Add one column per EMA, named after it, with the bar's contribution to the block sum."""
    step = F.col("step")
    bar = F.struct(*columns)
    previous = F.col("previous")
    terms = {
        spec.name: F.when(
            step > 0, spec.weight * spec.value(bar, previous) / spec.decay(step)
        ).otherwise(0)
        for spec in specs
    }
    lagged_bar = F.struct(
        *(F.lag(name).over(week_window()).alias(name) for name in columns)
    )
    return blocks.withColumn("previous", lagged_bar).withColumns(terms)


def _compute_block_seeds(
    blocks: DataFrame, columns: Sequence[str], specs: Sequence[EmaSpec]
) -> DataFrame:
    """Compute ``seeds``, the array of EMA values at the first bar of each block."""
    block_summaries = blocks.groupBy(*BLOCK_KEY).agg(
        F.struct(*(F.min_by(name, "step").alias(name) for name in columns)).alias(
            "first_bar"
        ),
        F.struct(*(F.max_by(name, "step").alias(name) for name in columns)).alias(
            "last_bar"
        ),
        F.max("step").alias("steps"),
        *(F.sum(spec.name).alias(spec.name) for spec in specs),
    )
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct(*block_summaries.columns[1:]))
    ).alias("summary")

    def append_seeds(acc: Column, block: Column) -> Column:
        prev_index = F.size(acc) - 1
        prev_block = F.get("summary", prev_index)
        prev_seeds = F.get(acc, prev_index)
        seeds = []
        for i, spec in enumerate(specs):
            value = spec.value(block["first_bar"], prev_block["last_bar"])
            decayed_ema = spec.decay(prev_block["steps"] + 1) * (
                prev_seeds[i] + prev_block[spec.name]
            )
            seeds.append(F.coalesce(spec.weight * value + decayed_ema, value))
        return F.array_append(acc, F.array(*seeds))

    return (
        block_summaries.groupBy("symbol")
        .agg(sorted_summaries)
        .withColumn(
            "seeds",
            F.aggregate(
                "summary", F.array().cast("array<array<double>>"), append_seeds
            ),
        )
        .select("symbol", F.inline(F.arrays_zip("summary", "seeds")))
        .select("symbol", "summary.week", "summary.block", "seeds")
    )


def exponential_averages(
    bars: DataFrame, columns: Sequence[str], specs: Sequence[EmaSpec]
) -> DataFrame:
    """Compute each EMA per ``symbol`` at every distinct ``time_end``.

    Each EMA is initialized to its first input value. ``columns`` lists the columns read by the specs' ``value``.
    """
    blocks = _with_terms(assign_blocks(bars), columns, specs)
    running_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ema_columns = [
        (
            spec.decay(F.col("step"))
            * (F.col("seeds")[i] + F.sum(spec.name).over(running_window))
        ).alias(spec.name)
        for i, spec in enumerate(specs)
    ]
    return join_blocks(
        blocks, _compute_block_seeds(blocks, columns, specs), "seeds"
    ).select("symbol", "time_end", *ema_columns)
