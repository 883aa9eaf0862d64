"""Grouping of each symbol's bars by a target volume, without processing all of a symbol's bars in a single task.

Group boundaries depend on all earlier bars, but the only state a block needs to find its own is the volume of the
group that is open at its start. The algorithm therefore runs in three passes:

1. Per block, in parallel: build a transition table of the end state for each bar that could close the open group.
2. Per symbol, using only the transition tables: compute the actual start state of each block.
3. Per block, in parallel: assign a group number to every bar.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.blocks import (
    BLOCK_KEY,
    BLOCK_BARS,
    assign_blocks,
    join_blocks,
)

_TRANSITION_COLUMNS = ["reached", "closed", "left_open"]
_STARTS_SCHEMA = "symbol string, week bigint, block bigint, start array<bigint>"


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    return np.cumsum(np.append(0, list_array.value_lengths()))


class _VolumeBlocks:
    """The bar volumes of multiple blocks, flattened into one array.

    For a bar that closes a group, ``following`` is the index of the bar that closes the next group, or its own index
    if the block ends first. These chains are traversed by pointer jumping, vectorized over all bars.
    """

    def __init__(self, volumes: pa.Array, target: int) -> None:
        self.target = target
        self.bounds = _list_offsets(volumes)
        # A bar at or above the target volume always closes its group, so volumes can be capped to keep sums small.
        self.volumes = np.minimum(volumes.flatten().to_numpy(), target)
        self.reached = np.cumsum(self.volumes)
        self.before = (self.reached - self.volumes)[self.bounds[:-1]]
        self.block = np.repeat(np.arange(len(volumes)), np.diff(self.bounds))
        self.last = self.bounds[self.block + 1] - 1
        next_close = np.searchsorted(self.reached, self.reached + target)
        self.following = np.where(
            next_close <= self.last, next_close, np.arange(len(next_close))
        )

    def tables(self) -> pa.Array:
        """Build each block's transition table: three lists over the bars that could be its first to close a group.

        The lists hold the cumulative volume in the block and, assuming the bar closes a group, the number of groups
        closed in the block and the volume of the group left open at its end.
        """
        last_close = self.following
        hops = (self.following != np.arange(len(self.following))).astype(np.int64)
        for _ in range(BLOCK_BARS.bit_length()):
            last_close, hops = last_close[last_close], hops + hops[last_close]
        cumulative_volume = self.reached - self.before[self.block]
        candidates = np.flatnonzero(cumulative_volume - self.volumes < self.target)
        offsets = np.searchsorted(candidates, self.bounds).astype(np.int32)
        fields = (
            cumulative_volume,
            hops + 1,
            self.reached[self.last] - self.reached[last_close],
        )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, field[candidates]) for field in fields],
            _TRANSITION_COLUMNS,
        )

    def group_numbers(
        self, first_group: np.ndarray, open_volume: np.ndarray
    ) -> pa.Array:
        """Return the group number of every bar per block, given the group that is open at the block's start."""
        first_close = np.searchsorted(
            self.reached, self.before + self.target - open_volume
        )
        closes_group = np.zeros(len(self.reached), bool)
        jumps = self.following
        closes_group[first_close[first_close < self.bounds[1:]]] = True
        for _ in range(BLOCK_BARS.bit_length()):
            closes_group[jumps[closes_group]] = True
            jumps = jumps[jumps]
        closed_before = np.cumsum(closes_group) - closes_group
        numbers = (
            closed_before + (first_group - closed_before[self.bounds[:-1]])[self.block]
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), numbers)


def _compute_block_starts(
    batches: Iterator[pa.RecordBatch], target: int
) -> Iterator[pa.RecordBatch]:
    """Compute each block's start state with one transition table lookup per block, one batch at a time.

    The input must be sorted by symbol and block.
    """
    current_symbol, group_no, open_volume = None, 1, 0
    for batch in batches:
        reached, closed, left_open = (
            batch["table"].field(name).flatten().to_numpy()
            for name in _TRANSITION_COLUMNS
        )
        start_states = []
        bounds = pairwise(_list_offsets(batch["table"].field("reached")))
        for symbol, (start, stop) in zip(
            batch["symbol"].to_pylist(), bounds, strict=True
        ):
            if symbol != current_symbol:
                current_symbol = symbol
                group_no = 1
                open_volume = 0
            start_states.append([group_no, open_volume])
            close_index = start + reached[start:stop].searchsorted(target - open_volume)
            if close_index < stop:
                group_no = group_no + closed[close_index]
                open_volume = left_open[close_index]
            else:
                open_volume += reached[stop - 1]
        yield batch.drop_columns("table").append_column(
            "start", pa.array(start_states, pa.list_(pa.int64()))
        )


def with_volume_groups(
    bars: DataFrame, columns: Sequence[str], target: int
) -> DataFrame:
    """Assign each bar a ``group_no`` (1-based per symbol), keeping ``time_end``, ``tick_volume`` and ``columns``.

    Bars must have a positive volume and be unique per symbol and time. A bar is never split across groups. The bar
    that brings a group's volume to ``target`` or more closes it, and the excess does not carry over.
    """
    if target < 1:
        raise ValueError("the target volume must be positive")

    @F.arrow_udf(", ".join(f"{name} array<bigint>" for name in _TRANSITION_COLUMNS))
    def build_transition_tables(volumes: pa.Array) -> pa.Array:
        return _VolumeBlocks(volumes, target).tables()

    @F.arrow_udf("array<bigint>")
    def assign_group_numbers(volumes: pa.Array, start_states: pa.Array) -> pa.Array:
        return _VolumeBlocks(volumes, target).group_numbers(
            *start_states.flatten().to_numpy().reshape(-1, 2).T
        )

    bar = F.struct("time_end", "tick_volume", *columns)
    blocks = (
        assign_blocks(bars)
        .groupBy(*BLOCK_KEY)
        .agg(F.sort_array(F.collect_list(bar)).alias("bar"))
    )
    start_states = (
        blocks.select(
            *BLOCK_KEY, build_transition_tables("bar.tick_volume").alias("table")
        )
        .repartition("symbol")
        .sortWithinPartitions(*BLOCK_KEY)
        .mapInArrow(
            lambda batches: _compute_block_starts(batches, target), _STARTS_SCHEMA
        )
    )
    return (
        join_blocks(blocks, start_states, "start")
        .withColumn("group_no", assign_group_numbers("bar.tick_volume", "start"))
        .select("symbol", F.inline(F.arrays_zip("group_no", "bar")))
        .select("symbol", "group_no", "bar.*")
    )
