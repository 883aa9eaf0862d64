"""Streaming upserts that keep the highest-ranked row per key.

Rows are selected by a max aggregation, so upserts are order-independent and idempotent, and late data is never dropped.
The target table is the only state.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.feeds import STOCK, Feed
from marketbars.functions.epoch import HOUR_MS
from marketbars.operators.versions import BAR_KEY, greatest_per_key, live_ranking
from marketbars.schemas import DOUBLE, LONG, STOCK_BAR, STRING, TIMESTAMP, struct
from marketbars.sources.compaction import compact_small_writes
from marketbars.sources.table import TableLayout, Table
from marketbars.streaming.runtime import KEPT_VERSIONS, MicroBatch, StreamManager

LATEST_PRICE = struct(
    asset_class=STRING,
    instrument=STRING,
    event_ms=LONG,
    save_date=TIMESTAMP,
    last_price=DOUBLE,
)
BATCHES_PER_FOLD = 16


class MaxByKeyTable:
    """A table of the maximum row per key, ranked by the non-key columns in schema order, for frequently updated keys.

    Each batch appends only its own maximum rows. The table is compacted every ``BATCHES_PER_FOLD`` batches and
    superseded data is cleaned up, so both write volume and storage stay proportional to the number of keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
    ) -> None:
        self._table = Table(spark, location, schema, kept_versions=KEPT_VERSIONS)
        self._keys = keys
        self._ranking = [name for name in schema.names if name not in keys]

    def read(self) -> DataFrame:
        """Return the highest-ranked row for each key."""
        return self._fold(self._table.read())

    def add(self, rows: DataFrame) -> None:
        """Upsert rows idempotently."""
        if len(self._table.paths(self._table.version.folders)) < BATCHES_PER_FOLD:
            self._table.append(self._fold(rows))
        else:
            self._table.rewrite(
                lambda existing_df: self._fold(existing_df.unionByName(rows))
            )

    def _fold(self, rows: DataFrame) -> DataFrame:
        return greatest_per_key(rows, self._keys, self._ranking)


def latest_prices(spark: SparkSession, location: str) -> MaxByKeyTable:
    """Open the table at ``location`` that holds the latest price per instrument."""
    return MaxByKeyTable(spark, location, LATEST_PRICE, ["asset_class", "instrument"])


def upsert_current_bars(
    streams: StreamManager,
    bars: DataFrame,
    location: str,
    partition_ms: int = 4 * HOUR_MS,
) -> Table:
    """Upsert bars by symbol and time, with corrections replacing earlier versions.

    The table is partitioned into ``partition_ms`` intervals. New bars are appended, and only files holding an earlier
    version of a bar are rewritten. Corrections arrive quickly, so these are mostly small files from recent batches.
    """
    table = Table(
        bars.sparkSession,
        location,
        STOCK_BAR,
        TableLayout({"period": f"time_end DIV {partition_ms}"}, BAR_KEY),
    )

    def upsert_batch(batch: MicroBatch) -> None:
        table.rewrite(
            lambda existing_df: greatest_per_key(
                existing_df.unionByName(batch.rows), BAR_KEY, live_ranking(STOCK)
            ),
            table.isolate(
                batch.rows,
                BAR_KEY,
                table.parts_for(batch.rows) if table.version.folders else [],
            ),
        )
        compact_small_writes(table)

    streams.for_each_batch("current-bars", bars.dropna(subset=BAR_KEY), upsert_batch)
    return table


def upsert_latest_prices(
    streams: StreamManager, sources: Mapping[Feed, DataFrame], location: str
) -> MaxByKeyTable:
    """Upsert each instrument's latest price by event time from multiple feed streams."""
    price_dfs = (
        df.select(
            F.lit(feed.name), feed.instrument, feed.event_ms, "save_date", feed.price
        ).toDF(*LATEST_PRICE.names)
        for feed, df in sources.items()
    )
    valid_df = reduce(DataFrame.union, price_dfs).filter(
        "instrument IS NOT NULL AND last_price > 0"
    )
    table = latest_prices(valid_df.sparkSession, location)
    streams.for_each_batch(
        "latest-prices", valid_df, lambda batch: table.add(batch.rows)
    )
    return table
