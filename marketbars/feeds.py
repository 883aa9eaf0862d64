"""Message fields, queue names and target tables for the three live feeds."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import DataType, StructType

from marketbars.schemas import DOUBLE, LONG, LONG_LIST, STRING, TABLES


class MessageField(NamedTuple):
    """A message field's target column, JSON type and whether it is optional."""

    column: str
    kind: DataType
    optional: bool = False


@dataclass(frozen=True, eq=False)
class Feed:
    """A live feed. ``instrument``, ``event_ms``, ``price`` and ``quantity`` are column names in its table."""

    name: str
    queue: str
    table: str
    instrument: str
    event_ms: str
    price: str
    quantity: str
    keys: Mapping[str, MessageField]

    @property
    def schema(self) -> StructType:
        """The schema of the feed's table."""
        return TABLES[self.table]

    def key_of(self, column: str) -> str:
        """Return the message key that maps to ``column``."""
        return next(key for key, field in self.keys.items() if field.column == column)


# Message keys are defined by the vendor. Downstream consumers depend on the queue and table names.
STOCK = Feed(
    name="stock",
    queue="stock-list",
    table="stockdata",
    instrument="symbol",
    event_ms="time_end",
    price="tick_close",
    quantity="tick_volume",
    keys={
        "sym": MessageField("symbol", STRING),
        "v": MessageField("tick_volume", LONG),
        "av": MessageField("total_volume", LONG),
        "op": MessageField("opening_price", DOUBLE, optional=True),
        "vw": MessageField("tick_vwap", DOUBLE),
        "o": MessageField("tick_open", DOUBLE),
        "c": MessageField("tick_close", DOUBLE),
        "h": MessageField("tick_high", DOUBLE),
        "l": MessageField("tick_low", DOUBLE),
        "a": MessageField("vwap", DOUBLE),
        "z": MessageField("avg_trade_size", DOUBLE),
        "s": MessageField("time_beg", LONG),
        "e": MessageField("time_end", LONG),
    },
)

CRYPTO = Feed(
    name="crypto",
    queue="crypto-list",
    table="crypto_min",
    instrument="pair",
    event_ms="time_end",
    price="tick_close",
    quantity="tick_volume",
    keys={
        "pair": MessageField("pair", STRING),
        "v": MessageField("tick_volume", DOUBLE),
        "vw": MessageField("tick_vwap", DOUBLE),
        "z": MessageField("avg_trade_size", DOUBLE),
        "o": MessageField("tick_open", DOUBLE),
        "c": MessageField("tick_close", DOUBLE),
        "h": MessageField("tick_high", DOUBLE),
        "l": MessageField("tick_low", DOUBLE),
        "s": MessageField("time_beg", LONG),
        "e": MessageField("time_end", LONG),
    },
)

OPTION = Feed(
    name="option",
    queue="options-trades-list",
    table="optionstrades",
    instrument="symbol",
    event_ms="trade_time",
    price="price",
    quantity="trade_size",
    keys={
        "sym": MessageField("symbol", STRING),
        "x": MessageField("exch_id", LONG),
        "p": MessageField("price", DOUBLE),
        "s": MessageField("trade_size", LONG),
        "c": MessageField("trade_conditions", LONG_LIST),
        "t": MessageField("trade_time", LONG),
        "q": MessageField("sequence", LONG, optional=True),
    },
)

FEEDS = (STOCK, CRYPTO, OPTION)
