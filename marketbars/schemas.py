"""Schemas for all inputs and tables. Timestamps are in UTC; bigint time columns are epoch milliseconds."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
LONG_LIST = ArrayType(LONG)


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Live second bars cover [time_beg, time_end). History rows share this schema, but their time_end is the
# *start* of the minute, matching the vendor's timestamp, and their time_beg is null.
STOCK_BAR = struct(
    symbol=STRING,
    tick_volume=LONG,
    total_volume=LONG,
    opening_price=DOUBLE,
    tick_vwap=DOUBLE,
    tick_open=DOUBLE,
    tick_close=DOUBLE,
    tick_high=DOUBLE,
    tick_low=DOUBLE,
    vwap=DOUBLE,
    avg_trade_size=DOUBLE,
    time_beg=LONG,
    time_end=LONG,
    tdate=TIMESTAMP,
    save_date=TIMESTAMP,
)

CRYPTO_BAR = struct(
    pair=STRING,
    tick_volume=DOUBLE,
    tick_vwap=DOUBLE,
    avg_trade_size=DOUBLE,
    tick_open=DOUBLE,
    tick_close=DOUBLE,
    tick_high=DOUBLE,
    tick_low=DOUBLE,
    time_beg=LONG,
    time_end=LONG,
    tdate=TIMESTAMP,
    save_date=TIMESTAMP,
)

OPTION_TRADE = struct(
    underlying_symbol=STRING,
    symbol=STRING,
    strike=DOUBLE,
    option_type=STRING,
    expiration=TIMESTAMP,
    expiration_timestamp=LONG,
    price=DOUBLE,
    trade_size=LONG,
    trade_time=LONG,
    exch_id=LONG,
    trade_conditions=STRING,
    tdate=TIMESTAMP,
    save_date=TIMESTAMP,
    sequence=LONG,
)

# A raw vendor minute bar: volume, VWAP, open, close, high, low, start of the minute,
# trade count, the day's open and the day's average price.
VENDOR_BAR = struct(
    symbol=STRING,
    v=DOUBLE,
    vw=DOUBLE,
    o=DOUBLE,
    c=DOUBLE,
    h=DOUBLE,
    l=DOUBLE,
    t=LONG,
    n=LONG,
    op=DOUBLE,
    a=DOUBLE,
    fetched_at=TIMESTAMP,
)

# A vendor bar with its source response ID and its position in that response.
LANDED_BAR = struct(struct(response_id=LONG, bar_no=IntegerType()), VENDOR_BAR)

# Columns common to every company table. The table build adds any other fields the vendor sends.
COMPANY = struct(
    ticker=STRING,
    name=STRING,
    active=BOOLEAN,
    primary_exchange=STRING,
    sic_code=STRING,
    market_cap=DOUBLE,
    total_employees=LONG,
    list_date=STRING,
    description=STRING,
    address=STRING,
    branding=STRING,
)

LISTING_LINE = struct(line_no=LONG, line_text=STRING)
# The raw vendor response to a request for a symbol's details or bars.
RESPONSE = struct(response_id=LONG, symbol=STRING, fetched_at=TIMESTAMP, body=STRING)
SPLIT = struct(ticker=STRING, execution_date=STRING, split_from=DOUBLE, split_to=DOUBLE)
LOAD_ATTEMPT = struct(
    log_id=LONG,
    run_id=LONG,
    symbol=STRING,
    started_at=TIMESTAMP,
    fetch_ms=LONG,
    save_ms=LONG,
    failure=STRING,
)
FRAME = struct(frame_id=LONG, feed=STRING, received_at=TIMESTAMP, raw=STRING)
QUEUE_MESSAGE = struct(message_id=LONG, queue_name=STRING, body=STRING)

TABLES = {
    "symbol_master": LISTING_LINE,
    "company_details": RESPONSE,
    "companies": COMPANY,
    "stock_splits": SPLIT,
    "load_log": LOAD_ATTEMPT,
    "raw_bars": VENDOR_BAR,
    "stockdata_hist": STOCK_BAR,
    "stockdata": STOCK_BAR,
    "crypto_min": CRYPTO_BAR,
    "optionstrades": OPTION_TRADE,
    "live_frames": FRAME,
    "queue_messages": QUEUE_MESSAGE,
    "bar_responses": RESPONSE,
}
