"""Option contract symbols: underlying, expiry as yyMMdd, C or P, and the strike in thousandths as eight digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions import ColumnOrName, as_column
from marketbars.functions.epoch import DAY_MS, HOUR_MS, utc_time

# Market conventions: the feed's symbol prefix, the UTC hour of expiry, strike units and shares per contract.
FEED_PREFIX = "O:"
EXPIRY_HOUR = 20
STRIKE_SCALE = 1_000
SHARES_PER_CONTRACT = 100


def strip_feed_prefix(feed_symbol: ColumnOrName) -> Column:
    """Strip one leading feed prefix, if present, to get the contract symbol in its stored format."""
    symbol = as_column(feed_symbol)
    return F.when(
        symbol.startswith(FEED_PREFIX), F.substr(symbol, F.lit(len(FEED_PREFIX) + 1))
    ).otherwise(symbol)


def _expiry_date(symbol: Column) -> Column:
    year, month, day = (
        F.substring(symbol, position, 2) for position in (-15, -13, -11)
    )
    return F.concat(F.lit("20"), F.concat_ws("-", year, month, day)).try_cast("date")


def is_contract(symbol: ColumnOrName) -> Column:
    """Check that a symbol has all four components and a valid expiry date. Returns false for null."""
    symbol = as_column(symbol)
    return (
        symbol.isNotNull()
        & symbol.rlike(r"(?s).\d{6}[CP]\d{8}\z")
        & _expiry_date(symbol).isNotNull()
    )


def contract_fields(symbol: ColumnOrName) -> dict[str, Column]:
    """Parse a valid symbol into named columns. Offsets count from the end because the underlying may contain digits."""
    symbol = as_column(symbol)
    expiry_date = _expiry_date(symbol)
    expiry_ms = F.unix_date(expiry_date).cast("long") * DAY_MS + EXPIRY_HOUR * HOUR_MS
    return {
        "underlying_symbol": F.left(symbol, F.length(symbol) - 15),
        "expiry_date": expiry_date,
        "option_type": F.substring(symbol, -9, 1),
        "strike": F.substring(symbol, -8, 8).try_cast("long") / STRIKE_SCALE,
        "expiration_timestamp": expiry_ms,
        "expiration": utc_time(expiry_ms),
    }


def contract_symbol(
    underlying: ColumnOrName,
    expiry: ColumnOrName,
    option_type: ColumnOrName,
    strike: ColumnOrName,
) -> Column:
    """Build a contract symbol. Returns null if the strike does not fit in eight digits."""
    scaled_strike = F.round(as_column(strike) * STRIKE_SCALE).try_cast("long")
    symbol = F.concat(
        underlying,
        F.date_format(as_column(expiry).cast("date"), "yyMMdd"),
        option_type,
        F.lpad(scaled_strike.cast("string"), 8, "0"),
    )
    return F.when(scaled_strike.between(0, 10**8 - 1), symbol)


def format_conditions(codes: ColumnOrName) -> Column:
    """Format an array of condition codes as a comma-separated string for storage, e.g. ``209, 233``."""
    return F.array_join(as_column(codes).cast("array<string>"), ", ")


def parse_condition_codes(text: ColumnOrName) -> Column:
    """Parse a comma-separated string into an array of distinct condition codes."""
    codes = F.transform(F.split(text, ","), lambda code: F.trim(code))
    return F.array_distinct(F.array_remove(codes, ""))


def premium(price: ColumnOrName = "price", size: ColumnOrName = "trade_size") -> Column:
    """Compute a trade's total premium: price * size * contract multiplier."""
    return as_column(price) * as_column(size) * SHARES_PER_CONTRACT
