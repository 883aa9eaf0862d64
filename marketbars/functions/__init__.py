"""Column expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def literally_named(name: str) -> Column:
    """Return a column reference with the name quoted, so dots and backticks are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")
