r"""Pipe-delimited text for database bulk loading: no header, no quoting, ``\N`` for null."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketbars.functions import literally_named
from marketbars.schemas import STRING

SEPARATOR = "|"
NULL = r"\N"

# Characters that must be escaped in a field, and their escape sequences.
_ESCAPES = [("\\", r"\\"), ("|", r"\|"), ("\n", r"\n"), ("\r", r"\r")]
# On read, replace escaped backslashes and pipes with placeholders first, so every remaining pipe is a delimiter.
_ESCAPE_PLACEHOLDERS = [(r"\\", r"\b"), (r"\|", r"\p")]
_UNESCAPES = [(r"\n", "\n"), (r"\r", "\r"), (r"\p", "|"), (r"\b", "\\")]


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )


def _encode(column: StructField) -> Column:
    value = literally_named(column.name)
    text = (
        _apply_replacements(value, _ESCAPES)
        if column.dataType == STRING
        else value.cast("string")
    )
    return F.coalesce(text, F.lit(NULL))


def _decode(text: Column, column: StructField) -> Column:
    text = F.nullif(text, F.lit(NULL))
    value = (
        _apply_replacements(text, _UNESCAPES)
        if column.dataType == STRING
        else text.cast(column.dataType)
    )
    return value.alias(column.name)


def write_bulk_text(df: DataFrame, folder: str) -> None:
    """Write one UTF-8 line per row to ``folder``, which must not already exist."""
    df.select(F.concat_ws(SEPARATOR, *map(_encode, df.schema))).write.text(folder)


def read_bulk_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Parse bulk-load text using ``schema``, keeping each raw line in ``line_text``."""
    fields = F.split(
        _apply_replacements(F.col("value"), _ESCAPE_PLACEHOLDERS), rf"\{SEPARATOR}"
    )
    lines_df = spark.read.text(folder).select(
        fields.alias("fields"), F.col("value").alias("line_text")
    )
    return lines_df.select(
        *(
            _decode(F.get("fields", index), column)
            for index, column in enumerate(schema)
        ),
        "line_text",
    )
