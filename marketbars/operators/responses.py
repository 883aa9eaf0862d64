"""Parse vendor bar responses, which are JSON arrays of minute bars without a symbol field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketbars.functions import json_values
from marketbars.operators.hints import with_column_computed_once
from marketbars.schemas import LANDED_BAR, RESPONSE, VENDOR_BAR, struct

MALFORMED = "malformed"

_BAR_FIELD_TYPES = {
    column.name: column.dataType
    for column in VENDOR_BAR
    if column.name not in RESPONSE.names
}


def _cast_bar_values(bar: Column, oversized_time: int | None) -> Column:
    values = {
        key: json_values.strict_cast(bar[key], data_type)
        for key, data_type in _BAR_FIELD_TYPES.items()
    }
    is_overflow = F.schema_of_variant(bar["t"]).endswith(",0)") & F.isnull(
        bar["t"].try_cast("long")
    )
    values["t"] = F.coalesce(values["t"], F.when(is_overflow, oversized_time))
    return F.when(
        F.isnotnull(bar), F.struct(*(value.alias(key) for key, value in values.items()))
    )


def with_bars(responses: DataFrame, oversized_time: int | None = None) -> DataFrame:
    """Parse each response into ``bars``, which is null unless the entire body is a single JSON array of objects.

    A missing or mistyped value becomes null without affecting other values. An integer ``t`` that overflows 64 bits
    becomes ``oversized_time``. Only bodies that fail the typed parse fall back to the second, slower parse.
    """
    json_values.allow_duplicate_keys(responses.sparkSession)
    typed = json_values.parse("body", ArrayType(struct(**_BAR_FIELD_TYPES)))
    untyped = json_values.parse(
        "body",
        ArrayType(struct(**dict.fromkeys(_BAR_FIELD_TYPES, json_values.ANY_VALUE))),
    )
    bars = F.coalesce(
        typed, F.transform(untyped, lambda bar: _cast_bar_values(bar, oversized_time))
    )
    parsed = with_column_computed_once(responses, "bars", bars)
    return parsed.withColumn(
        "bars", F.when(F.forall("bars", F.isnotnull), F.col("bars"))
    )


def explode_bars(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per bar, with the response ID, symbol, fetch time and 1-based ``bar_no``."""
    bars = parsed.select(
        "response_id",
        "symbol",
        "fetched_at",
        F.posexplode("bars").alias("place", "bar"),
    )
    return bars.selectExpr("*", "place + 1 AS bar_no", "bar.*").select(
        *LANDED_BAR.names
    )
