"""Strict JSON parsing.

By default ``from_json`` accepts single quotes and NaN, ignores trailing content, keeps partially parsed records, and
coerces any value into a string field. That is too permissive for validation. ``parse`` handles the first three cases.
To enforce a field's type, read it as a VARIANT and pass it to ``strict_cast``.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from marketbars.functions import ColumnOrName
from marketbars.functions.epoch import TIME_FORMAT, parse_time
from marketbars.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    LONG_LIST,
    STRING,
    TIMESTAMP,
    struct,
)

ANY_VALUE = VariantType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}
# Randomised so that input data cannot predict or forge the key.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:16]}"

# VARIANT types accepted for each target column type.
_ACCEPTED_VARIANT_TYPES = {
    STRING: ["STRING"],
    BOOLEAN: ["BOOLEAN"],
    LONG: ["BIGINT"],
    DOUBLE: ["BIGINT", "DECIMAL", "DOUBLE"],
}


def parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse JSON as ``data_type``, returning null unless it is exactly one matching value whose numbers fit their types.

    The text is wrapped in an object and followed by a sentinel key. The wrapper has exactly the two expected keys only
    if there is no trailing content, which would either add keys or close the object early.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        text,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = F.from_json(
        wrapped,
        struct(**{_SENTINEL_KEY: MapType(STRING, data_type)}, unfit=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        return F.isnull(result["unfit"]) & (
            F.map_keys(result[_SENTINEL_KEY]) == F.lit(["value", _SENTINEL_KEY])
        )

    return F.get(F.filter(F.array(parsed), is_valid), 0)[_SENTINEL_KEY]["value"]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value for duplicate keys in a VARIANT, as other JSON parsers do, instead of failing the parse.

    Spark only exposes this as a session config, which must stay set until the plan has executed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to ``data_type``, returning null for a null value or a type mismatch.

    For example, ``"1"`` and ``1.0`` are not accepted as integers.
    """
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin(_ACCEPTED_VARIANT_TYPES[data_type]),
        value.try_cast(data_type.simpleString()),
    )


def is_not_null(value: Column) -> Column:
    """Check whether a VARIANT is neither SQL null nor JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def json_kind(value: Column) -> Column:
    """Return a VARIANT's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    json_types = {
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "VOID": "null",
    }
    json_types |= {
        name.upper(): name for name in ("string", "boolean", "object", "array")
    }
    outer_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.map_from_arrays(F.lit(list(json_types)), F.lit(list(json_types.values())))[
        outer_type
    ]


def as_text(value: Column) -> Column:
    """Cast a VARIANT to a string. Strings are unquoted, nested values become JSON and JSON null becomes SQL null."""
    return value.try_cast("string")


def json_object(columns: Sequence[ColumnOrName]) -> Column:
    """Serialise columns to single-line JSON, preserving order and null fields, with timestamps in whole seconds."""
    return F.to_json(
        F.struct(*columns),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT},
    )


class Record:
    """Schema for a JSON object with typed fields, any of which may be missing or null. Unknown fields are ignored.

    Parsing with ``wire_type`` validates numeric fields; ``is_unfit`` covers the checks the parser cannot perform.
    """

    def __init__(self, field_types: Mapping[str, DataType]) -> None:
        self._kinds = field_types
        type_overrides = {STRING: ANY_VALUE, TIMESTAMP: STRING}
        self.wire_type: StructType = struct(
            **{
                key: type_overrides.get(data_type, data_type)
                for key, data_type in field_types.items()
            }
        )

    def is_unfit(self, parsed: Column) -> Column:
        """Check whether any string, timestamp or integer array field has an invalid value. Never returns null."""
        is_invalid = F.lit(False)
        for key, data_type in self._kinds.items():
            if data_type == STRING:
                is_invalid |= ~F.schema_of_variant(parsed[key]).isin("STRING", "VOID")
            elif data_type == TIMESTAMP:
                is_invalid |= F.isnotnull(parsed[key]) & F.isnull(
                    parse_time(parsed[key])
                )
            elif data_type == LONG_LIST:
                is_invalid |= F.exists(parsed[key], F.isnull)
        return is_invalid.eqNullSafe(True)

    def values(self, column: str) -> dict[str, Column]:
        """Return a valid record's fields cast to their declared types, keyed by field name."""
        return {
            key: F.expr(f"try_cast({column}.{key} AS {data_type.simpleString()})")
            for key, data_type in self._kinds.items()
        }
