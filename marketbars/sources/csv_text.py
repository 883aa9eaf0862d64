"""CSV for database bulk loading: no header, null as an empty field, the empty string as ``""``.

Spark's CSV reader conflates nulls with empty strings and normalizes line endings inside quotes, so it cannot verify
that an export is lossless. Records are therefore written and read with plain text functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketbars.functions import literally_named
from marketbars.schemas import STRING
from marketbars.sources.compaction import verify_rows_match, with_checksums

RECORD_TEXT = "record_text"

# Records can span lines, so files are not splittable and are read whole. This limit keeps them to tens of megabytes.
_RECORDS_PER_FILE = 100_000
_QUOTED = '"[^"]*+"'
_RECORD = rf'((?:[^"\n]++|{_QUOTED})*+)\n'
_FIELD = rf"((?:{_QUOTED})++|[^,]*+),"


def _encode(column: StructField) -> Column:
    text = literally_named(column.name).cast("string")
    if column.dataType == STRING:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when((text == "") | text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _decode(field: Column, column: StructField) -> Column:
    text = F.nullif(field, F.lit(""))
    if column.dataType == STRING:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(field.startswith('"'), unquoted).otherwise(text)
    return text.cast(column.dataType).alias(column.name)


def read_csv_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Parse exported CSV using ``schema``, keeping each raw record in the ``RECORD_TEXT`` column."""
    files_df = spark.read.text(folder, wholetext=True)
    records_df = files_df.select(
        F.explode_outer(F.regexp_extract_all("value", F.lit(_RECORD))).alias(
            RECORD_TEXT
        )
    )
    fields = F.regexp_extract_all(F.concat(RECORD_TEXT, F.lit(",")), F.lit(_FIELD))
    values = (
        _decode(F.get("fields", index), column) for index, column in enumerate(schema)
    )
    return records_df.dropna().withColumn("fields", fields).select(*values, RECORD_TEXT)


def export_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as UTF-8 CSV to ``folder``, which must not already exist, and return the data read back from it.

    Raises if the export differs from ``rows`` in any column. The input is scanned only once.
    """
    observed_df, observation = with_checksums(rows)
    records_df = observed_df.select(F.concat_ws(",", *map(_encode, rows.schema)))
    records_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(folder)
    exported_df = read_csv_text(rows.sparkSession, folder, rows.schema)
    verify_rows_match(rows, exported_df, observation.get)
    return exported_df
