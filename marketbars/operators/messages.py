"""Encode and decode queue messages, which hold table rows as JSON objects keyed by column name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import Feed
from marketbars.functions.json_values import Record, json_object, parse
from marketbars.operators.hints import with_column_computed_once
from marketbars.schemas import struct


def encode(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``queue_name`` and JSON message ``body`` to each row of a feed's table."""
    return df.withColumns(
        {"queue_name": F.lit(feed.queue), "body": json_object(feed.schema.names)}
    )


def decode(messages: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split a feed's messages into valid table rows and rejected messages with their ``reason``.

    Keys map to columns by exact name; missing keys become null and unknown keys are ignored. A message is rejected
    individually if it is not a JSON object (``malformed``), if a value does not fit its column type (``bad_type``),
    or if it has no event time (``null_time``).
    """
    record = Record({column.name: column.dataType for column in feed.schema})
    parsed = F.col("record")
    reason = (
        F.when(
            F.isnull(parsed),
            F.when(F.isnull(parse("body", struct())), "malformed").otherwise(
                "bad_type"
            ),
        )
        .when(record.is_unfit(parsed), "bad_type")
        .when(F.isnull(parsed[feed.event_ms]), "null_time")
    )
    feed_df = messages.filter(F.col("queue_name") == feed.queue)
    classified = with_column_computed_once(
        feed_df, "record", parse("body", record.wire_type)
    ).withColumn("reason", reason)
    valid_df = (
        classified.filter("reason IS NULL")
        .withColumns(record.values("record"))
        .select(*feed.schema.names)
    )
    return valid_df, classified.filter("reason IS NOT NULL").drop("record")
