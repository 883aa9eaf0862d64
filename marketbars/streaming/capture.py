"""Live capture: normalise raw frames into rows and publish them to a queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.feeds import Feed
from marketbars.functions.json_values import json_object
from marketbars.operators import frames
from marketbars.schemas import FRAME, LONG, STRING, TIMESTAMP, struct
from marketbars.sources.queues import (
    QUARANTINE,
    UNKNOWN_KEYS,
    queue_folder,
    read_messages,
    read_rows,
)
from marketbars.sources.table import Table
from marketbars.streaming.runtime import KEPT_VERSIONS, MicroBatch, StreamManager

REJECTED_FRAME_SCHEMA = struct(FRAME, outcome=STRING)
DRIFT_SCHEMA = struct(
    feed=STRING,
    field_name=STRING,
    messages=LONG,
    frames=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)


def _build_queue_message(
    queue_name: str, body: Column | None = None, record: Column | None = None
) -> Column:
    return F.struct(
        F.lit(queue_name).alias("queue_name"),
        F.lit(body).alias("body"),
        F.lit(record).alias("record"),
    )


def build_outgoing_messages(frames_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's frames to queue messages (``queue_name``, ``body``) in a single pass.

    Accepted frames produce their rows, and rejected frames are quarantined with the reason. Both also produce a
    message for each unknown key.
    """
    metadata_columns = [
        "frame_id",
        "feed",
        F.col("received_at").cast("string").alias("received_at"),
    ]
    quarantine_messages = F.array(
        _build_queue_message(
            QUARANTINE, json_object([*metadata_columns, "raw", "outcome"])
        )
    )
    record_messages = F.transform(
        frames.accepted_records(),
        lambda record: _build_queue_message(feed.queue, record=record),
    )
    unknown_key_messages = F.transform(
        F.array_distinct(frames.unknown_keys(feed)),
        lambda field_name: _build_queue_message(
            UNKNOWN_KEYS,
            json_object([*metadata_columns, field_name.alias("field_name")]),
        ),
    )
    all_messages = F.flatten(
        F.array_compact(
            F.array(
                record_messages,
                F.when(frames.is_rejected(), quarantine_messages),
                unknown_key_messages,
            )
        )
    )
    messages_df = frames.with_table_columns(
        frames.classify(frames_df, feed).select(F.inline(all_messages)), feed
    )
    return messages_df.select(
        "queue_name", F.coalesce("body", json_object(feed.schema.names)).alias("body")
    )


def capture(
    streams: StreamManager, frames_df: DataFrame, feed: Feed, queues_dir: str
) -> None:
    """Validate and normalise a feed's frames, and publish them to its directory under ``queues_dir``."""
    messages_df = build_outgoing_messages(frames_df, feed)
    streams.to_files(
        f"capture-{feed.name}",
        messages_df,
        queue_folder(queues_dir, feed),
        "text",
        "queue_name",
    )


def read_published_rows(spark: SparkSession, queues_dir: str, feed: Feed) -> DataFrame:
    """Read the rows that a feed's capture job has published so far."""
    return read_rows(spark, queue_folder(queues_dir, feed), feed)


def read_quarantined_frames(
    spark: SparkSession, queues_dir: str, feed: Feed
) -> DataFrame:
    """Read a feed's rejected frames with their ``outcome``. The frames are unmodified, so they can be replayed."""
    messages_df = read_messages(spark, queue_folder(queues_dir, feed), QUARANTINE)
    return messages_df.select(
        F.inline(F.array(F.from_json("body", REJECTED_FRAME_SCHEMA)))
    )


def track_schema_drift(
    streams: StreamManager, frames_df: DataFrame, location: str
) -> Table:
    """Maintain a table of the unknown vendor keys that capture drops. The table is the query's only state."""
    table = Table(
        frames_df.sparkSession, location, DRIFT_SCHEMA, kept_versions=KEPT_VERSIONS
    )

    def merge_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.rewrite(
                lambda existing_df: frames.sum_drift(
                    existing_df.union(frames.drift(batch.rows))
                ),
                marks=batch.marks,
            )

    streams.for_each_batch("drift", frames_df, merge_batch)
    return table
