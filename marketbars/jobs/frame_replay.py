"""Recover valid messages from quarantined frames.

A capture rejects a whole frame if any message is invalid. The replay validates each message individually and publishes
the valid ones not yet in their queue. The queues are its only progress state, so it is safe to interrupt or rerun at
any point. Run one replay at a time, after the captures have caught up.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import FEEDS, Feed
from marketbars.functions.json_values import json_object
from marketbars.operators import frames
from marketbars.schemas import DOUBLE
from marketbars.sources import files
from marketbars.sources.queues import publish, queue_folder, read_rows, replay_folder
from marketbars.sources.scratch import materialize, materialized
from marketbars.sources.table import Table
from marketbars.streaming.handover import publish_staged_files

_REPORT_COLUMNS = [
    "frame_id",
    "message_no",
    "feed",
    "instrument",
    "event_ms",
    "price",
    "quantity",
]


def _dedup_key(feed: Feed) -> Column:
    """Hash the feed name and all feed-supplied values into a deduplication key. Adding zero normalizes -0.0."""
    values = [
        F.expr(f"{name} + 0 AS {name}") if dtype == DOUBLE else name
        for name, dtype, _ in feed.keys.values()
    ]
    return F.unhex(
        F.sha2(json_object([F.lit(feed.name).alias("feed"), *values]), 256)
    ).alias("identity")


def _classify_messages(quarantined: DataFrame, feed: Feed) -> DataFrame:
    messages = frames.classify_messages(quarantined, feed).withColumn(
        "record", F.get(frames.accepted_records(), 0)
    )
    return frames.with_table_columns(messages, feed).select(
        "frame_id",
        "message_no",
        "feed",
        F.col(feed.instrument).alias("instrument"),
        F.col(feed.event_ms).alias("event_ms"),
        F.col(feed.price).alias("price"),
        F.col(feed.quantity).cast("double").alias("quantity"),
        "outcome",
        _dedup_key(feed),
        F.lit(feed.queue).alias("queue_name"),
        F.when(frames.is_rejected(), F.col("raw"))
        .otherwise(json_object(feed.schema.names))
        .alias("body"),
    )


def replay_quarantine(
    quarantined: DataFrame, queues_dir: str, dead_letters: Table
) -> DataFrame:
    """Publish the first occurrence of each valid message to its queue, unless the queue already contains it.

    The quarantine is not modified. ``dead_letters`` is overwritten with the unrecoverable messages and unparseable
    frames, each with a ``reason``. Returns the source, instrument, time, price and quantity of each published message.
    """
    spark = quarantined.sparkSession
    existing_keys = []
    for feed in FEEDS:
        paths = queue_folder(queues_dir, feed), replay_folder(
            queue_folder(queues_dir, feed)
        )
        existing_keys += [
            read_rows(spark, path, feed).select(_dedup_key(feed)) for path in paths
        ]

    with materialized(
        reduce(
            DataFrame.union, (_classify_messages(quarantined, feed) for feed in FEEDS)
        )
    ) as classified:
        rejected = classified.filter(frames.is_rejected())
        dead_letters.replace(
            rejected.selectExpr(
                "frame_id", "message_no", "feed", "body AS raw", "outcome AS reason"
            )
        )
        by_key = classified.filter(F.col("outcome") == frames.ACCEPTED).groupBy(
            "identity"
        )
        deduplicated = by_key.agg(
            F.min(F.struct(*_REPORT_COLUMNS, "queue_name", "body")).alias("message")
        )
        unpublished = deduplicated.join(
            reduce(DataFrame.union, existing_keys).distinct(), "identity", "left_anti"
        )
        recovered = materialize(unpublished.select("message.*"))

    with files.short_lived_folder(spark, f"{queues_dir}/_drafts") as staging_dir:
        publish(recovered, f"{staging_dir}/messages")
        for feed in FEEDS:
            partition = f"queue_name={feed.queue}"
            publish_staged_files(
                spark,
                f"{staging_dir}/messages/{partition}",
                f"{replay_folder(queue_folder(queues_dir, feed))}/{partition}",
            )
    return recovered.select(*_REPORT_COLUMNS)
