"""Replayable queues on shared storage: JSON lines in one folder per feed, partitioned by queue name.

A feed's folder stores its rows, quarantined frames and unknown-key notices together, so a single streaming
commit covers all three. Only that stream can write there, so rows later recovered from quarantine
go to a sibling folder. In memory, a message is a row with ``queue_name`` and ``body`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.feeds import Feed
from marketbars.functions.epoch import TIME_FORMAT
from marketbars.schemas import STRING, struct
from marketbars.sources import files
from marketbars.sources.readers import read_stream

QUARANTINE = "quarantine"
UNKNOWN_KEYS = "unknown-keys"


def queue_folder(queues_root: str, feed: Feed) -> str:
    """Return the feed's folder under ``queues_root``."""
    return f"{queues_root}/{feed.queue}"


def replay_folder(folder: str) -> str:
    """Return the sibling folder for messages replayed after a feed's original capture."""
    return f"{folder}-replayed"


def publish(messages_df: DataFrame, folder: str) -> None:
    """Write a batch of messages to ``folder``, which must not already exist."""
    messages_df.select("body", "queue_name").write.partitionBy("queue_name").text(
        folder
    )


def read_messages(spark: SparkSession, folder: str, queue_name: str) -> DataFrame:
    """Read all messages published to a queue so far, without removing them."""
    lines_df = spark.read.text([folder] if files.exists(spark, folder) else [])
    # A folder without messages has no partition column yet.
    queue_df = (
        lines_df.filter(F.col("queue_name") == queue_name)
        if "queue_name" in lines_df.columns
        else lines_df.limit(0)
    )
    return queue_df.select(
        F.lit(queue_name).alias("queue_name"), F.col("value").alias("body")
    )


def read_rows(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the messages published to a feed's queue in ``folder`` and parse them with the feed's schema."""
    messages_df = read_messages(spark, folder, feed.queue)
    return messages_df.select(
        F.inline(
            F.array(
                F.from_json("body", feed.schema, {"timestampNTZFormat": TIME_FORMAT})
            )
        )
    )


def subscribe(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from a feed's folder and its replay folder, up to ``max_files`` files from each per micro-batch."""

    def read_message_stream(source_folder: str) -> DataFrame:
        files.make_folder(spark, source_folder)
        return read_stream(
            spark,
            source_folder,
            struct(body=STRING, queue_name=STRING),
            "text",
            max_files,
        )

    return read_message_stream(folder).union(read_message_stream(replay_folder(folder)))
