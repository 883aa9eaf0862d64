"""Replay a stored live table into its queue for another listener to consume."""

from pyspark.sql import DataFrame

from marketbars.feeds import Feed
from marketbars.operators.messages import encode
from marketbars.sources.queues import publish, queue_folder


def republish(df: DataFrame, feed: Feed, queues_dir: str) -> DataFrame:
    """Publish every row as a message to a new queue under ``queues_dir``.

    Returns a lazy DataFrame of the messages with their instrument, event time, key count and number of null values.
    """
    messages = encode(df, feed)
    publish(messages, queue_folder(queues_dir, feed))
    return messages.selectExpr(
        "queue_name",
        f"{feed.instrument} AS instrument",
        f"{feed.event_ms} AS event_ms",
        "body",
        f"{len(feed.schema)} AS key_count",
        f"{' + '.join(f'int({name} IS NULL)' for name in feed.schema.names)} AS null_keys",
    )
