"""Batch validation of stored live frames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.feeds import FEEDS
from marketbars.operators import frames
from marketbars.schemas import FRAME
from marketbars.sources.scratch import checkpoint
from marketbars.sources.table import Table


def quarantine_frames(live_frames: DataFrame, quarantine: Table) -> DataFrame:
    """Overwrite ``quarantine`` with the rejected frames and return every frame's message count and outcome.

    Frames are classified once, and the raw text is retained only for rejected frames.
    """
    audit_columns = {
        "messages": frames.message_count(),
        "raw": F.when(frames.is_rejected(), F.col("raw")),
    }
    per_feed = (
        frames.classify(live_frames, feed).withColumns(audit_columns).drop("records")
        for feed in FEEDS
    )
    classified = checkpoint(reduce(DataFrame.union, per_feed))
    quarantine.replace(
        classified.filter(frames.is_rejected()).select(*FRAME.names, "outcome")
    )
    return classified.select("frame_id", "feed", "messages", "outcome")
