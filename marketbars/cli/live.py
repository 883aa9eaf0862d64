"""Subcommands for streaming jobs. They run until interrupted or, with ``--once``, until they have caught up."""

import time
from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketbars import schemas
from marketbars.cli.options import command, require_one
from marketbars.feeds import FEEDS, OPTION, STOCK, Feed
from marketbars.functions.epoch import DateSpan, utc_today
from marketbars.jobs.screening import LoadAudit
from marketbars.sources.history import open_history
from marketbars.sources.queues import queue_folder, subscribe
from marketbars.sources.readers import load, get_table_path, read_stream
from marketbars.streaming import bars, capture, landing, listener, trades, upserts
from marketbars.streaming.archive import archive_feed
from marketbars.streaming.arrivals import open_arrival_streams, send_heartbeat
from marketbars.streaming.refresh import refresh_on_arrival
from marketbars.streaming.runtime import StreamManager

_STREAM = "checkpoints once poll-seconds max-files"

# Watermark-based jobs and the feeds whose tables they read.
_WINDOWED = {
    "distinct-trades": (trades.store_distinct_trades, [OPTION]),
    "trade-bars": (trades.build_trade_bars, [OPTION]),
    "sweeps": (trades.detect_sweeps, [OPTION]),
    "trades-with-bars": (trades.join_recent_bars, [OPTION, STOCK]),
    "minute-bars": (bars.roll_up_minutes, [STOCK]),
    "industry-volume": (bars.track_industry_volume, [STOCK]),
    "price-jumps": (bars.alert_on_jumps, [STOCK]),
}


def _build_streams(args: Namespace) -> StreamManager:
    return StreamManager(args.checkpoints, args.once, args.poll_seconds)


def _read_landing_stream(
    spark: SparkSession, args: Namespace, location: str, schema: StructType
) -> DataFrame:
    return read_stream(spark, location, schema, args.format, args.max_files)


def _read_feed_table_stream(
    spark: SparkSession, args: Namespace, feed: Feed
) -> DataFrame:
    return read_stream(
        spark,
        get_table_path(spark, args.data, feed.table),
        feed.schema,
        max_files=args.max_files,
    )


@command(
    f"frames {_STREAM}",
    **{
        f"--{feed.name}": {
            "metavar": "PATH",
            "help": "a folder of text files with a frame per line",
        }
        for feed in FEEDS
    },
)
def land_frames(spark: SparkSession, args: Namespace) -> None:
    """Land the feeds' bare frames in --frames, which captures then read with --format parquet."""
    sources = {
        feed: getattr(args, feed.name) for feed in FEEDS if getattr(args, feed.name)
    }
    if not sources:
        raise SystemExit("land-frames needs the folder of at least one feed")
    with _build_streams(args) as streams:
        landing.land_frames(streams, spark, sources, args.frames, args.max_files)


@command(f"feed frames format queues {_STREAM}")
def capture_feed(spark: SparkSession, args: Namespace) -> None:
    """Validate and normalise one feed's frames and publish the messages to its queue."""
    feed = next(feed for feed in FEEDS if feed.name == args.feed)
    with _build_streams(args) as streams:
        capture.capture(
            streams,
            _read_landing_stream(spark, args, args.frames, schemas.FRAME),
            feed,
            args.queues,
        )


@command(f"queues? messages? format data {_STREAM}")
def listen(spark: SparkSession, args: Namespace) -> None:
    """Consume the three queues and write the messages to their tables."""
    require_one(args, "queues", "messages")

    def read_messages(feed: Feed) -> DataFrame:
        if args.messages:
            return _read_landing_stream(
                spark, args, args.messages, schemas.QUEUE_MESSAGE
            )
        return subscribe(spark, queue_folder(args.queues, feed), args.max_files)

    with _build_streams(args) as streams:
        listener.start_listener(streams, read_messages, args.data)


@command(f"frames format queues data {_STREAM}")
def capture_all(spark: SparkSession, args: Namespace) -> None:
    """Run the three capture jobs and the listener together."""
    with _build_streams(args) as streams:
        listener.capture_to_tables(
            streams,
            _read_landing_stream(spark, args, args.frames, schemas.FRAME),
            args.queues,
            args.data,
        )


@command(f"frames format output {_STREAM}")
def track_drift(spark: SparkSession, args: Namespace) -> None:
    """Track schema drift by recording the vendor message keys that are dropped during capture."""
    with _build_streams(args) as streams:
        capture.track_schema_drift(
            streams,
            _read_landing_stream(spark, args, args.frames, schemas.FRAME),
            args.output,
        )


@command(f"data output {_STREAM}")
def current_bars(spark: SparkSession, args: Namespace) -> None:
    """Upsert second bars into a table so that corrections replace earlier versions."""
    with _build_streams(args) as streams:
        upserts.upsert_current_bars(
            streams, _read_feed_table_stream(spark, args, STOCK), args.output
        )


@command(f"data output {_STREAM}")
def latest_prices(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest price for each instrument."""
    with _build_streams(args) as streams:
        upserts.upsert_latest_prices(
            streams,
            {feed: _read_feed_table_stream(spark, args, feed) for feed in FEEDS},
            args.output,
        )


@command(f"data output {_STREAM}")
def archive_live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally archive the live tables to a data directory as compacted, sorted files."""
    with _build_streams(args) as streams:
        for feed in FEEDS:
            archive_feed(
                streams, _read_feed_table_stream(spark, args, feed), feed, args.output
            )


@command(f"data output late shares {_STREAM}", job={"choices": _WINDOWED})
def derive(spark: SparkSession, args: Namespace) -> None:
    """Derive a table from the live tables as their rows arrive."""
    job, feeds = _WINDOWED[args.job]
    if job is bars.track_industry_volume:
        job = partial(job, companies=load(spark, args.data, "companies"))
    elif args.shares and job in (trades.join_recent_bars, trades.store_distinct_trades):
        job = partial(job, shares=args.shares)
    table_paths = {feed: get_table_path(spark, args.data, feed.table) for feed in feeds}
    with _build_streams(args) as streams:
        job(
            streams,
            *open_arrival_streams(streams, spark, table_paths, args.max_files),
            output=args.output,
            late=args.late,
        )


@command("checkpoints")
def heartbeat(spark: SparkSession, args: Namespace) -> None:
    """Signal that the listener has stored all rows up to now, so derive jobs can close their remaining windows."""
    send_heartbeat(spark, args.checkpoints, time.time_ns() // 10**6)


@command(
    f"splits format data history audit start since {_STREAM}",
    **{
        "--as-of": {
            "metavar": "DATE",
            "type": date.fromisoformat,
            "help": "a fixed last date, instead of each today",
        }
    },
)
def watch_splits(spark: SparkSession, args: Namespace) -> None:
    """Refresh a symbol's history when a record arrives for a split dated between the job's start date and today."""
    splits = _read_landing_stream(spark, args, args.splits, schemas.SPLIT)
    job_start_date = args.as_of or utc_today()
    tables = open_history(spark, args.history), LoadAudit(spark, args.audit)
    date_spans = DateSpan(args.since or job_start_date, job_start_date), DateSpan(
        args.start, job_start_date
    )
    with _build_streams(args) as streams:
        refresh_on_arrival(
            streams,
            splits,
            args.data,
            *tables,
            *date_spans,
            today=None if args.as_of else utc_today,
        )
