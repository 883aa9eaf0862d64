"""Validate and normalise live frames in both batch and streaming jobs.

A frame is one JSON array of messages, and is accepted or rejected as a whole. Validation runs on the array before
it is exploded, so it needs no shuffle. The JSON is parsed twice: as maps, to distinguish a missing key from a null
value, and as typed records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from marketbars.feeds import FEEDS, OPTION, Feed
from marketbars.functions import json_values, option_symbols
from marketbars.functions.epoch import utc_time
from marketbars.operators.hints import with_column_computed_once
from marketbars.schemas import STRING, struct

ACCEPTED = "accepted"
STATUS = "status"
EVENT_KEY = "ev"


def _record(feed: Feed) -> json_values.Record:
    return json_values.Record({name: key.kind for name, key in feed.keys.items()})


def _parse_object_array(element_type: DataType) -> Column:
    """Parse ``raw`` as an array of ``element_type`` objects, returning null for any other input."""
    parsed = json_values.parse("raw", ArrayType(element_type))
    return F.get(
        F.filter(F.array(parsed), lambda objects: F.forall(objects, F.isnotnull)), 0
    )


def _with_messages(frames: DataFrame) -> DataFrame:
    return with_column_computed_once(
        frames, "messages", _parse_object_array(MapType(STRING, STRING))
    )


def _is_status(message: Column) -> Column:
    return message[EVENT_KEY].eqNullSafe(STATUS)


def _outcome(feed: Feed, whole_frame: bool) -> Column:
    first_message = F.get("messages", 0)
    required_keys = F.lit([name for name, key in feed.keys.items() if not key.optional])
    time_key = feed.key_of(feed.event_ms)
    instrument_key = feed.key_of(feed.instrument)

    def has_missing_key(message: Column) -> Column:
        return F.size(F.array_except(required_keys, F.map_keys(message))) > 0

    def has_invalid_symbol(message: Column) -> Column:
        return ~option_symbols.is_contract(
            option_symbols.strip_feed_prefix(message[instrument_key])
        )

    outcome = (
        F.when(F.isnull("messages"), "malformed")
        .when(F.isnull(first_message), "empty")
        .when(~F.map_contains_key(first_message, EVENT_KEY) & whole_frame, "no_ev")
        .when(_is_status(first_message) & whole_frame, STATUS)
        .when(F.exists("messages", has_missing_key), "missing_key")
        .when(
            F.exists("messages", lambda message: F.isnull(message[time_key])),
            "null_time",
        )
        .when(
            F.isnull("records") | F.exists("records", _record(feed).is_unfit),
            "bad_type",
        )
    )
    if feed is OPTION:
        outcome = outcome.when(F.exists("messages", has_invalid_symbol), "bad_symbol")
    return outcome.otherwise(ACCEPTED)


def classify(frames: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's frames with their ``messages``, typed ``records`` and validation ``outcome``.

    The outcome is the first match among ``malformed``, ``empty``, ``no_ev``, ``status``, ``missing_key``,
    ``null_time``, ``bad_type`` and ``bad_symbol``, or ``accepted`` if none applies.
    """
    return _with_outcome(
        frames.filter(F.col("feed") == feed.name), feed, whole_frame=True
    )


def classify_messages(frames: DataFrame, feed: Feed) -> DataFrame:
    """Like ``classify``, but validate each message as its own frame, numbered by ``message_no``; ``ev`` is optional.

    Malformed, empty and status frames are not split, and have a null ``message_no``.
    """
    feed_df = _with_messages(frames.filter(F.col("feed") == feed.name))
    feed_df = feed_df.withColumn("is_notice", _is_status(F.get("messages", 0)))
    raw_messages = F.when(
        F.isnotnull("messages") & ~F.col("is_notice"),
        json_values.parse("raw", ArrayType(STRING)),
    )
    unsplit_frame = F.array(
        F.struct(F.lit(None).cast("int").alias("message_no"), "raw")
    )

    def to_frame(raw_message: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("message_no"),
            F.concat(F.lit("["), raw_message, F.lit("]")).alias("raw"),
        )

    subframes = F.coalesce(
        F.when(F.size("messages") > 0, F.transform(raw_messages, to_frame)),
        unsplit_frame,
    )
    classified = _with_outcome(
        feed_df.select("frame_id", "feed", "is_notice", F.inline(subframes)),
        feed,
        whole_frame=False,
    )
    return classified.withColumn(
        "outcome", F.when(F.col("is_notice"), STATUS).otherwise(F.col("outcome"))
    )


def _with_outcome(frames: DataFrame, feed: Feed, whole_frame: bool) -> DataFrame:
    records = json_values.parse("raw", ArrayType(_record(feed).wire_type))
    parsed = with_column_computed_once(_with_messages(frames), "records", records)
    return with_column_computed_once(parsed, "outcome", _outcome(feed, whole_frame))


def is_rejected() -> Column:
    """Return whether a classified frame should be quarantined. Status frames are dropped, but are not errors."""
    return ~F.col("outcome").isin(ACCEPTED, STATUS)


def message_count() -> Column:
    """Return a classified frame's array length regardless of element type, or null if it is not a JSON array."""
    return F.coalesce(
        F.array_size("messages"),
        F.array_size(json_values.parse("raw", ArrayType(STRING))),
    )


def accepted_records() -> Column:
    """Return a classified frame's records if it was accepted, otherwise null."""
    return F.when(F.col("outcome") == ACCEPTED, F.col("records"))


def with_table_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's table columns, derived from an accepted ``record``; ``save_date`` is the processing time."""
    df = records.withColumns(
        {
            feed.keys[key].column: value
            for key, value in _record(feed).values("record").items()
        }
    )
    if feed is OPTION:
        df = (
            df.withColumn("symbol", option_symbols.strip_feed_prefix("symbol"))
            .withColumn(
                "trade_conditions", option_symbols.format_conditions("trade_conditions")
            )
            .withColumns(option_symbols.contract_fields("symbol"))
        )
    now_ms = F.unix_millis(F.current_timestamp())
    return df.withColumns(
        {"tdate": utc_time(feed.event_ms), "save_date": utc_time(now_ms)}
    )


def contract_mentions(frames: DataFrame) -> DataFrame:
    """Return ``symbol`` and ``received_at`` for every option message with a symbol, even if otherwise invalid."""
    symbol_key = OPTION.key_of("symbol")
    raw_symbols = F.inline(
        _parse_object_array(struct(**{symbol_key: json_values.ANY_VALUE}))
    )
    symbols_df = frames.filter(F.col("feed") == OPTION.name).select(
        "received_at", raw_symbols
    )
    symbol = option_symbols.strip_feed_prefix(
        json_values.strict_cast(F.col(symbol_key), STRING)
    )
    return (
        with_column_computed_once(symbols_df, "symbol", symbol)
        .filter("symbol IS NOT NULL")
        .drop(symbol_key)
    )


def unknown_keys(feed: Feed) -> Column:
    """Return a frame's keys that ingestion would drop, repeated once per non-status message that contains them."""
    known_keys = F.lit([EVENT_KEY, *feed.keys])
    data_messages = F.filter("messages", lambda message: ~_is_status(message))
    return F.flatten(
        F.transform(
            data_messages,
            lambda message: F.array_except(F.map_keys(message), known_keys),
        )
    )


def sum_drift(counts: DataFrame) -> DataFrame:
    """Aggregate schema drift counts to one row per ``feed`` and ``field_name``."""
    return counts.groupBy("feed", "field_name").agg(
        F.sum("messages").alias("messages"),
        F.sum("frames").alias("frames"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def drift(frames: DataFrame) -> DataFrame:
    """Report schema drift per feed and unknown key: message and frame counts, and first and last seen times."""
    field_names = F.coalesce(
        *(F.when(F.col("feed") == feed.name, unknown_keys(feed)) for feed in FEEDS)
    )
    per_frame = with_column_computed_once(
        _with_messages(frames), "names", F.sort_array(field_names)
    )
    occurrences = per_frame.select(
        "feed",
        "received_at",
        "names",
        F.posexplode("names").alias("place", "field_name"),
    )
    # Names are sorted, so comparing each with the previous one counts a frame once per distinct name.
    return sum_drift(
        occurrences.selectExpr(
            "feed",
            "field_name",
            "1 AS messages",
            "int(field_name IS DISTINCT FROM get(names, place - 1)) AS frames",
            "received_at AS first_seen",
            "received_at AS last_seen",
        )
    )
