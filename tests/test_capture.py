"""Tests for live ingestion: frame and message validation, side outputs, and restarts."""

import json
from collections import Counter
from datetime import date
from functools import partial

import pytest

from marketbars.feeds import FEEDS, OPTION, STOCK
from marketbars.functions.epoch import DateSpan
from marketbars.jobs.frame_audit import quarantine_frames
from marketbars.jobs.republish import republish
from marketbars.jobs.screening import LoadAudit
from marketbars.schemas import FRAME, QUEUE_MESSAGE, SPLIT
from marketbars.sources import queues
from marketbars.sources.history import open_history
from marketbars.sources.readers import load, read_stream
from marketbars.sources.table import Table
from marketbars.streaming import capture, listener
from marketbars.streaming.refresh import refresh_on_arrival
from marketbars.streaming.runtime import StreamManager
from tests.odd_rows import FRAME_CASES, MESSAGE_CASES, EDGE_CASE_ROWS
from tests.rows import (
    bar,
    company,
    make_crypto_message,
    make_frame,
    make_option_message,
    split,
    make_stock_message,
    vendor_bar,
)
from tests.support import (
    assert_rows_equal,
    get_test_data_dir,
    drop_last_checkpoint_commit,
    make_df,
    to_sorted_tuples,
    write_parquet_file,
    write_data_dir,
)


def test_assigns_frame_outcomes_and_quarantines_raw_text(spark, tmp_path):
    frames = EDGE_CASE_ROWS["live_frames"]
    quarantine = Table(spark, str(tmp_path))
    outcomes_df = quarantine_frames(make_df(spark, "live_frames", frames), quarantine)
    expected_outcomes = [
        (frame_id, case[2]) for frame_id, case in enumerate(FRAME_CASES)
    ]
    assert_rows_equal(outcomes_df.select("frame_id", "outcome"), expected_outcomes)
    expected_rejects = [
        (frames[i]["raw"], outcome)
        for i, outcome in expected_outcomes
        if outcome not in ("accepted", "status")
    ]
    assert_rows_equal(quarantine.read().select("raw", "outcome"), expected_rejects)


def test_capture_publishes_rows_rejects_and_unknown_keys(spark, tmp_path):
    frames = [
        make_frame(1, "option", [{"ev": "status", "message": "connected"}]),
        make_frame(
            2,
            "option",
            [
                make_option_message("q", zz=1),
                make_option_message(sym="O:B220617C00001000", t=2**62, zz=2),
            ],
        ),
        make_frame(3, "option", [make_option_message(), make_option_message("p")]),
        make_frame(4, "stock", [make_stock_message()]),
    ]
    write_parquet_file(tmp_path / "in/1.parquet", "live_frames", frames)
    queue_root = f"{tmp_path}/queues"
    with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
        capture.capture(
            streams, read_stream(spark, f"{tmp_path}/in", FRAME), OPTION, queue_root
        )

    def read_message_bodies(queue_name):
        messages_df = queues.read_messages(
            spark, queues.queue_folder(queue_root, OPTION), queue_name
        )
        return [json.loads(body) for _, body in to_sorted_tuples(messages_df)]

    first, second = read_message_bodies(OPTION.queue)
    assert list(first) == OPTION.schema.names
    assert (first["underlying_symbol"], first["expiration"], first["sequence"]) == (
        "AAA1",
        "2021-12-19 20:00:00",
        None,
    )
    assert (second["underlying_symbol"], second["strike"], second["tdate"]) == (
        "B",
        1.0,
        None,
    )
    assert len(first["save_date"]) == 19
    assert [
        (body["frame_id"], body["field_name"])
        for body in read_message_bodies(queues.UNKNOWN_KEYS)
    ] == [(2, "zz")]
    assert_rows_equal(
        capture.read_quarantined_frames(spark, queue_root, OPTION),
        [(*frames[2].values(), "missing_key")],
    )


def test_pipeline_recovers_from_crash_before_checkpoint_commit(spark, tmp_path):
    def run_batch(batch_num):
        messages = {
            "stock": make_stock_message(),
            "crypto": make_crypto_message(),
            "option": make_option_message(),
        }
        frames = [
            make_frame(batch_num, feed, [message] * batch_num)
            for feed, message in messages.items()
        ]
        write_parquet_file(tmp_path / f"in/{batch_num}.parquet", "live_frames", frames)
        with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
            source_df = read_stream(spark, f"{tmp_path}/in", FRAME)
            listener.capture_to_tables(
                streams, source_df, f"{tmp_path}/queues", f"{tmp_path}/tables"
            )

    run_batch(1)
    drop_last_checkpoint_commit(tmp_path / "checkpoints")
    run_batch(2)
    for feed in FEEDS:
        table_df = spark.read.parquet(f"{tmp_path}/tables/{feed.table}")
        assert (table_df.schema, table_df.count()) == (feed.schema, 3)


def test_running_capture_ingests_new_frames(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with StreamManager(f"{tmp_path}/checkpoints") as streams:
        listener.capture_to_tables(
            streams,
            read_stream(spark, f"{tmp_path}/in", FRAME),
            f"{tmp_path}/queues",
            str(tmp_path),
        )
        write_parquet_file(
            tmp_path / "draft.parquet",
            "live_frames",
            [make_frame(1, "stock", [make_stock_message()])],
        )
        (tmp_path / "draft.parquet").rename(tmp_path / "in/1.parquet")
        for query_name in ("capture-stock", "store-stockdata"):
            streams.queries[query_name].processAllAvailable()
        streams.stop()
    assert [
        row.symbol for row in load(spark, str(tmp_path), "stockdata").collect()
    ] == ["AAA"]


def test_listener_rejects_individual_messages_and_limits_batch_size(spark, tmp_path):
    for part in range(2):
        write_parquet_file(
            tmp_path / f"in/{part}.parquet",
            "queue_messages",
            EDGE_CASE_ROWS["queue_messages"][part::2],
        )
    with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
        listener.start_listener(
            streams,
            lambda _: read_stream(spark, f"{tmp_path}/in", QUEUE_MESSAGE, max_files=1),
            str(tmp_path),
        )
    assert streams.queries["store-stockdata"].lastProgress.batchId == 1
    for feed in FEEDS:
        reasons_by_id = {
            i: reason
            for i, (queue, _, reason) in enumerate(MESSAGE_CASES)
            if queue == feed.queue
        }
        rejected_df = spark.read.parquet(
            listener.get_quarantine_dir(str(tmp_path), feed)
        )
        assert_rows_equal(
            rejected_df.select("message_id", "reason"),
            [case for case in reasons_by_id.items() if case[1]],
        )
        assert (
            load(spark, str(tmp_path), feed.table).count()
            == Counter(reasons_by_id.values())[None]
        )


def test_failing_table_does_not_block_other_tables(spark, tmp_path):
    write_parquet_file(
        tmp_path / "in/1.parquet", "queue_messages", EDGE_CASE_ROWS["queue_messages"]
    )
    (tmp_path / STOCK.table).write_text("a file where the table's folder should be")
    streams = StreamManager(f"{tmp_path}/checkpoints", once=True)
    with pytest.raises(ExceptionGroup, match="store-stockdata"), streams:
        listener.start_listener(
            streams,
            lambda _: read_stream(spark, f"{tmp_path}/in", QUEUE_MESSAGE),
            str(tmp_path),
        )
    assert [
        load(spark, str(tmp_path), name).count()
        for name in ("crypto_min", "optionstrades")
    ] == [1, 1]


def test_republished_tables_round_trip_through_listener(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    queue_root = f"{tmp_path}/queues"
    for feed in FEEDS:
        republish(load(spark, data_dir, feed.table), feed, queue_root)
    with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
        listener.start_listener(
            streams,
            lambda feed: queues.subscribe(spark, queues.queue_folder(queue_root, feed)),
            str(tmp_path),
        )
    for feed in FEEDS:
        assert to_sorted_tuples(
            load(spark, str(tmp_path), feed.table)
        ) == to_sorted_tuples(load(spark, data_dir, feed.table))


def test_schema_drift_counts_are_idempotent_on_batch_replay(spark, tmp_path):
    for batch_num in (1, 2):
        write_parquet_file(
            tmp_path / f"in/{batch_num}.parquet",
            "live_frames",
            [make_frame(batch_num, "stock", [make_stock_message(zz=None)] * batch_num)],
        )
        with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
            capture.track_schema_drift(
                streams,
                read_stream(spark, f"{tmp_path}/in", FRAME),
                f"{tmp_path}/drift",
            )
        drop_last_checkpoint_commit(tmp_path / "checkpoints")
    assert_rows_equal(
        Table(spark, f"{tmp_path}/drift").read().drop("first_seen", "last_seen"),
        [("stock", "zz", 3, 2)],
    )


def test_incoming_splits_refresh_symbols_once_across_date_rollover(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        raw_bars=map(vendor_bar, "ABC"),
        companies=map(company, "ABC"),
    )
    history = open_history(spark, f"{tmp_path}/history")
    audit = LoadAudit(spark, f"{tmp_path}/audit")
    history.append(
        make_df(spark, "stockdata_hist", [bar(symbol, close=21.0) for symbol in "AABC"])
    )
    date_span = DateSpan(date(2022, 1, 1), date(2022, 5, 20))
    for symbol, today in (("A", "2022-05-20"), ("B", "2022-05-21")):
        splits = [split(symbol, today), split(symbol, today), split("C", "2022-05-22")]
        write_parquet_file(tmp_path / f"in/{symbol}.parquet", "stock_splits", splits)
        with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
            source_df, clock = read_stream(spark, f"{tmp_path}/in", SPLIT), partial(
                date.fromisoformat, today
            )
            refresh_on_arrival(
                streams,
                source_df,
                data_dir,
                history,
                audit,
                date_span,
                date_span,
                clock,
            )
        drop_last_checkpoint_commit(tmp_path / "checkpoints")
    assert_rows_equal(
        history.read().select("symbol", "tick_close"),
        [("A", 10.5), ("B", 10.5), ("C", 21.0)],
    )
    assert audit.outcomes.read().count() == 2
