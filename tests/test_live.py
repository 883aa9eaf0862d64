"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and crashes."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from marketbars.feeds import OPTION, STOCK
from marketbars.queries import live, live_sql
from marketbars.sources.readers import load, read_stream
from marketbars.sources.table import Table
from marketbars.streaming import bars, trades, upserts
from marketbars.streaming.archive import archive_feed
from marketbars.streaming.arrivals import (
    ArrivalStream,
    open_arrival_streams,
    read_heartbeats,
    send_heartbeat,
)
from marketbars.streaming.replay import replay
from marketbars.streaming.runtime import StreamManager
from tests.rows import DAY, MINUTE, NOON, bar, trade
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    drop_last_checkpoint_commit,
    write_parquet_file,
)

JOBS = {
    "distinct trades": (
        trades.store_distinct_trades,
        [OPTION],
        live_sql.STREAM_DEDUP_TRADES,
    ),
    "salted trades": (
        partial(trades.store_distinct_trades, shares=3),
        [OPTION],
        live_sql.STREAM_DEDUP_TRADES,
    ),
    "trade bars": (
        trades.build_trade_bars,
        [OPTION],
        live_sql.STREAM_OPTION_TRADE_BARS,
    ),
    "sweeps": (trades.detect_sweeps, [OPTION], live_sql.STREAM_OPTION_SWEEPS),
    "join": (trades.join_recent_bars, [OPTION, STOCK], live_sql.STREAM_TRADE_BAR_JOIN),
    "minute bars": (bars.roll_up_minutes, [STOCK], live_sql.STREAM_MINUTE_ROLLUP),
    "industry volume": (
        bars.track_industry_volume,
        [STOCK],
        live_sql.STREAM_INDUSTRY_VOLUME,
    ),
    "price jumps": (bars.alert_on_jumps, [STOCK], live_sql.STREAM_PRICE_JUMP_ALERTS),
}


def prepare_job(spark, name, data_dir, base_dir):
    job, feeds, sql = JOBS[name]
    if job is bars.track_industry_volume:
        job = partial(job, companies=load(spark, data_dir, "companies"))
    return (
        partial(job, output=f"{base_dir}/output", late=f"{base_dir}/late"),
        feeds,
        sql,
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name != "salted trades"])
def test_max_files_drops_no_rows_with_overlapping_files_and_early_heartbeat(
    spark, odd_folder, tmp_path, name
):
    job, feeds, sql = prepare_job(spark, name, odd_folder, tmp_path)
    for feed in feeds:
        arrow_table = pq.read_table(f"{odd_folder}/{feed.table}.parquet")
        (tmp_path / feed.table).mkdir()
        for part in range(4):
            pq.write_table(
                arrow_table[part::4], tmp_path / feed.table / f"{part}.parquet"
            )
    send_heartbeat(spark, f"{tmp_path}/checkpoints", NOON + 999 * DAY)
    with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
        table_paths = {feed: f"{tmp_path}/{feed.table}" for feed in feeds}
        sink = job(
            streams, *open_arrival_streams(streams, spark, table_paths, max_files=1)
        )
    assert_matches_sql(sink.read(), odd_folder, sql)
    stateful_batches = [
        batch
        for query in streams.queries.values()
        for batch in query.recentProgress
        if batch.stateOperators
    ]
    assert len(stateful_batches) >= 4
    assert not any(
        op.numRowsDroppedByWatermark
        for batch in stateful_batches
        for op in batch.stateOperators
    )


def test_rejects_max_files_for_job_started_without_it(spark, tmp_path):
    streams = StreamManager(f"{tmp_path}/checkpoints")
    table_paths = {STOCK: str(tmp_path)}
    open_arrival_streams(streams, spark, table_paths)
    with pytest.raises(ValueError, match="without a cap"):
        open_arrival_streams(streams, spark, table_paths, max_files=1)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batch_boundaries_and_restarts(
    spark, odd_folder, tmp_path, name
):
    job, feeds, sql = prepare_job(spark, name, odd_folder, tmp_path)
    assert_matches_sql(
        replay(spark, odd_folder, feeds, job, batches=3), odd_folder, sql
    )
    for feed in feeds:
        late_rows_sql = (
            f"FROM {feed.table} WHERE epoch_ms(save_date) - {feed.event_ms} > 600000"
        )
        assert_matches_sql(
            load(spark, f"{tmp_path}/late", feed.table), odd_folder, late_rows_sql
        )


def test_dedup_and_join_handle_heavily_duplicated_trades(spark, tmp_path):
    for part in range(4):
        unique_trades = [trade(NOON + (100 * part + i) * MINUTE) for i in range(100)]
        write_parquet_file(
            tmp_path / f"optionstrades/{part}.parquet",
            "optionstrades",
            unique_trades + [trade(NOON, "A B")] * 50,
        )
    write_parquet_file(
        tmp_path / "stockdata/1.parquet", "stockdata", [bar("A B", NOON - 1000)]
    )
    assert live.stream_dedup_trades(spark, str(tmp_path)).count() == 401
    joined_df = live.stream_trade_bar_join(spark, str(tmp_path))
    assert_rows_equal(
        joined_df.groupBy("bar_end").count(), [(None, 400), (NOON - 1000, 200)]
    )


class MicroBatchRunner:
    """Runs a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, base_dir, feed, job):
        self.spark = spark
        self.folder = base_dir
        self.feed = feed
        self.job = job
        self.deliveries, self.state_rows = 0, 0

    def deliver(self, *rows, clock_ms=None):
        self.deliveries += 1
        write_parquet_file(
            self.folder / f"in/{self.deliveries}.parquet", self.feed.table, rows
        )
        if clock_ms:
            send_heartbeat(self.spark, f"{self.folder}/checkpoints", clock_ms)
        source_df = read_stream(self.spark, f"{self.folder}/in", self.feed.schema)
        arrivals = ArrivalStream(
            self.feed,
            source_df,
            read_heartbeats(self.spark, f"{self.folder}/checkpoints"),
        )
        with StreamManager(f"{self.folder}/checkpoints", once=True) as streams:
            sink = self.job(
                streams, arrivals, f"{self.folder}/output", f"{self.folder}/late"
            )
        state_operators = [
            op
            for query in streams.queries.values()
            for op in query.lastProgress.stateOperators
        ]
        self.state_rows = sum(op.numRowsTotal for op in state_operators)
        return sink.read()


def test_out_of_order_trade_merges_sessions_and_state_is_evicted(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, OPTION, trades.detect_sweeps)
    assert runner.deliver(
        trade(NOON, exch_id=1), trade(NOON + 1500, exch_id=2)
    ).isEmpty()
    assert runner.state_rows == 2
    sweeps_df = runner.deliver(
        trade(NOON + 800, delay=10 * MINUTE, exch_id=3), clock_ms=NOON + 11 * MINUTE
    )
    assert_rows_equal(sweeps_df.drop("symbol"), [(NOON, NOON + 1500, 3, 3, 6, 600.0)])
    assert runner.state_rows == 0


def test_future_dated_trade_does_not_close_windows_early(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, OPTION, trades.build_trade_bars)
    assert runner.deliver(trade(NOON), trade(NOON + DAY, delay=-DAY)).isEmpty()
    output_df = runner.deliver(
        trade(NOON + 1, delay=9 * MINUTE), clock_ms=NOON + 12 * MINUTE
    )
    assert_rows_equal(output_df.select("time_beg", "trades"), [(NOON, 2)])


def test_logs_rows_dropped_after_heartbeat_advances_watermark(spark, tmp_path, caplog):
    runner = MicroBatchRunner(spark, tmp_path, OPTION, trades.store_distinct_trades)
    runner.deliver(trade(NOON), clock_ms=NOON + DAY)
    runner.deliver(trade(NOON + 1))
    assert "passed over 1 rows" in caplog.text


def test_skewed_join_key_is_spread_across_tasks(spark, tmp_path):
    write_parquet_file(
        tmp_path / "optionstrades/1.parquet",
        "optionstrades",
        [trade(sequence=n) for n in range(400)],
    )
    write_parquet_file(tmp_path / "stockdata/1.parquet", "stockdata", [bar("AAA")])
    with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
        arrivals = open_arrival_streams(
            streams,
            spark,
            {feed: f"{tmp_path}/{feed.table}" for feed in (OPTION, STOCK)},
        )
        trades.join_recent_bars(
            streams, *arrivals, f"{tmp_path}/output", f"{tmp_path}/late"
        )
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("output/*.parquet")
    ]
    assert sum(rows_per_task) == 400 > max(rows_per_task)


def test_latest_prices_storage_is_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BATCHES_PER_FOLD", 3)
    monkeypatch.setattr(upserts, "KEPT_VERSIONS", 2)
    for i in range(12):
        write_parquet_file(
            tmp_path / f"in/{i}.parquet",
            "stockdata",
            [bar(symbol, NOON + i) for symbol in "AABC"],
        )
    with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
        source_df = read_stream(spark, f"{tmp_path}/in", STOCK.schema, max_files=1)
        table = upserts.upsert_latest_prices(
            streams, {STOCK: source_df}, f"{tmp_path}/prices"
        )
    assert_rows_equal(table.read().select("event_ms"), [(NOON + 11,)] * 3)
    assert sum(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("prices/**/*.parquet")
    ) <= 3 * (3 + 2)


def test_alerts_use_corrected_bars_and_are_written_exactly_once_across_crashes(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, STOCK, bars.alert_on_jumps)
    runner.deliver(bar("A", NOON, 10.0), bar("A", NOON + 2000, 20.0))
    runner.deliver(
        bar("A", NOON + 2000, 10.0, 9000),
        bar("A", NOON + 1000, 11.0, 20_000),
        bar("A", NOON + 30 * MINUTE, 5.0),
    )
    drop_last_checkpoint_commit(tmp_path / "checkpoints")
    alerts_df = runner.deliver(bar("A", NOON + DAY, 50.0), clock_ms=NOON + 2 * DAY)
    assert_rows_equal(
        alerts_df.select("previous_close", "tick_close"),
        [(10.0, 11.0), (11.0, 10.0), (10.0, 5.0)],
    )


def test_upserts_keep_latest_version_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    def upsert_batch(batch_num, *rows):
        write_parquet_file(tmp_path / f"in/{batch_num}.parquet", "stockdata", rows)
        source_df = read_stream(spark, f"{tmp_path}/in", STOCK.schema)
        with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
            upserts.upsert_current_bars(streams, source_df, f"{tmp_path}/bars")
            upserts.upsert_latest_prices(
                streams, {STOCK: source_df}, f"{tmp_path}/prices"
            )
        return Table(spark, f"{tmp_path}/bars")

    dirs_before = upsert_batch(
        1, bar("A", NOON - DAY, 1.0), bar("A", NOON, 2.0, 5000)
    ).version.folders
    dirs_after = upsert_batch(2, bar("A", NOON, 3.0, 1000)).version.folders
    assert [
        dirs_before[partition] == dirs_after[partition]
        for partition in sorted(dirs_before)
    ] == [True, False]
    drop_last_checkpoint_commit(tmp_path / "checkpoints")
    current_df = upsert_batch(3, bar("A", NOON - DAY, 4.0, 2 * DAY)).read()
    assert_rows_equal(
        current_df.select("time_end", "tick_close"), [(NOON - DAY, 4.0), (NOON, 2.0)]
    )
    prices_df = upserts.latest_prices(spark, f"{tmp_path}/prices").read()
    assert_rows_equal(prices_df.drop("save_date"), [("stock", "A", NOON, 2.0)])


def test_archive_writes_rows_exactly_once_and_can_be_replayed(spark, tmp_path):
    for day in range(2):
        write_parquet_file(
            tmp_path / f"in/{day}.parquet",
            "stockdata",
            [bar("A", NOON + day * DAY)] * 2,
        )
        with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
            table = archive_feed(
                streams,
                read_stream(spark, f"{tmp_path}/in", STOCK.schema),
                STOCK,
                f"{tmp_path}/archive",
            )
        drop_last_checkpoint_commit(tmp_path / "checkpoints")
    assert (table.read().count(), len(table.version.folders)) == (4, 2)
    job = partial(
        bars.roll_up_minutes, output=f"{tmp_path}/output", late=f"{tmp_path}/late"
    )
    minute_bars_df = replay(spark, f"{tmp_path}/archive", [STOCK], job)
    assert_rows_equal(
        minute_bars_df.select("time_beg", "bars"),
        [(NOON - MINUTE, 1), (NOON + DAY - MINUTE, 1)],
    )
