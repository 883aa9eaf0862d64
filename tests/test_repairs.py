"""Test that landing, retry, repair and replay jobs add missing data exactly once. All payloads are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketbars.feeds import CRYPTO, OPTION, STOCK
from marketbars.functions.epoch import DateSpan
from marketbars.jobs import backfill
from marketbars.jobs.responses import land_responses, repair_gaps
from marketbars.jobs.screening import LoadAudit
from marketbars.schemas import FRAME, LANDED_BAR
from marketbars.sources import files
from marketbars.sources.history import open_history
from marketbars.sources.readers import load, read_response_files
from marketbars.sources.table import Table
from marketbars.streaming.landing import land_frames
from marketbars.streaming.runtime import StreamManager
from tests.rows import (
    DAY,
    MINUTE,
    NOON,
    bar,
    make_bar_response,
    company,
    make_option_message,
    make_vendor_bar,
    make_stock_message,
    vendor_bar,
)
from tests.support import (
    SimulatedCrashError,
    assert_rows_equal,
    drop_last_checkpoint_commit,
    make_df,
    run,
    with_crash_after_commit,
    write_parquet_file,
)

SPAN = DateSpan(date(2003, 1, 1), date(2022, 6, 16))


@pytest.fixture
def history(spark, tmp_path):
    return open_history(spark, f"{tmp_path}/history")


@pytest.fixture
def audit(spark, tmp_path):
    return LoadAudit(spark, f"{tmp_path}/audit")


def test_retry_loads_corrected_symbols_without_duplicating_bars_or_outcomes(
    spark, history, audit
):
    history.append(make_df(spark, "stockdata_hist", [bar("A"), bar("A")]))
    symbols_df = spark.sql("SELECT explode(array('A', 'B', 'C')) AS symbol")
    valid_bars = [
        vendor_bar("A"),
        vendor_bar("A", NOON + MINUTE, v=7.9),
        vendor_bar("A", NOON + MINUTE, v=5.0),
    ]

    def retry(table, *extra_bars):
        return backfill.retry_symbols(
            make_df(spark, "raw_bars", [*valid_bars, *extra_bars]),
            symbols_df,
            table,
            audit,
            SPAN,
        )

    with pytest.raises(SimulatedCrashError):
        retry(with_crash_after_commit(history), vendor_bar("B", o=None))
    history.refresh()
    unchanged = [("A", "loaded", 0, 3, 207), ("C", "no_bars", 0, 0, 0)]
    assert_rows_equal(
        retry(history, vendor_bar("B", o=None)),
        [*unchanged, ("B", "bad_bars", 0, 0, 0)],
    )
    initial_outcomes = [("A", "loaded", 1), ("B", "bad_bars", 0), ("C", "no_bars", 0)]
    assert_rows_equal(
        audit.outcomes.read().select("symbol", "outcome", "rows_loaded"),
        initial_outcomes,
    )

    assert_rows_equal(
        retry(history, vendor_bar("B")), [*unchanged, ("B", "loaded", 1, 1, 100)]
    )
    assert_rows_equal(
        audit.outcomes.read().select("symbol", "outcome", "rows_loaded"),
        [*initial_outcomes, ("B", "loaded", 1)],
    )


def test_repair_gaps_fills_only_missing_trading_days_and_is_idempotent(
    spark, history, audit
):
    existing_bars = [bar("A", NOON + day * DAY) for day in (1, 5)] + [
        bar("B", NOON + day * DAY) for day in (0, 2, 4, 6)
    ]
    history.append(make_df(spark, "stockdata_hist", existing_bars))
    day2_ms, day4_ms = NOON + 2 * DAY, NOON + 4 * DAY
    responses = [
        make_bar_response(
            1, "A", [make_vendor_bar(t=NOON + day * DAY) for day in range(7)]
        ),
        make_bar_response(
            2,
            "A",
            [
                make_vendor_bar(t=day2_ms, c=7),
                make_vendor_bar(t=day2_ms, c=6, v=9.9, vw="1"),
                make_vendor_bar(t=2**63),
            ],
        ),
        make_bar_response(
            3, "A", [make_vendor_bar(t=day4_ms, c=8), make_vendor_bar(t=day4_ms, o="1")]
        ),
        make_bar_response(4, "A", {"error": "made up"}),
    ]
    inputs = make_df(spark, "bar_responses", responses), history, audit
    inserted_df = repair_gaps(*inputs).select(
        "symbol", "time_end", "tick_close", "tick_volume", "tick_vwap"
    )
    assert_rows_equal(
        inserted_df, [("A", day2_ms, 6.0, 9, None), ("A", day4_ms, 2.0, 10, None)]
    )
    assert repair_gaps(*inputs).isEmpty()
    assert history.read().count() == 8
    assert_rows_equal(
        audit.responses.read().select("response_id", "reason"),
        [(3, "bad_bars"), (4, "malformed")],
    )


def test_land_responses_is_idempotent_and_nulls_only_invalid_values(
    spark, tmp_path, audit
):
    duplicate_key_json = '[{"v": {"k": 1, "k": 2}, "t": 5}]'
    responses = [
        make_bar_response(1, "02", [make_vendor_bar(v="1", t=1.0), {}]),
        make_bar_response(2, "NA", duplicate_key_json),
    ]
    responses += [
        make_bar_response(3, "A", "[]"),
        make_bar_response(4, "A", [make_vendor_bar(), None]),
    ]
    landing_table = Table(spark, f"{tmp_path}/landed", LANDED_BAR)
    for count in (1, 4, 4):
        land_responses(
            make_df(spark, "bar_responses", responses[:count]), landing_table, audit
        )
    assert_rows_equal(
        landing_table.read().select("symbol", "bar_no", "v", "c", "t"),
        [
            ("02", 1, None, 2.0, None),
            ("02", 2, None, None, None),
            ("NA", 1, None, None, 5),
        ],
    )
    assert_rows_equal(
        audit.responses.read().select("body", "reason"),
        [(responses[3]["body"], "malformed")],
    )


def test_loads_files_with_symbol_inferred_from_path(spark, tmp_path):
    paths = {
        "02": "02.json",
        "XYZ.B": "XYZ.B.json",
        "A B+%": "A B+%/2022/week 1.json",
        "NULL": "symbol=NULL/1.json",
    }
    for path in paths.values():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_text(json.dumps([make_vendor_bar()], indent=1))
    assert_rows_equal(
        read_response_files(spark, f"{tmp_path}/in").select("symbol"), zip(paths)
    )

    write_parquet_file(tmp_path / "companies.parquet", "companies", map(company, paths))
    common_args = f"--bars {tmp_path}/bars --audit {tmp_path}/audit"
    run(f"land-bars --response-files {tmp_path}/in {common_args}")
    run(
        f"full-reload {common_args} --companies {tmp_path}/companies.parquet --history {tmp_path}/stockdata_hist"
    )
    assert_rows_equal(
        load(spark, str(tmp_path), "stockdata_hist").select("symbol"), zip(paths)
    )


def test_land_frames_preserves_raw_text_and_assigns_unique_ids_across_restarts(
    spark, tmp_path, monkeypatch
):
    source_dirs = {feed: tmp_path / feed.name for feed in (STOCK, CRYPTO)}
    lines = [" é no JSON ", "[1]", "[1]"]

    def land_batch(batch_id):
        for folder in source_dirs.values():
            folder.mkdir(exist_ok=True)
            (folder / f"{batch_id}.txt").write_text("\n\n".join(lines))
        with StreamManager(f"{tmp_path}/checkpoints", once=True) as streams:
            land_frames(
                streams,
                spark,
                {feed: str(folder) for feed, folder in source_dirs.items()},
                f"{tmp_path}/frames",
            )

    def crash_on_second_file(*_):
        if list(tmp_path.glob("frames/*.parquet")):
            raise SimulatedCrashError

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(files, "set_modified", crash_on_second_file)
        land_batch(1)
    land_batch(2)
    drop_last_checkpoint_commit(tmp_path / "checkpoints")
    land_batch(3)
    frames_df = spark.read.parquet(f"{tmp_path}/frames")
    assert frames_df.schema == FRAME
    assert_rows_equal(
        frames_df.dropna().select("feed", "raw"),
        [(feed.name, line) for feed in source_dirs for line in lines] * 3,
    )
    assert frames_df.select(F.count_distinct("frame_id")).first()[0] == 18


def test_replay_loads_valid_messages_from_rejected_frames_exactly_once(spark, tmp_path):
    accepted = make_option_message(q=1)
    recoverable = make_option_message("q", p=-0.0)
    recoverable_duplicate = make_option_message(
        "ev", p=0, q=None, sym=recoverable["sym"][2:]
    )
    frames_by_feed = {
        OPTION: [
            [accepted],
            [accepted, make_option_message("p"), recoverable],
            [recoverable_duplicate],
        ],
        STOCK: [
            [{"ev": "status"}, make_stock_message(v=1)],
            [make_stock_message(v=2), make_stock_message(v=0.5)],
            make_stock_message(v=3),
        ],
    }
    for feed, frames in frames_by_feed.items():
        (tmp_path / feed.name).mkdir()
        (tmp_path / feed.name / "1.txt").write_text("\n".join(map(json.dumps, frames)))
    queue_args = f"--queues {tmp_path}/queues"
    stream_args = f"--frames {tmp_path}/frames --checkpoints {tmp_path}/progress --once"
    run(
        f"land-frames --stock {tmp_path}/stock --option {tmp_path}/option {stream_args}"
    )
    for _ in range(2):
        run(
            f"capture-all {stream_args} --format parquet {queue_args} --data {tmp_path}"
        )
        run(f"replay-quarantine {queue_args} --output {tmp_path}/leftovers")
    assert len(list(tmp_path.glob("queues/*-replayed/*/part-*"))) == 2
    assert_rows_equal(
        load(spark, str(tmp_path), OPTION.table).select("sequence", "strike"),
        [(1, 462.5), (None, 462.5)],
    )
    assert_rows_equal(
        load(spark, str(tmp_path), STOCK.table).select("tick_volume"), [(2,)]
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/leftovers")
        .read()
        .select("feed", "message_no", "reason"),
        [
            ("option", 2, "missing_key"),
            ("stock", 2, "bad_type"),
            ("stock", None, "malformed"),
        ],
    )
