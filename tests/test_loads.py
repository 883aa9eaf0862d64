"""Tests for history loads: written rows, quarantined rows, and crash recovery."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from marketbars.functions.epoch import DateSpan
from marketbars.jobs import backfill, maintenance, nightly, refresh, screening
from marketbars.jobs.screening import LoadAudit
from marketbars.operators.vendor_bars import history_rows
from marketbars.operators.versions import current_history
from marketbars.plans import coverage
from marketbars.schemas import STOCK_BAR, VENDOR_BAR
from marketbars.sources import compaction
from marketbars.sources.history import (
    build_symbol_layout,
    open_history,
    get_symbol_summary,
)
from marketbars.sources.readers import read
from marketbars.sources.scratch import materialized
from marketbars.sources.table import Table
from tests.rows import DAY, MINUTE, NOON, bar, company, make_response, split, vendor_bar
from tests.support import (
    SimulatedCrashError,
    assert_rows_equal,
    at,
    make_df,
    ms,
    with_crash_after_commit,
    to_sorted_tuples,
    write_parquet_file,
)

SPAN = DateSpan(date(2003, 1, 1), date(2022, 6, 16))
WINDOW = DateSpan(date(2022, 5, 10), date(2022, 6, 16))


@pytest.fixture
def history(spark, tmp_path):
    return open_history(
        spark, f"{tmp_path}/history", build_symbol_layout(64, yearly=True)
    )


@pytest.fixture
def audit(spark, tmp_path):
    return LoadAudit(spark, f"{tmp_path}/audit")


def with_crash_before_commit(table, at_write):
    """Return a new handle to the table whose n-th write crashes after staging its files but before committing."""
    crashing_table = Table(
        table.spark, table.location, table.version.schema, table.version.layout
    )
    write_counter = count(1)
    original_stage = crashing_table.stage

    def stage_then_crash(*args, **kwargs):
        staged = original_stage(*args, **kwargs)
        if next(write_counter) == at_write:
            raise SimulatedCrashError
        return staged

    crashing_table.stage = stage_then_crash
    return crashing_table


def collect_symbols(history):
    history.refresh()
    return "".join(sorted(row.symbol for row in history.read().collect()))


def make_companies_df(spark, symbols):
    return make_df(spark, "companies", map(company, symbols))


def test_full_reload_reads_json_and_drops_only_invalid_symbol(
    spark, tmp_path, history, audit
):
    # Synthetic payloads; the last line is deliberately truncated.
    payloads = [
        {
            "symbol": "02",
            "v": 30.9,
            "o": 1,
            "c": 2,
            "h": 3,
            "l": 0.5,
            "t": NOON + 999,
            "a": 1.0,
            "op": 2.5,
            "new": 1,
        },
        {"symbol": "BAD", "v": "many", "o": 1, "c": 1, "h": 1, "l": 1, "t": NOON},
        {"symbol": "BAD", "v": 1, "o": 1, "c": 1, "h": 1, "l": 1, "t": NOON},
        {"symbol": "UNKNOWN", "v": 1, "o": 1, "c": 1, "h": 1, "l": 1, "t": NOON},
    ]
    lines = [*map(json.dumps, payloads), '{"sym']
    (tmp_path / "bars.json").write_text("\n".join(lines))
    history.append(make_df(spark, "stockdata_hist", [bar("OLD")]))
    bars_df = read(spark, f"{tmp_path}/bars.json", VENDOR_BAR, keep_unparsed=True)
    backfill.full_reload(
        bars_df,
        make_companies_df(spark, ["02", "02", "BAD", "NONE"]),
        history,
        audit,
        SPAN,
    )

    (row,) = history.read().collect()
    assert history.read().schema == STOCK_BAR
    assert row[:-1] == (
        "02",
        30,
        None,
        2.5,
        None,
        1,
        2,
        3,
        0.5,
        None,
        None,
        None,
        NOON + 999,
        datetime(2022, 5, 10, 12),
    )
    assert abs(datetime.now(UTC) - row.save_date.replace(tzinfo=UTC)) < timedelta(
        minutes=30
    )
    assert_rows_equal(
        audit.bars.read().select("symbol", "reason", "unparsed"),
        [
            ("BAD", "missing_v", lines[1]),
            ("BAD", "symbol_dropped", None),
            (None, "no_symbol", lines[4]),
        ],
    )
    assert_rows_equal(
        audit.outcomes.read().select("symbol", "outcome", "rows_loaded"),
        [("02", "loaded", 1), ("BAD", "bad_bars", 0), ("NONE", "no_bars", 0)],
    )


def test_backfill_resumes_after_crash_without_duplicating_rows(spark, tmp_path, audit):
    history = open_history(spark, f"{tmp_path}/history", build_symbol_layout(1))
    inputs = make_df(
        spark, "raw_bars", map(vendor_bar, "AABCDEFGH")
    ), make_companies_df(spark, "ABCDEFGH")
    with pytest.raises(SimulatedCrashError):
        backfill.append_backfill(
            *inputs,
            with_crash_before_commit(history, at_write=4),
            audit,
            SPAN,
            compact_every=2,
        )
    assert collect_symbols(history) == "AABCD"
    assert audit.outcomes.read().count() == 4

    backfill.append_backfill(
        *inputs, history, audit, SPAN, resume_at="C", compact_every=2
    )
    assert collect_symbols(history) == "AABCDEFGH"
    assert len(history.read().inputFiles()) == 1
    assert backfill.append_backfill(*inputs, history, audit, SPAN).isEmpty()
    assert collect_symbols(history) == "AABCDEFGH"


def test_backfill_commits_then_compacts_every_2000_symbols(
    spark, tmp_path, audit, monkeypatch
):
    history = open_history(spark, f"{tmp_path}/history")
    symbols = [f"S{i}" for i in range(6_000)]
    compaction_stats = []

    def spy_compact(table, **kwargs):
        compaction_stats.append(
            (table.read().count(), len(compaction.compact(table, **kwargs)))
        )

    monkeypatch.setattr(backfill, "compact", spy_compact)
    inputs = make_df(spark, "raw_bars", map(vendor_bar, symbols)), make_companies_df(
        spark, symbols
    )
    backfill.append_backfill(*inputs, history, audit, SPAN)
    assert compaction_stats == [(2_000, 0), (4_000, 8), (6_000, 8)]


@pytest.mark.parametrize("load", [backfill.append_backfill, backfill.ranged_backfill])
def test_small_backfill_batch_is_written_without_sampling_keys(
    spark, history, audit, monkeypatch, load
):
    keys_read = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(symbol):
        keys_read.add(1)
        return symbol

    symbol_col = count_reads("symbol")
    monkeypatch.setattr(
        backfill,
        "history_rows",
        lambda df: history_rows(df.withColumn("symbol", symbol_col)),
    )
    load(
        make_df(spark, "raw_bars", map(vendor_bar, "AABCD")),
        make_companies_df(spark, "ABCD"),
        history,
        audit,
        SPAN,
    )
    # Sampling for range partition boundaries would read each key a second time.
    assert (collect_symbols(history), keys_read.value) == ("AABCD", 5)


def test_backfill_batches_do_not_share_scratch_files(
    spark, history, audit, monkeypatch
):
    symbols_per_file = set()

    def spy_history_rows(df):
        scratch_df = (
            spark.read.schema("symbol string").parquet(*df.inputFiles()).dropna()
        )
        file_symbols = (
            scratch_df.groupBy("_metadata.file_path")
            .agg(F.collect_set("symbol"))
            .collect()
        )
        symbols_per_file.update("".join(sorted(symbols)) for _, symbols in file_symbols)
        return history_rows(df)

    monkeypatch.setattr(backfill, "history_rows", spy_history_rows)
    bars_df = make_df(
        spark,
        "raw_bars",
        [*map(vendor_bar, "AABC"), vendor_bar("D", v=None), vendor_bar(None)],
    )
    backfill.append_backfill(
        bars_df,
        make_companies_df(spark, "ABCDE"),
        history,
        audit,
        SPAN,
        compact_every=2,
    )
    assert (collect_symbols(history), symbols_per_file) == ("AABC", {"AB", "CD", "E"})
    assert_rows_equal(
        audit.bars.read().select("symbol", "reason"),
        [("D", "missing_v"), (None, "no_symbol")],
    )


@pytest.mark.parametrize(("volume", "passes"), [(1.0, 1), (None, 2)])
def test_screening_rescans_bars_only_to_quarantine(
    spark, audit, monkeypatch, volume, passes
):
    bars_df = make_df(
        spark, "raw_bars", [*map(vendor_bar, "AAB"), vendor_bar("B", v=volume)]
    )
    bars_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_reads():
        bars_read.add(1)
        return True

    @contextmanager
    def spy_materialized(df, split_by=None):
        with materialized(df, split_by) as materialized_df:
            yield (
                materialized_df.filter(count_reads.asNondeterministic()())
                if df is bars_df
                else materialized_df
            )

    monkeypatch.setattr(screening, "materialized", spy_materialized)
    with screening.screen("load", bars_df, bars_df.select("symbol").distinct(), audit):
        assert bars_read.value == 4 * passes


def test_null_and_duplicate_bars_are_each_quarantined_once(
    spark, history, audit, many_partitions
):
    rejected_bars = [
        vendor_bar("B"),
        vendor_bar("B", v=None),
        vendor_bar(None),
        vendor_bar(None, v=None),
    ]
    bars_df = make_df(
        spark,
        "raw_bars",
        [vendor_bar("A"), vendor_bar(""), vendor_bar("UNKNOWN", v=None), *rejected_bars]
        * 2,
    )
    companies_df = make_companies_df(spark, ["A", "A", "", "B", "C", None])
    backfill.append_backfill(bars_df.limit(0), companies_df, history, audit, SPAN)
    assert (history.read().count(), audit.bars.version.number) == (0, 0)

    outcomes_df = backfill.append_backfill(
        bars_df, companies_df, history, audit, SPAN, compact_every=2
    )
    assert_rows_equal(history.read().select("symbol"), [("",), ("A",)] * 2)
    assert_rows_equal(
        audit.bars.read().select("symbol", "reason"),
        [
            ("B", "symbol_dropped"),
            ("B", "missing_v"),
            (None, "no_symbol"),
            (None, "no_symbol"),
        ]
        * 2,
    )
    assert_rows_equal(
        outcomes_df.select("symbol", "outcome", "bars", "bad_bars"),
        [
            ("", "loaded", 2, 0),
            ("A", "loaded", 2, 0),
            ("B", "bad_bars", 4, 2),
            ("C", "no_bars", 0, 0),
        ],
    )


def test_backfill_recovers_outcomes_after_post_commit_crash_and_loads_corrected_symbols(
    spark, tmp_path, history, audit
):
    inputs = make_df(
        spark, "raw_bars", [*map(vendor_bar, "AD"), vendor_bar("B", v=None)]
    ), make_companies_df(spark, "ABD")
    with pytest.raises(SimulatedCrashError):
        backfill.append_backfill(*inputs, with_crash_after_commit(history), audit, SPAN)
    assert (collect_symbols(history), audit.outcomes.read().count()) == ("AD", 0)
    backfill.append_backfill(*inputs, history, audit, SPAN)
    outcomes_df = audit.outcomes.read().select("symbol", "outcome")
    assert_rows_equal(
        outcomes_df, [("A", "loaded"), ("B", "bad_bars"), ("D", "loaded")]
    )

    corrected_inputs = make_df(
        spark, "raw_bars", map(vendor_bar, "ABCD")
    ), make_companies_df(spark, "ABCD")
    with pytest.raises(ValueError, match="first audit"):
        backfill.append_backfill(
            *corrected_inputs, history, LoadAudit(spark, f"{tmp_path}/elsewhere"), SPAN
        )
    backfill.append_backfill(*corrected_inputs, history, audit, SPAN, resume_at="B")
    assert collect_symbols(history) == "ABCD"


def test_bar_versions_are_saved_in_fetch_order(spark, history, audit):
    early_fetch = {"fetched_at": at(NOON)}
    bars = [
        vendor_bar("A", c=9.0, **early_fetch),
        vendor_bar("A", NOON * 10**6 + 1, c=2.0),
        *[vendor_bar("A", c=3.0)] * 2,
    ]
    backfill.ranged_backfill(
        make_df(spark, "raw_bars", bars),
        make_companies_df(spark, "A"),
        history,
        audit,
        SPAN,
        1,
    )
    versions = sorted(
        history.read().groupBy("save_date", "tick_close").count().collect()
    )
    assert [row[1:] for row in versions] == [(9.0, 1), (2.0, 1), (3.0, 2)]
    assert len({row.save_date for row in versions}) == 3
    assert_rows_equal(current_history(history.read()).select("tick_close"), [(3.0,)])


def test_symbols_skipped_by_resume_at_remain_pending(spark, history, audit):
    inputs = make_df(spark, "raw_bars", map(vendor_bar, "ABC")), make_companies_df(
        spark, "ABC"
    )
    backfill.append_backfill(*inputs, history, audit, SPAN, resume_at="AA")
    assert collect_symbols(history) == ""
    backfill.append_backfill(*inputs, history, audit, SPAN, resume_at="B")
    assert collect_symbols(history) == "BC"
    backfill.append_backfill(*inputs, history, audit, SPAN)
    assert collect_symbols(history) == "ABC"


def test_ranged_backfill_resumes_at_incomplete_range(spark, history, audit):
    early_ms = ms("2004-01-05")
    bars = [
        vendor_bar("A", early_ms),
        vendor_bar("A", o=None),
        vendor_bar("B", NOON * 10**6),
        vendor_bar("B", NOON // 1000),
    ]
    inputs = make_df(spark, "raw_bars", bars), make_companies_df(spark, "AB")
    with pytest.raises(SimulatedCrashError):
        backfill.ranged_backfill(
            *inputs, with_crash_before_commit(history, at_write=2), audit, SPAN
        )
    assert collect_symbols(history) == "A"
    assert_rows_equal(
        audit.bars.read().select("symbol", "reason"),
        [("A", "missing_o"), ("B", "undatable")],
    )
    for _ in range(2):
        backfill.ranged_backfill(*inputs, history, audit, SPAN)
    assert_rows_equal(
        history.read().select("symbol", "time_end", "tdate"),
        [("A", early_ms, datetime(2004, 1, 5)), ("B", NOON, datetime(2022, 5, 10, 12))],
    )


def test_coverage_handles_bars_loaded_with_nanosecond_timestamps(spark, history, audit):
    bars_df = make_df(
        spark, "raw_bars", [vendor_bar("A"), vendor_bar("B", (NOON - DAY) * 10**6)]
    )
    backfill.ranged_backfill(
        bars_df, make_companies_df(spark, "AB"), history, audit, SPAN, 1
    )
    lags_df = coverage.compute_symbol_coverage(
        history.read(), make_companies_df(spark, "AB")
    ).select("symbol", "days_behind")
    assert_rows_equal(lags_df, [("A", 0), ("B", 1)])


def test_new_listings_are_loaded_once(spark, history, audit):
    history.append(make_df(spark, "stockdata_hist", [bar("A")]))
    for _ in range(2):
        backfill.backfill_new_listings(
            make_df(spark, "raw_bars", map(vendor_bar, "ABB")),
            make_companies_df(spark, "AB"),
            history,
            audit,
            SPAN,
        )
    assert collect_symbols(history) == "ABB"


def test_validation_splits_bars_into_valid_and_rejected_outputs(spark, tmp_path):
    bars_df = make_df(
        spark,
        "raw_bars",
        [vendor_bar("A"), vendor_bar("A"), vendor_bar("B"), vendor_bar("B", c=None)],
    )
    backfill.validate_payloads(bars_df, f"{tmp_path}/sound", f"{tmp_path}/bad")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/sound")
    ) == to_sorted_tuples(bars_df.filter("symbol = 'A'"))
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/bad")) == to_sorted_tuples(
        bars_df.filter("symbol = 'B'")
    )


def test_refresh_replaces_whole_symbols_and_rewrites_only_their_buckets(
    spark, history, audit
):
    history.append(
        make_df(
            spark,
            "stockdata_hist",
            [
                bar(symbol, NOON - days_ago * DAY, 20.0)
                for symbol in "ABCD"
                for days_ago in (0, 400)
            ],
        )
    )
    original_folders = dict(history.version.folders)
    original_rows = to_sorted_tuples(history.read())
    splits_df = make_df(
        spark,
        "stock_splits",
        [split("A"), split("A"), split("B"), split("C"), split("D", "05/20/2022")],
    )
    bars_df = make_df(
        spark, "raw_bars", [vendor_bar("A"), vendor_bar("B", v=None), vendor_bar("D")]
    )
    inputs = splits_df, bars_df, make_companies_df(spark, "ABCD")

    with pytest.raises(SimulatedCrashError):
        refresh.refresh_in_place(
            *inputs, with_crash_before_commit(history, at_write=1), audit, WINDOW, SPAN
        )
    history.refresh()
    assert to_sorted_tuples(history.read()) == original_rows
    assert_rows_equal(
        audit.splits.read().select("ticker", "reason"), [("D", "invalid_date")]
    )

    report_df = refresh.refresh_in_place(*inputs, history, audit, WINDOW, SPAN)
    assert_rows_equal(
        report_df,
        [
            ("A", 2, "refreshed", 2, 1, 100),
            ("B", 1, "bad_bars", 2, 2, 200),
            ("C", 1, "no_bars", 2, 2, 200),
        ],
    )
    assert (
        sum(
            history.version.folders.get(partition) != folders
            for partition, folders in original_folders.items()
        )
        == 2
    )

    refreshed_rows = to_sorted_tuples(history.read().drop("save_date"))
    refresh.refresh_split_symbols(*inputs, history, audit, WINDOW, SPAN)
    assert to_sorted_tuples(history.read().drop("save_date")) == refreshed_rows


@pytest.mark.parametrize("adopted", [False, True])
def test_refresh_and_upsert_rewrite_only_affected_files(
    spark, tmp_path, audit, adopted
):
    location = tmp_path / "a history"
    rows_by_symbol = {
        symbol: [bar(symbol, NOON - days_ago * DAY) for days_ago in (1, 2)]
        for symbol in "ABCD"
    }
    for symbol in rows_by_symbol if adopted else ():
        write_parquet_file(
            location / f"{symbol}.parquet", "stockdata_hist", rows_by_symbol[symbol]
        )
    history = open_history(
        spark, str(location), replace(build_symbol_layout(1), file_rows=2)
    )
    if not adopted:
        history.append(
            make_df(spark, "stockdata_hist", sum(rows_by_symbol.values(), []))
        )
    original_files = sorted(history.read().inputFiles())
    assert_rows_equal(
        get_symbol_summary(history).select("symbol", "history_rows"),
        [(symbol, 2) for symbol in rows_by_symbol],
    )

    def get_symbols_with_original_file():
        return "".join(
            symbol
            for symbol, path in zip(rows_by_symbol, original_files, strict=True)
            if path in history.read().inputFiles()
        )

    inputs = (
        make_df(spark, "stock_splits", [split("B")]),
        make_df(spark, "raw_bars", [vendor_bar("B")]),
        make_companies_df(spark, "B"),
    )
    refresh.refresh_in_place(*inputs, history, audit, WINDOW, SPAN)
    assert (collect_symbols(history), get_symbols_with_original_file()) == (
        "AABCCDD",
        "ACD",
    )
    maintenance.upsert(
        make_df(spark, "raw_bars", map(vendor_bar, "ACD")), history, audit, SPAN
    )
    assert (collect_symbols(history), get_symbols_with_original_file()) == (
        "AAABCCCDDD",
        "ACD",
    )
    maintenance.upsert(
        make_df(spark, "raw_bars", [vendor_bar("C", NOON - DAY)]), history, audit, SPAN
    )
    assert (collect_symbols(history), get_symbols_with_original_file()) == (
        "AAABCCCDDD",
        "AD",
    )

    expected = [
        *((symbol, 3, NOON - 2 * DAY, NOON) for symbol in "ACD"),
        ("B", 1, NOON, NOON),
    ]
    assert_rows_equal(get_symbol_summary(history), expected)
    assert sum(path.endswith(".parquet") for path in history.expired_paths()) == (
        0 if adopted else 2
    )


def test_upsert_sets_save_date_only_on_changed_rows_and_is_idempotent(
    spark, history, audit
):
    unchanged_prices = {
        "tick_open": 10.0,
        "tick_close": 10.5,
        "tick_high": 11.0,
        "tick_low": 9.5,
        "tick_vwap": None,
    }
    history.append(
        make_df(
            spark,
            "stockdata_hist",
            [
                bar("A", **unchanged_prices),
                bar("A", NOON + MINUTE),
                bar("A", NOON - 400 * DAY),
            ],
        )
    )
    prior_year_folders = {
        partition: folders
        for partition, folders in history.version.folders.items()
        if partition.endswith("2021")
    }
    bars_df = make_df(
        spark,
        "raw_bars",
        [*(vendor_bar("A", NOON + i * MINUTE) for i in range(3)), vendor_bar("A", 5)],
    )

    merged_df = maintenance.upsert(bars_df, history, audit, SPAN)
    assert_rows_equal(
        merged_df.selectExpr("action", "year(save_date) > 2022"),
        [("kept", False), ("unchanged", False), ("updated", True), ("inserted", True)],
    )
    assert to_sorted_tuples(history.read()) == to_sorted_tuples(
        merged_df.select(*STOCK_BAR.names)
    )
    assert prior_year_folders.items() < history.version.folders.items()
    assert_rows_equal(audit.bars.read().select("t", "reason"), [(5, "outside_span")])
    maintenance.upsert(bars_df, history, audit, SPAN)
    assert to_sorted_tuples(history.read()) == to_sorted_tuples(
        merged_df.select(*STOCK_BAR.names)
    )


def test_add_live_minutes_is_idempotent_and_preserves_existing_rows(spark, history):
    history.append(make_df(spark, "stockdata_hist", [bar("A", NOON, 99.0)]))
    live_bars_df = make_df(
        spark, "stockdata", [bar("A", NOON + MINUTE), bar("A", NOON + MINUTE + 1000)]
    )
    assert [
        maintenance.add_live_minutes(live_bars_df, history).count() for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(
        history.read().select("time_end", "tick_close"),
        [(NOON, 99.0), (NOON + MINUTE, 10.0)],
    )


@pytest.fixture
def landed(spark):
    """Return nightly inputs in which A (which has a stock split) and B are listed and C is unlisted."""
    return nightly.NightlyInputs(
        make_df(
            spark,
            "symbol_master",
            [
                {"line_no": line_no, "line_text": f"{symbol}||Q|N"}
                for line_no, symbol in enumerate("HAB")
            ],
        ),
        make_df(
            spark,
            "company_details",
            [
                make_response(ord(symbol), symbol, {"ticker": symbol, "active": True})
                for symbol in "AB"
            ],
        ),
        make_df(spark, "stock_splits", [split("A"), split("C")]),
        make_df(spark, "raw_bars", map(vendor_bar, "ABCC")),
    )


def test_nightly_load_does_not_rewrite_large_partition_for_new_listings(
    spark, tmp_path, landed, audit
):
    history = open_history(spark, f"{tmp_path}/history", build_symbol_layout(1))
    history.append(
        spark.range(200_000)
        .selectExpr("'OLD' AS symbol", "xxhash64(id) AS tick_volume")
        .to(STOCK_BAR)
    )
    original_files = set(history.read().inputFiles())
    nightly.run_nightly_load(
        landed, Table(spark, f"{tmp_path}/companies"), history, audit, WINDOW, SPAN
    )
    assert original_files < set(history.read().inputFiles())
    assert (history.read().count(), len(history.read().inputFiles())) == (
        200_002,
        len(original_files) + 1,
    )


def test_nightly_load_resumes_at_failed_step(spark, tmp_path, landed, history, audit):
    history.append(make_df(spark, "stockdata_hist", [bar("A"), bar("A"), bar("C")]))
    companies = Table(spark, f"{tmp_path}/companies")
    with pytest.raises(SimulatedCrashError):
        nightly.run_nightly_load(
            landed,
            companies,
            with_crash_before_commit(history, at_write=2),
            audit,
            WINDOW,
            SPAN,
        )
    assert collect_symbols(history) == "AC"
    refreshed_rows = to_sorted_tuples(history.read().filter("symbol = 'A'"))

    summary_df = nightly.run_nightly_load(
        landed, companies, history, audit, WINDOW, SPAN
    )
    assert_rows_equal(
        summary_df.drop("first_date", "last_date"),
        [
            ("A", True, "loaded", None, 1),
            ("B", True, None, "loaded", 1),
            ("C", False, None, None, 1),
        ],
    )
    assert (
        companies.version.number,
        to_sorted_tuples(history.read().filter("symbol = 'A'")),
    ) == (1, refreshed_rows)
