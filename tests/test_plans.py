"""Check physical plans for performance problems that would otherwise only appear at scale."""

import re

import pytest
from pyspark.sql import functions as F

from marketbars.feeds import STOCK
from marketbars.operators.hints import prepare_skew_join
from marketbars.queries.catalog import QUERIES
from marketbars.session import scoped_settings
from marketbars.sources.readers import load
from marketbars.streaming.capture import build_outgoing_messages
from tests.support import get_test_data_dir


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_date_filters_are_pushed_down_to_scan(spark, final_plan):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(
            QUERIES["normalize_hist_bars"](spark, get_test_data_dir("sf0.001"))
        )
    assert "GreaterThanOrEqual(t,1104537600000)" in plan
    assert "fetched_at" not in plan


def test_daily_closes_scan_is_pruned_to_four_columns(spark, final_plan):
    plan = final_plan(
        QUERIES["daily_returns_volatility"](spark, get_test_data_dir("sf0.001"))
    )
    assert (
        "struct<symbol:string,tick_close:double,time_end:bigint,save_date:timestamp_ntz>"
        in plan
    )


def test_capture_has_two_json_parses_and_no_shuffle(spark, final_plan):
    plan = final_plan(
        build_outgoing_messages(
            load(spark, get_test_data_dir("sf0.001"), "live_frames"), STOCK
        )
    )
    assert (plan.count("from_json("), plan.count("Exchange")) == (2, 0)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name", ["minute_ema_atr", "equal_volume_bars", "market_beta", "crypto_gap_fill"]
)
def test_multi_pass_queries_reuse_one_scan(spark, final_plan, name):
    assert (
        final_plan(QUERIES[name](spark, get_test_data_dir("sf0.001"))).count("FileScan")
        == 1
    )


@pytest.mark.usefixtures("many_partitions")
def test_bad_print_detector_partitions_by_instrument_and_day(spark, final_plan):
    plan = final_plan(
        QUERIES["bad_print_detector"](spark, get_test_data_dir("sf0.001"))
    )
    assert re.search(
        r"hashpartitioning\(source_table#\w+, instrument#\w+, \w+#\w+, \d+\)", plan
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name", ["option_trades_with_spot", "intraday_running_vwap", "lost_live_bars"]
)
def test_no_shuffle_sends_all_symbol_rows_to_one_partition(spark, final_plan, name):
    plan = final_plan(QUERIES[name](spark, get_test_data_dir("sf0.001")))
    assert "hashpartitioning" in plan
    assert not re.search(
        r"hashpartitioning\(\w+#\d+, \d+\)|SinglePartition|NestedLoop|Cartesian", plan
    )


@pytest.mark.usefixtures("many_partitions")
def test_prepare_skew_join_splits_hot_key_when_joining_aggregate(spark, final_plan):
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, -1, id) AS key", "xxhash64(id) AS load"
    )
    counts_df = skewed_df.groupBy("key").agg(F.count("*"))
    config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with scoped_settings(
        spark, {f"spark.sql.adaptive.{key}": "50k" for key in config_keys}
    ):
        assert "skew=true" not in final_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in final_plan(
            skewed_df.join(prepare_skew_join(counts_df), "key")
        )


@pytest.mark.usefixtures("many_partitions")
def test_industry_correlations_are_partitioned_by_block_pair(spark, final_plan):
    plan = final_plan(
        QUERIES["industry_peer_correlations"](spark, get_test_data_dir("sf0.001"))
    )
    assert re.search(r"hashpartitioning\(group#\w+, low#\w+, high#\w+, \d+\)", plan)
