"""Edge case tests for column expressions."""

import math
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.functions import epoch, option_symbols
from marketbars.functions.epoch import DateSpan
from marketbars.functions.normal import normal_cdf


def evaluate_expression(spark, expression, values, data_type):
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(data_type) for value in values))).alias(
            "x"
        )
    )
    return [row[0] for row in df.select(expression).collect()]


def test_infers_epoch_unit_from_digit_count(spark):
    times = [
        1652184000123,
        1652184000123456789,
        1652184000999999999,
        1652184000,
        999999999999,
        -1652184000123,
        None,
    ]
    noon = datetime(2022, 5, 10, 12)
    assert (
        evaluate_expression(
            spark, epoch.utc_time(epoch.to_milliseconds("x")), times, "long"
        )
        == [noon] * 3 + [None] * 4
    )


def test_out_of_range_epoch_times_return_null(spark):
    times = [2**63 - 1, -(2**63), -1]
    assert evaluate_expression(spark, epoch.utc_time("x"), times, "long") == [
        None,
        None,
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert evaluate_expression(spark, epoch.utc_date("x"), times, "long") == [
        None,
        None,
        date(1969, 12, 31),
    ]


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_times = ["2022-03-13 02:30:00.5"]
    assert evaluate_expression(
        spark, epoch.epoch_ms("x"), dst_gap_times, "timestamp_ntz"
    ) == [1647138600500]
    assert evaluate_expression(
        spark, epoch.format_time("x"), dst_gap_times, "timestamp_ntz"
    ) == ["2022-03-13 02:30:00"]


def test_parse_date_accepts_only_strict_iso_dates(spark):
    date_strings = [
        "2022-05-10",
        "2022-5-10",
        "2022-05-10\n",
        "2022-05-10T00",
        "2022-02-29",
        "05/20/2022",
        "2022",
    ]
    assert (
        evaluate_expression(spark, epoch.parse_date("x"), date_strings, "string")
        == [date(2022, 5, 10)] + [None] * 6
    )


def test_date_span_splits_at_midpoint():
    halves = DateSpan(date(2003, 1, 1), date(2022, 6, 16)).cut(2)
    assert list(map(str, halves)) == [
        "2003-01-01..2012-09-23",
        "2012-09-24..2022-06-16",
    ]


@given(
    st.dates(date(1990, 1, 1), date(2050, 1, 1)),
    st.integers(0, 400),
    st.integers(1, 12),
)
def test_date_span_chunks_are_contiguous_and_cover_span(
    start_date, num_days, num_chunks
):
    span = DateSpan(start_date, start_date + timedelta(num_days))
    chunks = span.cut(num_chunks)
    assert (chunks[0].first, chunks[-1].last) == (span.first, span.last)
    assert all(
        curr.first - prev.last == timedelta(1) for prev, curr in pairwise(chunks)
    )
    assert len(chunks) <= num_chunks


def test_date_span_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        DateSpan(date(2022, 1, 2), date(2022, 1, 1))


def test_parses_option_symbol_from_right(spark):
    fields = option_symbols.contract_fields(option_symbols.strip_feed_prefix("x"))
    (parsed,) = evaluate_expression(
        spark, F.struct(*fields.values()), ["O:AAA1211219P00462500"], "string"
    )
    assert tuple(parsed) == (
        "AAA1",
        date(2021, 12, 19),
        "P",
        462.5,
        1639944000000,
        datetime(2021, 12, 19, 20),
    )


def test_option_symbol_round_trips(spark):
    symbols = [
        "A1211219P00462500",
        "02000229C00000001",
        "B.C991231C99999999",
        "é 220617P00001005",
        "X220617C00000000",
    ]
    fields = option_symbols.contract_fields("x")
    rebuilt_symbol = option_symbols.contract_symbol(
        *(
            fields[name]
            for name in ("underlying_symbol", "expiration", "option_type", "strike")
        )
    )
    assert evaluate_expression(spark, rebuilt_symbol, symbols, "string") == symbols


def test_formats_conditions_as_comma_separated_string(spark):
    formatted = evaluate_expression(
        spark,
        option_symbols.format_conditions("x"),
        [[], [209], [209, 233], None],
        "array<long>",
    )
    assert formatted == ["", "209", "209, 233", None]


def test_normal_cdf_is_accurate_in_extreme_tails():
    points = np.linspace(-36, 9, 5_001)
    assert np.allclose(
        normal_cdf(points),
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points],
        rtol=5e-13,
        atol=0,
    )
    assert normal_cdf(np.array([-math.inf, -1e3, 1e3, math.inf])).tolist() == [
        0,
        0,
        1,
        1,
    ]
