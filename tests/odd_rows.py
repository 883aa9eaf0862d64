"""Synthetic edge-case rows for tests. The malformed payloads are intentional."""

import json
import math

from tests.rows import (
    DAY,
    MINUTE,
    NOON,
    bar,
    make_bar_response,
    company,
    make_crypto_message,
    make_frame,
    make_option_message,
    make_queue_message,
    make_response,
    make_vendor_bar,
    split,
    make_stock_message,
    trade,
    vendor_bar,
)
from tests.support import at, ms

MIDNIGHT = ms("2022-06-10T00:00")
# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIME = ms("2022-03-13T02:30")
APRIL = ms("2022-04-01T15:00")

# Each case is (feed, payload, expected outcome).
FRAME_CASES = [
    ("stock", [make_stock_message()], "accepted"),
    (
        "stock",
        [
            make_stock_message("op"),
            make_stock_message(sym=None, v=None, h=7, extra={"e": None}, V=1),
        ],
        "accepted",
    ),
    (
        "stock",
        [
            make_stock_message(ev=None, e=DST_GAP_TIME + 999),
            make_stock_message("ev", sym="123", extra=None),
        ],
        "accepted",
    ),
    (
        "stock",
        [
            make_stock_message(sym='a"\\\n é', o=1e-7, c=1e22, extra=1),
            make_stock_message(extra=2),
        ],
        "accepted",
    ),
    ("stock", None, "malformed"),
    ("stock", "", "malformed"),
    ("stock", "null", "malformed"),
    ("stock", "not json", "malformed"),
    ("stock", make_stock_message(), "malformed"),
    ("stock", json.dumps([make_stock_message()])[:-1], "malformed"),
    ("stock", json.dumps([make_stock_message()]) + " junk", "malformed"),
    ("stock", json.dumps([make_stock_message()]) + "}", "malformed"),
    ("stock", json.dumps([make_stock_message()]).replace('"', "'"), "malformed"),
    ("stock", json.dumps([make_stock_message()]) + ',"x":1', "malformed"),
    ("stock", json.dumps([make_stock_message()]) + ',"x":null', "malformed"),
    ("stock", json.dumps([make_stock_message()]) + ',"ended":true} junk', "malformed"),
    ("stock", '[],"value":' + json.dumps([make_stock_message()]), "malformed"),
    ("stock", json.dumps([make_stock_message()]) + '},"x":{"value":[]', "malformed"),
    ("stock", [make_stock_message(hidden=1), None], "malformed"),
    ("stock", [make_stock_message(), 5, [1]], "malformed"),
    ("stock", [json.dumps(make_stock_message())], "malformed"),
    ("stock", " [ ] ", "empty"),
    ("stock", [{}], "no_ev"),
    ("stock", [make_stock_message("ev", EV="A")], "no_ev"),
    (
        "stock",
        [{"ev": "status", "message": "connected"}, make_stock_message(after_status=1)],
        "status",
    ),
    (
        "stock",
        [make_stock_message(), {"ev": "status", "message": "bye"}],
        "missing_key",
    ),
    (
        "stock",
        [make_stock_message(e=None), make_stock_message("v", V=10)],
        "missing_key",
    ),
    ("stock", [make_stock_message(v="x"), make_stock_message(e=None)], "null_time"),
    ("stock", [make_stock_message(v=1.5)], "bad_type"),
    ("stock", [make_stock_message(v="10")], "bad_type"),
    ("stock", [make_stock_message(av=2**63)], "bad_type"),
    ("stock", [make_stock_message(op="NaN")], "bad_type"),
    ("stock", [make_stock_message(h=True)], "bad_type"),
    ("stock", [make_stock_message(), make_stock_message(sym=123)], "bad_type"),
    ("stock", [make_stock_message(sym={"a": 1})], "bad_type"),
    (
        "crypto",
        [make_crypto_message(), make_crypto_message(pair=None, v=3)],
        "accepted",
    ),
    ("crypto", [make_stock_message()], "missing_key"),
    (
        "option",
        [
            make_option_message(),
            make_option_message("q", sym="O:O:X220617C00000001", c=[]),
        ],
        "accepted",
    ),
    (
        "option",
        [make_option_message(sym="b240229C99999999", c=None, p=None, q=None)],
        "accepted",
    ),
    ("option", [make_option_message("c")], "missing_key"),
    ("option", [make_option_message(t=None)], "null_time"),
    ("option", [make_option_message(c=[1, "2"])], "bad_type"),
    ("option", [make_option_message(c=[1, None])], "bad_type"),
    ("option", [make_option_message(c=209)], "bad_type"),
    ("option", [make_option_message(sym=5)], "bad_type"),
    ("option", [make_option_message(), make_option_message(sym=None)], "bad_symbol"),
    ("option", [make_option_message(sym="O:220617C00010000")], "bad_symbol"),
    ("option", [make_option_message(sym="O:AAA230229C00010000")], "bad_symbol"),
    ("option", [make_option_message(sym="O:AAA220617c00010000")], "bad_symbol"),
    ("option", [make_option_message(sym="O:AAA220617C00010000\n")], "bad_symbol"),
]

_BASE_ROW = {
    "symbol": "AAA",
    "time_end": NOON,
    "tick_close": 2,
    "tick_volume": 5,
    "tdate": "2022-03-13 02:30:00",
}

# Each case is (queue name, body, expected rejection reason or None if valid).
MESSAGE_CASES = [
    ("stock-list", _BASE_ROW, None),
    ("stock-list", {"time_end": 1, "Symbol": 5, "extra": [1], "save_date": None}, None),
    ("crypto-list", {**_BASE_ROW, "pair": "", "tick_volume": 0.5}, None),
    (
        "options-trades-list",
        {"symbol": "X", "trade_time": NOON, "trade_conditions": "209"},
        None,
    ),
    ("stock-list", "ping", "malformed"),
    ("stock-list", "null", "malformed"),
    ("stock-list", [_BASE_ROW], "malformed"),
    ("stock-list", json.dumps(_BASE_ROW)[:-1], "malformed"),
    ("stock-list", json.dumps(_BASE_ROW) * 2, "malformed"),
    ("stock-list", json.dumps(_BASE_ROW) + ',"x":1', "malformed"),
    ("stock-list", json.dumps(_BASE_ROW) + ',"x":{}', "malformed"),
    ("stock-list", json.dumps(_BASE_ROW) + ',"ended":true} junk', "malformed"),
    ("stock-list", {**_BASE_ROW, "tick_volume": 0.5}, "bad_type"),
    ("stock-list", {**_BASE_ROW, "symbol": 2}, "bad_type"),
    ("stock-list", {**_BASE_ROW, "vwap": "1.5"}, "bad_type"),
    ("stock-list", {**_BASE_ROW, "tdate": "2022-05-10T12:00:00"}, "bad_type"),
    ("stock-list", {**_BASE_ROW, "tdate": "2022-02-30 12:00:00"}, "bad_type"),
    ("stock-list", {**_BASE_ROW, "save_date": 1652184000}, "bad_type"),
    (
        "options-trades-list",
        {"trade_time": NOON, "trade_conditions": [209]},
        "bad_type",
    ),
    ("stock-list", {**_BASE_ROW, "time_end": None}, "null_time"),
    ("options-trades-list", _BASE_ROW, "null_time"),
]

_LISTING_LINES = [
    "ODD A|two parts|N|N",
    "ODD.A|repeat|N|N",
    "ODDB|no market||N|extra",
    "ODDU|x|U|N",
    "oddu|x|u|N",
    "ODDT|x|Q|n",
    "ODDS|short",
    "|no symbol|Q|N",
    "",
    " |space|Q|N",
    "ODDM|never asked|Q|N",
]

EDGE_CASE_ROWS = {
    "symbol_master": [
        {"line_no": 5000 + 2 * index, "line_text": text}
        for index, text in enumerate(_LISTING_LINES)
    ],
    "company_details": [
        make_response(1, "ODD.A", {"ticker": "ODD.A", "name": "First", "active": True}),
        make_response(2, "ODD.A", {"ticker": "ODD.A", "name": "first", "active": True}),
        make_response(
            3,
            "ODD.A",
            {
                "ticker": "ODD.A",
                "name": "First",
                "active": True,
                "address": {"city": 7},
            },
        ),
        make_response(4, "ODD.A", None, 9),
        make_response(
            6,
            "ODDB",
            {
                "name": 5,
                "active": "true",
                "market_cap": 12,
                "total_employees": 1.5,
                "address": "x",
            },
            -9,
        ),
        make_response(5, "ODDB", {"Name": "other case", "a.b": [1], "": None}),
        make_response(7, "oddu", [1]),
        make_response(8, "oddu", '{"name": "text"}'),
        make_response(9, ".", {}),
    ],
    "companies": [
        company("ODD.A", name="First", sic_code="1"),
        company("ODD.A", False, sic_code="3761"),
        company("ODDB", None),
        company(None),
        company(""),
        *(
            company(name, sic_code="3761")
            for name in (
                "FLAT",
                "TWIN",
                "TWIN2",
                "EDGE",
                "NAN",
                "HUGE",
                "NOTIME",
                "AAA",
            )
        ),
    ],
    "stock_splits": [
        split("EDGE", "2022-05-10"),
        split("EDGE", "2022-06-16", 3, 1),
        split("EDGE", "2022-06-16", 3, 1),
        split("EDGE", "2022-06-16", 1, 5),
        split("EDGE", "2022-06-17"),
        split("TWIN", "2022-04-10"),
        split("NAN", old=0),
        split("FLAT", new=None),
        split(""),
        split(None),
        *(
            split("AAA", day)
            for day in ("2022-5-20", "2022-05-20 ", "2022-05-32", None, "2022-05-09")
        ),
    ],
    "load_log": [
        {
            "log_id": 2,
            "run_id": 9,
            "symbol": "AAA",
            "started_at": at(NOON),
            "fetch_ms": 5,
            "save_ms": 2,
        },
        {
            "log_id": 1,
            "run_id": 9,
            "symbol": "AAA",
            "started_at": at(NOON),
            "fetch_ms": 5,
        },
        {
            "log_id": 3,
            "run_id": 9,
            "symbol": "FLAT",
            "started_at": at(NOON),
            "fetch_ms": 1,
            "save_ms": 1,
            "failure": "",
        },
    ],
    "raw_bars": [
        *(
            vendor_bar("EDGE", ms(day) + offset, v=-30.9)
            for day in (
                "2001-01-01",
                "2003-01-01",
                "2005-01-01",
                "2012-09-24",
                "2022-05-11",
                "2022-06-13",
                "2022-06-17",
            )
            for offset in (-1, 0)
        ),
        vendor_bar("EDGE", ms("2012-09-24") * 10**6 - 1),
        vendor_bar("EDGE", 123, o=None),
        vendor_bar("EDGE", -(10**12)),
        vendor_bar("EDGE", DST_GAP_TIME),
        vendor_bar("EDGE", DST_GAP_TIME, vw=3.0, c=10.0),
        vendor_bar("NAN", v=math.nan),
        vendor_bar("NAN", ms("2010-01-01")),
        vendor_bar("HUGE", v=2.0**63),
        vendor_bar("NOTIME", None),
        vendor_bar("NOTIME"),
        vendor_bar(""),
        vendor_bar("AAA", MIDNIGHT - 1),
        *(
            vendor_bar("FLAT", APRIL + day * DAY, c=close)
            for day, close in enumerate((10.0, 5.0, 20.0, 4.0, 0.0))
        ),
    ],
    "stockdata_hist": [
        *(bar("FLAT", APRIL + day * DAY) for day in range(30)),
        *(
            bar(name, APRIL + day * DAY, 10.0 + day * 7 % 5)
            for day in range(30)
            for name in ("TWIN", "TWIN2", "ODD.A")
        ),
        bar("EDGE", DST_GAP_TIME, 7.0),
        bar("EDGE", DST_GAP_TIME, 8.0, 5000, tick_vwap=None),
        bar("EDGE", DST_GAP_TIME, 8.0, 5000, tick_vwap=None),
        bar("EDGE", DST_GAP_TIME + 1, 0.0, tick_volume=-5),
        bar("EDGE", ms("2022-05-09T23:59"), 4.0, DAY, tick_volume=10_000),
        bar("ZERO", close=0.0, tick_volume=0),
        *(
            bar(name, close=0.1 + 0.2)
            for name in ("", "\\N", "a|b\\|c", "line\nbreak\r\\n", "back\\", " é\t")
        ),
    ],
    "stockdata": [
        bar("AAA", MIDNIGHT - 1000, 10.0, total_volume=100, opening_price=9.0),
        bar("AAA", MIDNIGHT, 20.0, total_volume=250),
        bar("AAA", MIDNIGHT + 1000, 10.0, total_volume=100),
        bar("AAA", MIDNIGHT + 1000, 11.0, tick_volume=None),
        bar("AAA", MIDNIGHT + 2000, 12.0, 600_000),
        bar("AAA", MIDNIGHT + 2000, 0.0, 600_001),
        bar("AAA", MIDNIGHT + 3000, 12.0, total_volume=150),
        bar("AAA", MIDNIGHT + 5 * MINUTE, 13.0),
        bar("AAA", MIDNIGHT + 4 * DAY, 13.0, -4 * DAY),
        bar("AAA", DST_GAP_TIME, None),
        bar(None, MIDNIGHT + 9 * DAY),
    ],
    "crypto_min": [
        *(
            bar(pair, MIDNIGHT, 2.0)
            for pair in (
                "A-USD",
                "USD-A",
                "USD-B",
                "A-B",
                "C-A",
                "C-B",
                "D-C",
                "D-E",
                "X-Y",
                "B-USD",
            )
        ),
        *(
            bar(pair, MIDNIGHT + MINUTE)
            for pair in ("A-A", "A-B-C", "-USD", "USD", "a-usd", None, "USD-F")
        ),
        bar("A-USD", MIDNIGHT + 5 * DAY + 1, 3.0, tick_vwap=None),
        bar("A-USD", MIDNIGHT + MINUTE, 4.0),
        bar("A-USD", MIDNIGHT + MINUTE, 0.0, 2000),
        bar("X-Y", MIDNIGHT + 20 * DAY),
    ],
    "optionstrades": [
        *(
            trade(MIDNIGHT + offset)
            for offset in (
                -1001,
                -1,
                0,
                999,
                1000,
                12_999,
                13_000,
                5 * MINUTE,
                9 * MINUTE,
            )
        ),
        *(
            trade(NOON + offset, exch_id=index)
            for index, offset in enumerate((0, 999, 1998, 2998, 2998, 3000))
        ),
        trade(NOON, price=3.0, sequence=1, delay=600_000, trade_conditions=" 1 ,, 1,2"),
        trade(NOON, price=3.0, sequence=1, delay=600_001, trade_conditions=" 1 ,, 1,2"),
        trade(NOON, price=4.0, exch_id=None, trade_conditions=" , "),
        trade(MIDNIGHT + 4 * DAY, delay=-4 * DAY),
        trade(MIDNIGHT + 4000, option_type="P", strike=14.0, price=2.001),
        trade(MIDNIGHT + 4000, option_type="P", strike=14.0, price=2.5),
        trade(MIDNIGHT + 4000, price=12.5),
        trade(MIDNIGHT + 4000, option_type="c", strike=-1.0, trade_size=None),
        trade(DST_GAP_TIME, strike=100_000.0, price=None),
        trade(NOON, "", strike=0.0005, symbol=""),
    ],
    "live_frames": [
        *(
            make_frame(frame_id, feed, payload)
            for frame_id, (feed, payload, _) in enumerate(FRAME_CASES)
        ),
        *(
            {
                **make_frame(900 + index, "other", [{"ev": "Q", "new": 1}]),
                "received_at": at(DST_GAP_TIME + offset),
            }
            for index, offset in enumerate((0, 120_000, 240_001, 240_001, 3 * DAY))
        ),
    ],
    "queue_messages": [
        make_queue_message(message_id, queue, body)
        for message_id, (queue, body, _) in enumerate(MESSAGE_CASES)
    ],
    "bar_responses": [
        *(
            make_bar_response(response_id, "EDGE", body)
            for response_id, body in enumerate([None, "", "[]", "[1]", '[{}],"x":[]'])
        ),
        make_bar_response(
            5,
            "EDGE",
            [
                make_vendor_bar(t=APRIL + 999, vw="2", op=1e-7, n=1.0),
                make_vendor_bar(t=APRIL * 10**6, V=1),
            ],
        ),
        make_bar_response(
            6, "EDGE", [make_vendor_bar(t=APRIL + MINUTE), make_vendor_bar(v=2**63)]
        ),
        make_bar_response(
            7,
            "EDGE",
            [
                make_vendor_bar(t=APRIL + MINUTE),
                make_vendor_bar(t=float(APRIL), h=True, a=[1]),
                {},
            ],
        ),
    ],
}
