"""Factories for test rows with realistic defaults. All symbols, prices and payloads are synthetic."""

import json

from tests.support import at, ms

MINUTE = 60_000
DAY = 86_400_000
NOON = ms("2022-05-10T12:00")


def company(ticker: str | None, active: bool | None = True, **values: object) -> dict:
    return {"ticker": ticker, "active": active, **values}


def split(
    ticker: str | None,
    execution_date: str | None = "2022-05-20",
    old: float | None = 1,
    new: float | None = 2,
) -> dict:
    return {
        "ticker": ticker,
        "execution_date": execution_date,
        "split_from": old,
        "split_to": new,
    }


def vendor_bar(symbol: str, t: int | None = NOON, **values: object) -> dict:
    prices = {"o": 10.0, "c": 10.5, "h": 11.0, "l": 9.5}
    return {
        "symbol": symbol,
        "t": t,
        "v": 100.0,
        **prices,
        "fetched_at": at(ms("2022-06-18T01:00")),
        **values,
    }


def bar(
    symbol: str | None,
    time_end: int = NOON,
    close: float | None = 10.0,
    delay: int = 1000,
    **values: object,
) -> dict:
    """Build a stock or crypto bar with all prices set to ``close``, saved ``delay`` milliseconds after ``time_end``."""
    prices = dict.fromkeys(
        ("tick_open", "tick_close", "tick_high", "tick_low", "tick_vwap"), close
    )
    timestamps = {
        "time_end": time_end,
        "tdate": at(time_end // 1000 * 1000),
        "save_date": at(time_end + delay),
    }
    return {
        "symbol": symbol,
        "pair": symbol,
        "tick_volume": 100,
        **prices,
        **timestamps,
        **values,
    }


def trade(
    trade_time: int = NOON, underlying: str = "AAA", delay: int = 1000, **values: object
) -> dict:
    expiry = ms("2022-06-17T20:00")
    return {
        "underlying_symbol": underlying,
        "symbol": f"{underlying}220617C00010000",
        "strike": 10.0,
        "option_type": "C",
        "expiration": at(expiry),
        "expiration_timestamp": expiry,
        "price": 1.0,
        "trade_size": 2,
        "trade_time": trade_time,
        "exch_id": 300,
        "tdate": at(trade_time // 1000 * 1000),
        "save_date": at(trade_time + delay),
        **values,
    }


def make_response(
    response_id: int, symbol: str, results: object, offset_minutes: int = 0
) -> dict:
    body = json.dumps({"status": "OK", "results": results})
    return {
        "response_id": response_id,
        "symbol": symbol,
        "fetched_at": at(NOON + offset_minutes * MINUTE),
        "body": body,
    }


def make_vendor_bar(**values: object) -> dict:
    return {"v": 10, "o": 1, "c": 2, "h": 3.5, "l": 0.5, "t": NOON, **values}


def make_bar_response(response_id: int, symbol: str, payload: object) -> dict:
    """Build a bar response row, serializing ``payload`` to JSON unless it is a string or None."""
    body = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "response_id": response_id,
        "symbol": symbol,
        "fetched_at": at(NOON),
        "body": body,
    }


def _make_message(defaults: dict, omit_keys: str, values: dict) -> dict:
    return {
        key: value
        for key, value in {**defaults, **values}.items()
        if key not in omit_keys.split()
    }


def make_stock_message(omit_keys: str = "", **values: object) -> dict:
    prices = {"op": 1.0, "vw": 1.5, "o": 1.4, "c": 1.6, "h": 1.7, "l": 1.3, "a": 1.45}
    return _make_message(
        {
            "ev": "A",
            "sym": "AAA",
            "v": 10,
            "av": 100,
            **prices,
            "z": 5,
            "s": NOON,
            "e": NOON + 1000,
        },
        omit_keys,
        values,
    )


def make_crypto_message(omit_keys: str = "", **values: object) -> dict:
    prices = {"vw": 2.0, "o": 2.0, "c": 2.0, "h": 2.0, "l": 2.0}
    return _make_message(
        {
            "ev": "XA",
            "pair": "AB-USD",
            "v": 0.25,
            **prices,
            "z": 0.1,
            "s": NOON,
            "e": NOON + MINUTE,
        },
        omit_keys,
        values,
    )


def make_option_message(omit_keys: str = "", **values: object) -> dict:
    defaults = {
        "ev": "T",
        "sym": "O:AAA1211219P00462500",
        "x": 302,
        "p": 1.25,
        "s": 3,
        "c": [209, 233],
        "t": NOON + 123,
        "q": 9,
    }
    return _make_message(defaults, omit_keys, values)


def make_frame(frame_id: int, feed: str, payload: object) -> dict:
    """Build a live frame row, serializing ``payload`` to JSON unless it is a string or None."""
    raw = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "frame_id": frame_id,
        "feed": feed,
        "received_at": at(NOON + frame_id * 1001),
        "raw": raw,
    }


def make_queue_message(message_id: int, queue_name: str, payload: object) -> dict:
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return {"message_id": message_id, "queue_name": queue_name, "body": body}
