"""Shared DuckDB SQL fragments for computing expected results.

The SQL deliberately uses naive implementations, such as windows over all rows of a key and all-pairs joins. This keeps
it independent of the Spark implementation, so comparing their results is a meaningful test.
"""

ACTIVE_SYMBOLS = "(SELECT DISTINCT ticker AS symbol FROM companies WHERE active AND ticker IS NOT NULL)"

INDUSTRIES = "(SELECT ticker AS symbol, max(sic_code) AS sic_code FROM companies GROUP BY ticker)"

CURRENT_HISTORY = """(
    SELECT *, epoch_ms(time_end)::DATE AS trade_date FROM stockdata_hist
    QUALIFY row_number() OVER (PARTITION BY symbol, time_end ORDER BY save_date DESC) = 1
)"""

DAILY_CLOSES = f"""(
    SELECT symbol, trade_date, arg_max(tick_close, time_end) AS close_price,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
    FROM {CURRENT_HISTORY} WHERE tick_close > 0 GROUP BY symbol, trade_date
)"""

IS_BAD_BAR = """(v IS NULL OR o IS NULL OR c IS NULL OR h IS NULL OR l IS NULL OR t IS NULL
                 OR try_cast(v AS BIGINT) IS NULL)"""

IS_COMPLETE = "tick_volume + tick_open + tick_close + tick_high + tick_low IS NOT NULL"

VENDOR_BARS = f"""(
    SELECT * FROM raw_bars
    WHERE NOT {IS_BAD_BAR} AND t >= epoch_ms(DATE '2001-01-01') AND t < epoch_ms(DATE '2022-06-17')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, t
        ORDER BY fetched_at DESC, v DESC, vw DESC, o DESC, c DESC, h DESC, l DESC, n DESC, op DESC, a DESC) = 1
)"""

CURRENT_CRYPTO = """(
    SELECT * FROM crypto_min WHERE pair IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pair, time_end
        ORDER BY save_date DESC, tick_volume DESC, tick_vwap DESC, avg_trade_size DESC, tick_open DESC,
                 tick_close DESC, tick_high DESC, tick_low DESC, time_beg DESC, tdate DESC) = 1
)"""

DISPLAY_HISTORY = """
    SELECT * EXCLUDE (tdate, save_date), strftime(tdate, '%Y-%m-%d %H:%M:%S') AS tdate FROM stockdata_hist
"""


def current_second_bars(source: str = "stockdata") -> str:
    """Return a subquery that deduplicates live second bars, keeping the latest row per symbol and end time."""
    return f"""(
        SELECT * FROM {source} WHERE symbol IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY symbol, time_end
            ORDER BY save_date DESC, tick_volume DESC, total_volume DESC, opening_price DESC, tick_vwap DESC,
                     tick_open DESC, tick_close DESC, tick_high DESC, tick_low DESC, vwap DESC,
                     avg_trade_size DESC, time_beg DESC, tdate DESC) = 1
    )"""


def bar_aggregates(volume_type: str = "BIGINT") -> str:
    """Return the OHLCV and VWAP aggregate expressions for rolling bars up to a longer interval."""
    vwap_filter = "FILTER (tick_volume > 0 AND tick_vwap IS NOT NULL)"
    return f"""
        arg_min(tick_open, time_end) AS tick_open, arg_max(tick_close, time_end) AS tick_close,
        max(tick_high) AS tick_high, min(tick_low) AS tick_low, sum(tick_volume)::{volume_type} AS tick_volume,
        sum(tick_vwap * tick_volume) {vwap_filter} / sum(tick_volume) {vwap_filter} AS tick_vwap
    """


def trade_bars(source: str) -> str:
    """Return a query that aggregates trades with positive price and size into minute bars per contract."""
    return f"""
        SELECT symbol, trade_time // 60000 * 60000 AS time_beg, time_beg + 60000 AS time_end,
               first(price ORDER BY trade_time, sequence NULLS FIRST, price) AS tick_open,
               last(price ORDER BY trade_time, sequence NULLS FIRST, price) AS tick_close,
               max(price) AS tick_high, min(price) AS tick_low, count(*) AS trades,
               sum(trade_size)::BIGINT AS tick_volume, sum(price * trade_size) / sum(trade_size) AS tick_vwap,
               avg(trade_size) AS avg_trade_size
        FROM {source} WHERE price > 0 AND trade_size > 0 GROUP BY symbol, time_beg
    """


def requested_bars(symbols_source: str, start_date: str, end_date: str) -> str:
    """Return a subquery of vendor bars for the given symbols and inclusive date range.

    Bars with a null timestamp are included. ``dropped`` flags all of a symbol's selected bars if any is invalid.
    """
    return f"""(
        SELECT *, bool_or({IS_BAD_BAR}) OVER (PARTITION BY symbol) AS dropped FROM raw_bars
        WHERE symbol IN (SELECT symbol FROM {symbols_source})
          AND (t IS NULL OR t >= epoch_ms(DATE '{start_date}') AND t < epoch_ms(DATE '{end_date}' + 1))
    )"""


def history_select_list(
    tdate_expr: str = "strftime(epoch_ms(t), '%Y-%m-%d %H:%M:%S')",
) -> str:
    """Return the select list that maps vendor bars to the history schema."""
    return f"""
        symbol, trunc(v)::BIGINT AS tick_volume, NULL::BIGINT AS total_volume, op AS opening_price, vw AS tick_vwap,
        o AS tick_open, c AS tick_close, h AS tick_high, l AS tick_low, NULL::DOUBLE AS vwap,
        NULL::DOUBLE AS avg_trade_size, NULL::BIGINT AS time_beg, t AS time_end, {tdate_expr} AS tdate
    """


def json_value(json_col: str, key: str, sql_type: str) -> str:
    """Return an expression that extracts ``key`` as ``sql_type``, or NULL if missing, null or of another JSON type."""
    allowed_json_types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    if sql_type == "TIMESTAMP":
        return (
            f"try_strptime({json_value(json_col, key, 'VARCHAR')}, '%Y-%m-%d %H:%M:%S')"
        )
    extract_expr = f"json_extract_string({json_col}, '$.{key}')"
    return f"CASE WHEN json_type({json_col}, '$.{key}') IN ({allowed_json_types[sql_type]}) THEN try_cast({extract_expr} AS {sql_type}) END"


def json_objects(source: str, json_col: str) -> str:
    """Return a subquery that explodes ``json_col`` into one row per object ``m``, with its 1-based index ``place``.

    Rows where ``json_col`` is not a JSON array of objects are dropped.
    """
    return f"""(
        SELECT * EXCLUDE (items, {json_col}), unnest(items) AS m, generate_subscripts(items, 1)::INT AS place
        FROM (SELECT *, CASE WHEN NOT json_valid({json_col}) THEN NULL
                             WHEN json_type({json_col}) = 'ARRAY' THEN json_extract({json_col}, '$[*]') END AS items
              FROM {source})
        WHERE len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
    )"""


_BAR_KEYS = ", ".join(
    f"{json_value('m', key, 'BIGINT' if key in 'tn' else 'DOUBLE')} AS {key}"
    for key in "v vw o c h l t n op a".split()
)

RESPONSE_BARS = f"""(
    SELECT response_id, place AS bar_no, symbol, {_BAR_KEYS}, fetched_at FROM {json_objects("bar_responses", "body")}
)"""
