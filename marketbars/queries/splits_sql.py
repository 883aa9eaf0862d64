"""Expected results of the split queries, in DuckDB SQL."""

from marketbars.queries.common_sql import (
    ACTIVE_SYMBOLS,
    CURRENT_HISTORY,
    DISPLAY_HISTORY,
    VENDOR_BARS,
    history_select_list,
    requested_bars,
)

_SPLIT_DATE = r"if(regexp_full_match(execution_date, '\d{4}-\d\d-\d\d'), try_cast(execution_date AS DATE), NULL)"


def symbols_to_refresh(
    start_date: str, active_symbols_sql: str = ACTIVE_SYMBOLS
) -> str:
    """Return a subquery for active symbols with split records from ``start_date`` through the as-of date."""
    return f"""(
        SELECT ticker AS symbol, count(*) AS split_rows FROM stock_splits
        WHERE ticker <> '' AND ticker IN {active_symbols_sql} AND {_SPLIT_DATE} BETWEEN '{start_date}' AND '2022-06-16'
        GROUP BY ticker
    )"""


SPLIT_SYMBOLS = f"SELECT * FROM {symbols_to_refresh('2022-05-10')}"

SPLIT_RECORD_AUDIT = f"""
    SELECT *, count(*) AS copies,
           CASE WHEN ticker IS NULL OR ticker = '' THEN 'no_ticker' WHEN {_SPLIT_DATE} IS NULL THEN 'invalid_date'
                WHEN execution_date < '2022-05-10' THEN 'before_window'
                WHEN execution_date > '2022-06-16' THEN 'upcoming' WHEN ticker IN {ACTIVE_SYMBOLS} THEN 'due'
                WHEN ticker IN (SELECT ticker FROM companies) THEN 'inactive' ELSE 'unknown_ticker' END AS outcome,
           if(split_from > 0 AND split_to > 0, split_to / split_from, NULL) AS ratio
    FROM stock_splits GROUP BY ALL
"""

_REFRESHED_BARS = f"(FROM {requested_bars(symbols_to_refresh('2022-05-10'), '2005-01-01', '2022-06-16')} WHERE NOT dropped)"

SPLIT_HISTORY_REFRESH = f"""
    {DISPLAY_HISTORY} WHERE symbol NOT IN (SELECT symbol FROM {_REFRESHED_BARS})
    UNION ALL SELECT {history_select_list()} FROM {_REFRESHED_BARS}
"""

STREAM_SPLIT_REFRESH = f"""
    SELECT symbol, symbol IN (SELECT symbol FROM {_REFRESHED_BARS}) AS refreshed, count(*) AS row_count,
           sum(tick_volume)::BIGINT AS volume, max(time_end) AS last_ms
    FROM ({SPLIT_HISTORY_REFRESH}) GROUP BY symbol
"""

SPLIT_REFRESH_IN_PLACE = f"""
    WITH due AS {symbols_to_refresh("2022-05-13")}, fresh AS (
        SELECT symbol, bool_or(dropped) AS dropped, count(*) AS n, sum(try_cast(trunc(v) AS BIGINT)) AS volume
        FROM {requested_bars("due", "2001-01-01", "2022-06-16")} GROUP BY symbol
    ), old AS (SELECT symbol, count(*) AS n, sum(tick_volume) AS volume FROM stockdata_hist GROUP BY symbol)
    SELECT symbol, split_rows,
           CASE dropped WHEN true THEN 'bad_bars' WHEN false THEN 'refreshed' ELSE 'no_bars' END AS outcome,
           coalesce(old.n, 0) AS rows_before, coalesce(if(NOT dropped, fresh.n, old.n), 0) AS rows_after,
           coalesce(if(NOT dropped, fresh.volume, old.volume), 0)::BIGINT AS volume_after
    FROM due LEFT JOIN fresh USING (symbol) LEFT JOIN old USING (symbol)
"""

SPLIT_ADJUST_HISTORY = f"""
    WITH splits AS (
        SELECT DISTINCT *, {_SPLIT_DATE} AS split_date FROM stock_splits
        WHERE split_date <= '2022-06-16' AND split_from > 0 AND split_to > 0
    ), factors AS (
        SELECT symbol, time_end, coalesce(product(split_to / split_from), 1) AS factor
        FROM {CURRENT_HISTORY}
             LEFT JOIN splits ON ticker = symbol AND split_date > trade_date AND split_date > save_date::DATE
        GROUP BY symbol, time_end
    )
    SELECT symbol, time_end, factor, tick_open / factor AS tick_open, tick_close / factor AS tick_close,
           tick_high / factor AS tick_high, tick_low / factor AS tick_low, tick_vwap / factor AS tick_vwap,
           tick_volume * factor AS tick_volume
    FROM {CURRENT_HISTORY} JOIN factors USING (symbol, time_end)
"""

STALE_HISTORY_CHECK = f"""
    SELECT old.symbol, count(*) AS matched_bars, count(*) FILTER (tick_close <> c) AS differing_bars,
           median(tick_close / c) AS median_ratio, differing_bars > matched_bars / 2 AS stale
    FROM {CURRENT_HISTORY} AS old JOIN {VENDOR_BARS} AS vendor ON old.symbol = vendor.symbol AND time_end = t
    WHERE c > 0 AND tick_close > 0 GROUP BY old.symbol
"""
