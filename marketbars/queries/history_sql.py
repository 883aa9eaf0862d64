"""Expected results of the history queries, in DuckDB SQL."""

from marketbars.queries.common_sql import (
    CURRENT_HISTORY,
    IS_BAD_BAR,
    IS_COMPLETE,
    RESPONSE_BARS,
    VENDOR_BARS,
    history_select_list,
    bar_aggregates,
    current_second_bars,
)

_VALUE_COLUMNS = (
    "tick_volume, tick_open, tick_close, tick_high, tick_low, tick_vwap, opening_price"
)

HISTORY_UPSERT = f"""
    WITH fresh AS (SELECT symbol, time_end, {_VALUE_COLUMNS} FROM (SELECT {history_select_list()} FROM {VENDOR_BARS})),
         old AS (SELECT symbol, time_end, {_VALUE_COLUMNS} FROM {CURRENT_HISTORY})
    SELECT *, 'inserted' AS action FROM fresh ANTI JOIN old USING (symbol, time_end)
    UNION ALL SELECT *, 'kept' FROM old ANTI JOIN fresh USING (symbol, time_end)
    UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM old)
    UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM old) SEMI JOIN old USING (symbol, time_end)
"""

HISTORY_DEDUPLICATE = """
    SELECT *, count(*) OVER bar AS copies, count(DISTINCT save_date) OVER bar AS loads
    FROM stockdata_hist WINDOW bar AS (PARTITION BY symbol, time_end)
    QUALIFY row_number() OVER (PARTITION BY symbol, time_end ORDER BY save_date DESC) = 1
"""

LIVE_TO_HISTORY_MERGE = f"""
    WITH minutes AS (
        SELECT symbol, (time_end - 1) // 60000 * 60000 AS minute_ms, {bar_aggregates()},
               arg_max(opening_price, time_end) AS opening_price
        FROM {current_second_bars()} WHERE {IS_COMPLETE} GROUP BY symbol, minute_ms
    )
    SELECT symbol, minute_ms AS time_end, strftime(epoch_ms(minute_ms), '%Y-%m-%d %H:%M:%S') AS tdate,
           minutes.* EXCLUDE (symbol, minute_ms)
    FROM minutes ANTI JOIN stockdata_hist AS old ON old.symbol = minutes.symbol AND old.time_end = minute_ms
"""

UNIVERSE_COVERAGE = f"""
    WITH known AS (
        SELECT ticker AS symbol, if(bool_or(active), 'active', 'inactive') AS listing
        FROM companies WHERE ticker IS NOT NULL GROUP BY ticker
    )
    SELECT symbol, coalesce(any_value(listing), 'unknown') AS listing, count(time_end) AS bars,
           count(DISTINCT trade_date) AS trading_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
           (max(last_date) OVER () - last_date)::INT AS days_behind
    FROM known FULL JOIN {CURRENT_HISTORY} USING (symbol) GROUP BY 1
"""

HISTORY_MISSING_DAYS = f"""
    WITH days AS (SELECT DISTINCT symbol, trade_date FROM {CURRENT_HISTORY}), steps AS (
        SELECT symbol, trade_date AS seen, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS seen_next
        FROM days
    )
    SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missed_days
    FROM steps JOIN (SELECT DISTINCT trade_date FROM days) ON seen < trade_date AND trade_date < seen_next
    GROUP BY symbol, seen
"""

HISTORY_GAP_REPAIR = f"""
    WITH days AS (SELECT DISTINCT symbol, floor(time_end / 86400000) AS day_no FROM stockdata_hist),
    missed AS (
        SELECT symbol, day_no FROM (SELECT symbol, min(day_no) AS low, max(day_no) AS high FROM days GROUP BY symbol)
        JOIN (SELECT DISTINCT day_no FROM days) ON day_no BETWEEN low AND high EXCEPT FROM days
    ),
    usable AS (
        SELECT *, floor(t / 86400000) AS day_no FROM {RESPONSE_BARS}
        QUALIFY NOT bool_or({IS_BAD_BAR}) OVER (PARTITION BY response_id)
    ),
    counting AS (
        FROM usable SEMI JOIN missed USING (symbol, day_no)
        QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY response_id DESC, bar_no DESC) = 1
    )
    SELECT * EXCLUDE (save_date), false AS repaired FROM stockdata_hist
    UNION ALL SELECT {history_select_list("epoch_ms(t // 1000 * 1000)")}, true FROM counting
"""

# The chunk map without its file counts, which depend on the physical file layout.
SYMBOL_CHUNK_ROWS = """
    SELECT symbol, date_trunc('month', epoch_ms(time_end))::DATE AS chunk_month, count(*) AS symbol_rows,
           min(time_end) AS first_ms, max(time_end) AS last_ms,
           sum(count(*)) OVER (PARTITION BY chunk_month)::BIGINT AS chunk_rows
    FROM stockdata_hist GROUP BY symbol, chunk_month
"""
