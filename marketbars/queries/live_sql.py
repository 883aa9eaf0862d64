"""Expected results of the live queries, in DuckDB SQL: the batch equivalent of each stream's final output."""

from marketbars.queries.common_sql import (
    ACTIVE_SYMBOLS,
    INDUSTRIES,
    IS_COMPLETE,
    bar_aggregates,
    current_second_bars,
    trade_bars,
)

_TRADES = (
    "(FROM optionstrades WHERE epoch_us(save_date) - 1000 * trade_time <= 600000000)"
)
_BARS = "(FROM stockdata WHERE epoch_us(save_date) - 1000 * time_end <= 600000000)"

STREAM_DEDUP_TRADES = f"SELECT DISTINCT * EXCLUDE (save_date) FROM {_TRADES}"

STREAM_OPTION_TRADE_BARS = trade_bars(_TRADES)

STREAM_OPTION_SWEEPS = f"""
    WITH flagged AS (
        SELECT *, trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause
        FROM {_TRADES} WHERE price > 0 AND trade_size > 0
    ), bursts AS (
        SELECT *, count(*) FILTER (pause >= 1000) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst FROM flagged
    )
    SELECT symbol, min(trade_time) AS start_ms, max(trade_time) AS end_ms, count(*) AS trades,
           count(DISTINCT exch_id) AS exchanges, sum(trade_size)::BIGINT AS volume,
           sum(price * trade_size * 100) AS premium
    FROM bursts GROUP BY symbol, burst HAVING exchanges >= 3
"""

STREAM_TRADE_BAR_JOIN = f"""
    SELECT trades.symbol, trade_time, sequence, price, trade_size,
           time_end AS bar_end, tick_close AS bar_close, tick_volume AS bar_volume
    FROM {_TRADES} AS trades LEFT JOIN {_BARS} AS bars
         ON bars.symbol = underlying_symbol AND trade_time - 10000 < time_end AND time_end <= trade_time
"""

STREAM_MINUTE_ROLLUP = f"""
    SELECT symbol, (time_end - 1) // 60000 * 60000 AS time_beg, {bar_aggregates()}, count(*) AS bars
    FROM {current_second_bars(_BARS)} WHERE {IS_COMPLETE} GROUP BY 1, 2
"""

STREAM_INDUSTRY_VOLUME = f"""
    SELECT sic_code, ((time_end - 1) // 60000 - back) * 60000 AS window_start_ms, count(*) AS bars,
           sum(tick_volume)::BIGINT AS volume
    FROM (SELECT *, unnest(range(5)) AS back FROM {_BARS}) JOIN {INDUSTRIES} USING (symbol)
    WHERE tick_volume > 0 AND symbol IN {ACTIVE_SYMBOLS} GROUP BY 1, 2
"""

STREAM_PRICE_JUMP_ALERTS = f"""
    WITH closes AS (
        SELECT symbol, time_end, last(tick_close ORDER BY save_date, tick_close) AS tick_close
        FROM {_BARS} WHERE symbol IS NOT NULL AND tick_close > 0 GROUP BY symbol, time_end
    )
    SELECT *, lag(time_end) OVER today AS previous_end, lag(tick_close) OVER today AS previous_close,
           tick_close / previous_close AS price_ratio
    FROM closes WINDOW today AS (PARTITION BY symbol, epoch_ms(time_end)::DATE ORDER BY time_end)
    QUALIFY price_ratio > 1.05 OR price_ratio < 0.95
"""

STREAM_DEDUP_BARS = f"SELECT * FROM {current_second_bars()}"

STREAM_LATEST_PRICES = """
    SELECT asset_class, instrument, event_ms, last_price
    FROM (SELECT 'stock' AS asset_class, symbol AS instrument, time_end AS event_ms, tick_close AS last_price, save_date
          FROM stockdata
          UNION ALL SELECT 'crypto', pair, time_end, tick_close, save_date FROM crypto_min
          UNION ALL SELECT 'option', symbol, trade_time, price, save_date FROM optionstrades)
    WHERE instrument IS NOT NULL AND last_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY asset_class, instrument ORDER BY event_ms DESC, save_date DESC, last_price DESC) = 1
"""

LIVE_TABLE_ARCHIVE = """
    SELECT source_table, epoch_ms(event_ms)::DATE AS event_date, count(*) AS row_count
    FROM (SELECT 'stockdata' AS source_table, time_end AS event_ms FROM stockdata
          UNION ALL SELECT 'crypto_min', time_end FROM crypto_min
          UNION ALL SELECT 'optionstrades', trade_time FROM optionstrades)
    GROUP BY 1, 2
"""
