"""Expected results of the equity queries, in DuckDB SQL."""

from marketbars.queries.common_sql import (
    ACTIVE_SYMBOLS,
    CURRENT_HISTORY,
    DAILY_CLOSES,
    INDUSTRIES,
    IS_COMPLETE,
    bar_aggregates,
    current_second_bars,
)

_RETURNS = f"(FROM {DAILY_CLOSES} WHERE daily_return IS NOT NULL)"

ROLLUP_SECOND_BARS = f"""
    SELECT symbol, time_beg, time_beg + 60000 AS time_end, * EXCLUDE (symbol, time_beg) FROM (
        SELECT symbol, (time_end - 1) // 60000 * 60000 AS time_beg, {bar_aggregates()},
               last(total_volume ORDER BY time_end) AS total_volume, last(vwap ORDER BY time_end) AS vwap,
               count(*) AS bars
        FROM {current_second_bars()} WHERE {IS_COMPLETE} GROUP BY 1, 2)
"""

HISTORY_DAILY_BARS = f"""
    SELECT symbol, trade_date, {bar_aggregates()}, count(*) AS bars FROM {CURRENT_HISTORY} GROUP BY symbol, trade_date
"""

EQUAL_VOLUME_BARS = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time_end) AS place
        FROM {CURRENT_HISTORY} WHERE tick_volume > 0
    ), walk AS (
        SELECT symbol, place, 1::BIGINT AS bar_no, tick_volume AS filled FROM bars WHERE place = 1
        UNION ALL
        SELECT bars.symbol, bars.place, bar_no + (filled >= 10000)::INT, if(filled >= 10000, 0, filled) + tick_volume
        FROM walk JOIN bars ON bars.symbol = walk.symbol AND bars.place = walk.place + 1
    )
    SELECT symbol, bar_no, min(time_end) AS first_ms, max(time_end) AS last_ms,
           arg_min(tick_open, time_end) AS tick_open, arg_max(tick_close, time_end) AS tick_close,
           max(tick_high) AS tick_high, min(tick_low) AS tick_low, max(filled) AS tick_volume,
           max(filled) >= 10000 AS complete
    FROM walk JOIN bars USING (symbol, place) GROUP BY symbol, bar_no
"""

INTRADAY_RUNNING_VWAP = f"""
    SELECT symbol, time_end, coalesce(sum(traded) OVER today, 0)::BIGINT AS total_volume,
           sum(traded * coalesce(tick_vwap, tick_close)) OVER today / sum(traded) OVER today AS vwap
    FROM (SELECT *, if(tick_volume > 0, tick_volume, NULL) AS traded FROM {CURRENT_HISTORY})
    WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY time_end)
"""

MAX_DRAWDOWN = f"""
    WITH bars AS (
        SELECT *, max(tick_close) OVER (PARTITION BY symbol ORDER BY time_end) AS peak
        FROM {CURRENT_HISTORY} WHERE tick_close > 0
    )
    SELECT symbol, min(time_end) OVER (PARTITION BY symbol, peak) AS peak_ms, peak AS peak_price,
           time_end AS trough_ms, tick_close AS trough_price, 1 - tick_close / peak AS drawdown
    FROM bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tick_close / peak, time_end) = 1
"""

MINUTE_EMA_ATR = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT symbol, time_end, tick_close, row_number() OVER own AS place,
               greatest(tick_high, tick_low, lag(tick_close) OVER own)
                   - least(tick_high, tick_low, lag(tick_close) OVER own) AS true_range
        FROM {CURRENT_HISTORY} WHERE tick_close > 0 WINDOW own AS (PARTITION BY symbol ORDER BY time_end)
    ), walk AS (
        SELECT symbol, time_end, tick_close AS ema_12, tick_close AS ema_26, true_range AS atr_14, place
        FROM bars WHERE place = 1
        UNION ALL
        SELECT bars.symbol, bars.time_end, (2 * tick_close + 11 * ema_12) / 13, (2 * tick_close + 25 * ema_26) / 27,
               (13 * atr_14 + true_range) / 14, bars.place
        FROM walk JOIN bars ON bars.symbol = walk.symbol AND bars.place = walk.place + 1
    )
    SELECT * EXCLUDE (place) FROM walk
"""

DAILY_RETURNS_VOLATILITY = f"""
    SELECT *, if(count(close_price) OVER recent = 20, avg(close_price) OVER recent, NULL) AS mean_close_20,
           if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent, NULL) AS volatility_20
    FROM {DAILY_CLOSES} WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
"""

DAILY_TOP_MOVERS = f"""
    SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
           row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, symbol)::INT AS place,
           symbol, daily_return, close_price
    FROM {_RETURNS} WHERE daily_return <> 0 AND symbol IN {ACTIVE_SYMBOLS} QUALIFY place <= 10
"""

MARKET_BETA = f"""
    SELECT symbol, count(*) AS return_days,
           if(count(DISTINCT market) > 1, regr_slope(daily_return, market), NULL) AS beta,
           if(least(count(DISTINCT market), count(DISTINCT daily_return)) > 1, corr(daily_return, market), NULL)
               AS correlation
    FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM {_RETURNS})
    GROUP BY symbol HAVING count(*) >= 20
"""

INDUSTRY_DAILY_TURNOVER = f"""
    SELECT sic_code, trade_date, count(DISTINCT symbol) AS symbols, sum(tick_volume)::BIGINT AS volume,
           sum(tick_volume * tick_close) AS turnover,
           turnover / sum(turnover) OVER (PARTITION BY trade_date) AS market_share
    FROM {CURRENT_HISTORY} LEFT JOIN {INDUSTRIES} USING (symbol)
    WHERE tick_volume > 0 AND tick_close > 0 GROUP BY sic_code, trade_date
"""

_PEERS = f"""(
    WITH returns AS (FROM {_RETURNS} JOIN {INDUSTRIES} USING (symbol))
    SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.daily_return, b.daily_return) AS correlation
    FROM returns AS a JOIN returns AS b USING (sic_code, trade_date) WHERE a.symbol <> b.symbol GROUP BY 1, 2
    HAVING count(*) >= 20 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)"""

INDUSTRY_PEER_CORRELATIONS = f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
           peer, common_days, correlation
    FROM {_PEERS} QUALIFY place <= 3
"""

CORRELATED_SYMBOL_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM {_PEERS} WHERE correlation >= 0.7), reached AS (
        SELECT symbol, symbol AS member FROM {_RETURNS} GROUP BY symbol HAVING count(*) >= 20
        UNION
        SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = member
    )
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""

BREAKOUT_BACKTEST = f"""
    WITH numbered AS (
        SELECT symbol, time_end, tick_close, row_number() OVER bars AS bar_no,
               lead(time_end) OVER bars AS next_ms, lead(tick_open) OVER bars AS next_open,
               max(tick_close) OVER (bars ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS high,
               min(tick_close) OVER (bars ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS low,
               max(time_end) OVER whole AS last_ms, arg_max(tick_close, time_end) OVER whole AS last_close
        FROM {CURRENT_HISTORY} WHERE tick_open > 0 AND tick_close > 0
        WINDOW whole AS (PARTITION BY symbol), bars AS (PARTITION BY symbol ORDER BY time_end)
    ), signals AS (
        SELECT *, tick_close > high AS buys FROM numbered
        WHERE bar_no > 20 AND next_ms IS NOT NULL AND (tick_close > high OR tick_close < low)
    ), trades AS (
        FROM signals QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY symbol ORDER BY time_end)
    ), positions AS (
        SELECT symbol, (row_number() OVER own + 1) // 2 AS position_no, next_ms AS entry_ms, next_open AS entry_price,
               coalesce(lead(next_ms) OVER own, last_ms) AS exit_ms,
               coalesce(lead(next_open) OVER own, last_close) AS exit_price,
               lead(next_ms) OVER own IS NULL AS still_open
        FROM trades WINDOW own AS (PARTITION BY symbol ORDER BY time_end) QUALIFY buys
    )
    SELECT *, exit_price / entry_price AS growth,
           product(growth) OVER (PARTITION BY symbol ORDER BY position_no) AS equity
    FROM positions
"""
