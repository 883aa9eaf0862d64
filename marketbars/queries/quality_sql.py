"""Expected results of the quality queries, in DuckDB SQL."""

from marketbars.queries.common_sql import IS_COMPLETE, VENDOR_BARS, current_second_bars

_BAR_COLUMNS = "time_end, tick_volume, tick_open, tick_close, tick_high, tick_low"

BAR_SANITY_REPORT = f"""
    SELECT source_table, instrument, count(*) AS row_count, count(*) - count(DISTINCT time_end) AS extra_rows,
           count(*) FILTER (NOT ({IS_COMPLETE})) AS null_values,
           count(*) FILTER (least(tick_open, tick_close, tick_high, tick_low) <= 0) AS bad_prices,
           count(*) FILTER (tick_high < tick_low) AS high_below_low,
           count(*) FILTER (tick_open > tick_high OR tick_close > tick_high
                            OR tick_open < tick_low OR tick_close < tick_low) AS outside_range,
           count(*) FILTER (tick_volume < 0) AS negative_volume
    FROM (SELECT 'stockdata_hist' AS source_table, symbol AS instrument, {_BAR_COLUMNS} FROM stockdata_hist
          UNION ALL SELECT 'stockdata', symbol, {_BAR_COLUMNS} FROM stockdata
          UNION ALL SELECT 'crypto_min', pair, {_BAR_COLUMNS} FROM crypto_min)
    GROUP BY 1, 2
"""

LOST_LIVE_BARS = f"""
    SELECT symbol, time_end, lag(time_end) OVER today AS previous_end,
           total_volume - lag(total_volume) OVER today - tick_volume AS missing_volume
    FROM {current_second_bars()} WHERE tick_volume IS NOT NULL AND total_volume IS NOT NULL
    WINDOW today AS (PARTITION BY symbol, epoch_ms(time_end - 1)::DATE ORDER BY time_end)
    QUALIFY missing_volume <> 0
"""

FEED_OUTAGES = """
    SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from,
           received_at AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM live_frames QUALIFY silent_seconds > 120
"""

LIVE_VENDOR_RECONCILE = f"""
    WITH live AS (
        SELECT symbol, (time_end - 1) // 60000 AS minute_no, sum(tick_volume) AS volume, true AS is_live
        FROM {current_second_bars()} GROUP BY 1, 2
    ), vendor AS (
        SELECT symbol, t // 60000 AS minute_no, sum(trunc(v)::BIGINT) AS volume, true AS is_vendor
        FROM {VENDOR_BARS} WHERE minute_no // 1440 IN (SELECT live.minute_no // 1440 FROM live) GROUP BY 1, 2
    )
    SELECT symbol, epoch_ms(minute_no * 60000)::DATE AS trade_date,
           count(*) FILTER (is_live AND is_vendor) AS both_minutes, count(*) FILTER (is_vendor IS NULL) AS live_only,
           count(*) FILTER (is_live IS NULL) AS vendor_only, coalesce(sum(live.volume), 0)::BIGINT AS live_volume,
           coalesce(sum(vendor.volume), 0)::BIGINT AS vendor_volume
    FROM live FULL JOIN vendor USING (symbol, minute_no) GROUP BY 1, 2
"""
