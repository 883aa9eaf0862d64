"""Expected results of the option queries, in DuckDB SQL."""

from marketbars.queries.capture_sql import CONTRACT_COLUMNS, MESSAGES
from marketbars.queries.common_sql import current_second_bars, trade_bars

_DISTINCT_TRADES = "(SELECT DISTINCT * EXCLUDE (save_date) FROM optionstrades)"
_IS_VALID_TRADE = "price > 0 AND trade_size > 0 AND option_type IN ('C', 'P')"

OPTION_CONTRACT_MASTER = f"""
    SELECT * EXCLUDE (received_at), count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (SELECT {CONTRACT_COLUMNS}, received_at FROM {MESSAGES} WHERE feed = 'option')
    WHERE symbol IS NOT NULL GROUP BY ALL
"""

OPTION_SYMBOL_REBUILD = """
    SELECT symbol,
           CASE WHEN round(strike * 1000) BETWEEN 0 AND 99999999
                THEN underlying_symbol || strftime(expiration, '%y%m%d') || option_type
                     || lpad(round(strike * 1000)::BIGINT::VARCHAR, 8, '0') END AS rebuilt_symbol,
           count(*) AS trades, min(trade_time) AS first_trade_ms
    FROM optionstrades WHERE rebuilt_symbol IS DISTINCT FROM symbol GROUP BY 1, 2
"""

OPTION_TRADE_BARS = trade_bars(_DISTINCT_TRADES)

_WITH_SPOT = f"""(
    SELECT trades.*, tick_close AS spot, time_end AS spot_ms
    FROM optionstrades AS trades ASOF LEFT JOIN (FROM {current_second_bars()} WHERE tick_close > 0) AS bars
         ON underlying_symbol = bars.symbol AND trade_time // 86400000 = time_end // 86400000 AND trade_time >= time_end
)"""

OPTION_TRADES_WITH_SPOT = f"""
    SELECT symbol, trade_time, sequence, price, trade_size, spot, spot_ms, strike / spot AS moneyness,
           CASE WHEN spot IS NULL THEN NULL WHEN option_type = 'C' THEN spot > strike
                WHEN option_type = 'P' THEN spot < strike ELSE false END AS in_the_money
    FROM {_WITH_SPOT}
"""

# Trades eligible for implied volatility, with all the inputs needed to reprice them from it.
PRICEABLE_TRADES = f"""
    SELECT symbol, trade_time, sequence, price, spot, (expiration_timestamp - trade_time) / 31536000000 AS years_left,
           strike, option_type
    FROM {_WITH_SPOT}
    WHERE spot > 0 AND price > 0 AND strike > 0 AND option_type IN ('C', 'P') AND expiration_timestamp > trade_time
"""

OPTION_CHAIN_SNAPSHOT = f"""
    SELECT epoch_ms(trade_time)::DATE AS trade_date, underlying_symbol, expiration::DATE AS expiry_date, strike,
           last(price ORDER BY trade_time, sequence NULLS FIRST, price) FILTER (option_type = 'C') AS call_last,
           sum(if(option_type = 'C', trade_size, 0))::BIGINT AS call_volume,
           last(price ORDER BY trade_time, sequence NULLS FIRST, price) FILTER (option_type = 'P') AS put_last,
           sum(if(option_type = 'P', trade_size, 0))::BIGINT AS put_volume
    FROM {_DISTINCT_TRADES} WHERE {_IS_VALID_TRADE} GROUP BY 1, 2, 3, 4
"""

OPTION_PUT_CALL_SUMMARY = f"""
    SELECT underlying_symbol, epoch_ms(trade_time)::DATE AS trade_date, count(*) AS trades,
           coalesce(sum(trade_size) FILTER (option_type = 'C'), 0)::BIGINT AS call_volume,
           coalesce(sum(trade_size) FILTER (option_type = 'P'), 0)::BIGINT AS put_volume,
           put_volume / nullif(call_volume, 0) AS put_call_ratio, sum(price * trade_size * 100) AS premium
    FROM optionstrades WHERE {_IS_VALID_TRADE} GROUP BY CUBE (underlying_symbol, trade_date)
"""

OPTION_EXCHANGE_CONDITIONS = """
    WITH trades AS (
        SELECT *, count(*) OVER (PARTITION BY exch_id) AS exchange_trades,
               list_distinct([trim(code, ' ') FOR code IN string_split(trade_conditions, ',') IF trim(code, ' ') <> ''])
                   AS codes
        FROM optionstrades
    )
    SELECT exch_id, condition_code, count(*) AS trades, coalesce(sum(trade_size), 0)::BIGINT AS volume,
           count(*) / any_value(exchange_trades) AS exchange_share
    FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS condition_code FROM trades) GROUP BY 1, 2
"""
