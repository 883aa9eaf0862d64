"""Expected results of the crypto queries, in DuckDB SQL."""

from marketbars.queries.common_sql import CURRENT_CRYPTO, IS_COMPLETE, bar_aggregates

_CLOSES = (
    f"(SELECT pair, time_end, tick_close FROM {CURRENT_CRYPTO} WHERE tick_close > 0)"
)


def _with_currencies(source: str) -> str:
    return f"""(
        SELECT *, split_part(pair, '-', 1) AS base, split_part(pair, '-', 2) AS quote FROM {source}
        WHERE regexp_full_match(pair, '[^-]+-[^-]+') AND base <> quote
    )"""


CRYPTO_MULTI_PERIOD_BARS = f"""
    SELECT pair, period_minutes, (time_end - 1) // (60000 * period_minutes) * 60000 * period_minutes AS time_beg,
           {bar_aggregates("DOUBLE")}, count(*) AS bars
    FROM (SELECT *, unnest([5, 60, 1440]) AS period_minutes FROM {CURRENT_CRYPTO} WHERE {IS_COMPLETE})
    GROUP BY 1, 2, 3
"""

CRYPTO_GAP_FILL = f"""
    WITH grid AS (
        SELECT pair, unnest(generate_series((min(time_end) + 299999) // 300000 * 300000, max(time_end), 300000))
                   AS grid_ms
        FROM {_CLOSES} GROUP BY pair
    )
    SELECT grid.pair, grid_ms, tick_close AS close_price, time_end AS source_ms, time_end < grid_ms AS carried
    FROM grid ASOF JOIN {_CLOSES} AS bars ON grid.pair = bars.pair AND grid_ms >= time_end
"""

CRYPTO_CROSS_RATE_CHECK = f"""
    WITH minutes AS (SELECT time_end, map(list(pair), list(tick_close)) AS closes FROM {_CLOSES} GROUP BY time_end)
    SELECT pair, time_end, tick_close AS quoted_rate, closes[base || '-USD'] / closes[quote || '-USD'] AS implied_rate,
           quoted_rate / implied_rate AS rate_ratio
    FROM {_with_currencies(_CLOSES)} JOIN minutes USING (time_end) WHERE implied_rate IS NOT NULL
"""

CRYPTO_USD_VALUATION = f"""
    WITH RECURSIVE rates AS MATERIALIZED (
        SELECT epoch_ms(time_end - 1)::DATE AS trade_date, base, quote,
               last(tick_close ORDER BY time_end, save_date, tick_close) AS rate
        FROM {_with_currencies("crypto_min")} WHERE tick_close > 0 GROUP BY 1, 2, 3
    ), links AS MATERIALIZED (
        SELECT trade_date, base AS currency, quote AS via, rate, 0 AS inverted FROM rates
        UNION ALL SELECT trade_date, quote, base, 1 / rate, 1 FROM rates
    ), walks AS (
        SELECT trade_date, currency, 0 AS hops FROM links WHERE currency = 'USD'
        UNION
        SELECT links.trade_date, links.currency, hops + 1
        FROM walks JOIN links ON links.trade_date = walks.trade_date AND via = walks.currency
        WHERE hops < (SELECT count(DISTINCT currency) FROM links)
    ), nearest AS MATERIALIZED (SELECT trade_date, currency, min(hops) AS hops FROM walks GROUP BY 1, 2),
    routes AS MATERIALIZED (
        SELECT links.* FROM links JOIN nearest ON nearest.trade_date = links.trade_date AND nearest.currency = via
        WHERE links.currency <> 'USD'
        QUALIFY row_number() OVER (PARTITION BY links.trade_date, links.currency ORDER BY hops, via, inverted) = 1
    ), priced AS (
        SELECT *, NULL::VARCHAR AS via, 1::DOUBLE AS usd_price FROM nearest WHERE hops = 0
        UNION ALL
        SELECT routes.trade_date, routes.currency, hops + 1, routes.via, usd_price * rate
        FROM priced JOIN routes ON routes.trade_date = priced.trade_date AND routes.via = priced.currency
    )
    SELECT * FROM (SELECT DISTINCT trade_date, currency FROM links) LEFT JOIN priced USING (trade_date, currency)
"""
