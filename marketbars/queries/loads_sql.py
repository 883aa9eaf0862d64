"""Expected results of the load queries, in DuckDB SQL."""

from marketbars.queries.common_sql import (
    ACTIVE_SYMBOLS,
    IS_BAD_BAR,
    RESPONSE_BARS,
    DISPLAY_HISTORY,
    history_select_list,
    requested_bars,
)
from marketbars.queries.companies_sql import ACTIVE_UNIVERSE, COMPANY_TABLE_BUILD
from marketbars.queries.splits_sql import symbols_to_refresh

_OUTCOME = "CASE bool_or(dropped) WHEN true THEN 'bad_bars' WHEN false THEN 'loaded' ELSE 'no_bars' END"

NORMALIZE_HIST_BARS = f"""
    SELECT {history_select_list()} FROM {requested_bars(ACTIVE_SYMBOLS, "2005-01-01", "2022-06-16")} WHERE NOT {IS_BAD_BAR}
"""

HISTORY_FULL_RELOAD = f"""
    SELECT {history_select_list()} FROM {requested_bars(ACTIVE_SYMBOLS, "2005-01-01", "2022-05-10")} WHERE NOT dropped
"""

HISTORY_APPEND_BACKFILL = f"""
    {DISPLAY_HISTORY} UNION ALL
    SELECT {history_select_list()} FROM {requested_bars(ACTIVE_SYMBOLS, "2001-01-01", "2022-06-12")} WHERE NOT dropped
"""

_BAR_TIME = """CASE WHEN t > 0 AND length(t::VARCHAR) = 13 THEN epoch_ms(t // 1000 * 1000)
                    WHEN t > 0 AND length(t::VARCHAR) = 19 THEN epoch_ms(t // 1000000000 * 1000) END"""

HISTORY_RANGED_BACKFILL = f"""
    WITH dated AS (
        SELECT *, {_BAR_TIME} AS bar_time,
               CASE WHEN bar_time::DATE BETWEEN '2003-01-01' AND '2012-09-23' THEN 1
                    WHEN bar_time::DATE BETWEEN '2012-09-24' AND '2022-06-16' THEN 2 END AS range_no
        FROM raw_bars WHERE symbol IN {ACTIVE_SYMBOLS}
    ), sound AS (
        SELECT * FROM dated WHERE range_no IS NOT NULL
        QUALIFY NOT bool_or({IS_BAD_BAR}) OVER (PARTITION BY symbol, range_no)
    )
    SELECT range_no, {history_select_list("bar_time")}
    FROM (SELECT * REPLACE (if(length(t::VARCHAR) = 19, t // 1000000, t) AS t) FROM sound)
"""

BACKFILL_RESUME = f"""
    WITH universe AS ({ACTIVE_UNIVERSE}), restart_at AS (
        SELECT symbol_no FROM universe
        WHERE symbol = (SELECT symbol FROM load_log ORDER BY started_at DESC, log_id DESC LIMIT 1)
    )
    SELECT symbol, symbol_no, {_OUTCOME} AS outcome, count(*) FILTER (NOT dropped) AS rows_loaded
    FROM universe LEFT JOIN {requested_bars(ACTIVE_SYMBOLS, "2001-01-01", "2022-06-12")} USING (symbol)
    WHERE symbol_no >= (SELECT symbol_no FROM restart_at) GROUP BY symbol, symbol_no
"""

BACKFILL_RETRY = f"""
    WITH latest AS (
        FROM load_log QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY started_at DESC, log_id DESC) = 1
    ),
    due AS (FROM {ACTIVE_SYMBOLS} EXCEPT SELECT symbol FROM latest WHERE failure IS NULL),
    bars AS {requested_bars("due", "2001-01-01", "2022-06-12")},
    added AS (
        SELECT symbol, trunc(v)::BIGINT AS volume FROM bars
        WHERE NOT dropped AND NOT EXISTS (FROM stockdata_hist AS old WHERE old.symbol = bars.symbol AND time_end = t)
        QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC, v DESC) = 1
    ),
    afterwards AS (SELECT *, true AS is_new FROM added UNION ALL SELECT symbol, tick_volume, false FROM stockdata_hist),
    outcomes AS (SELECT symbol, {_OUTCOME} AS outcome FROM due LEFT JOIN bars USING (symbol) GROUP BY symbol)
    SELECT symbol, outcome, count(*) FILTER (is_new) AS rows_added, count(is_new) AS rows_after,
           coalesce(sum(volume), 0)::BIGINT AS volume_after
    FROM outcomes LEFT JOIN afterwards USING (symbol) GROUP BY symbol, outcome
"""

VENDOR_BAR_LANDING = f"SELECT * FROM {RESPONSE_BARS}"

_NEW_SYMBOLS = f"({ACTIVE_SYMBOLS} EXCEPT SELECT symbol FROM stockdata_hist)"

NEW_LISTING_BACKFILL = f"""
    SELECT {history_select_list()} FROM {requested_bars(_NEW_SYMBOLS, "2005-01-01", "2022-06-16")} WHERE NOT dropped
"""

BAR_PAYLOAD_VALIDATION = f"""
    SELECT symbol, count(*) AS bars, count(*) FILTER ({IS_BAD_BAR}) AS bad_bars,
           count(*) - count(vw) AS no_vwap, count(*) - count(op) AS no_opening,
           count(*) FILTER (t > 0 AND length(t::VARCHAR) = 13) AS ms_times,
           count(*) FILTER (t > 0 AND length(t::VARCHAR) = 19) AS ns_times,
           count(t) - ms_times - ns_times AS other_times,
           min({_BAR_TIME}) AS first_time, max({_BAR_TIME}) AS last_time, bad_bars > 0 AS quarantined
    FROM raw_bars GROUP BY symbol
"""

QUARANTINE_SYMBOLS = f"""
    SELECT symbol,
           CASE WHEN v IS NULL THEN 'missing_v' WHEN o IS NULL THEN 'missing_o' WHEN c IS NULL THEN 'missing_c'
                WHEN h IS NULL THEN 'missing_h' WHEN l IS NULL THEN 'missing_l' WHEN t IS NULL THEN 'missing_t'
                WHEN {IS_BAD_BAR} THEN 'bad_volume' ELSE 'symbol_dropped' END AS reason,
           count(*) AS bars
    FROM {requested_bars(ACTIVE_SYMBOLS, "2005-01-01", "2022-06-16")} WHERE dropped GROUP BY symbol, reason
"""

BACKFILL_WORK_PLAN = f"""
    SELECT symbol, unnest([1, 2]) AS range_no, symbol_no, total_symbols, (symbol_no + 19) // 20 AS batch_no,
           symbol_no % 2000 = 0 AS compact_after, unnest([DATE '2003-01-01', DATE '2012-09-24']) AS range_start,
           unnest([DATE '2012-09-23', DATE '2022-06-16']) AS range_end
    FROM ({ACTIVE_UNIVERSE})
"""

LOAD_RUNNING_MEAN = """
    SELECT log_id, run_id, symbol, row_number() OVER run AS attempt_no,
           count(*) OVER (PARTITION BY run_id) AS run_attempts,
           if(failure IS NULL, fetch_ms + save_ms, NULL) AS elapsed_ms, avg(elapsed_ms) OVER run AS mean_ms
    FROM load_log WINDOW run AS (PARTITION BY run_id ORDER BY started_at, log_id)
"""

LOAD_RETRY_LIST = f"""
    WITH attempts AS (
        SELECT *, failure IS NULL AND fetch_ms IS NOT NULL AND save_ms IS NOT NULL AS succeeded
        FROM {ACTIVE_SYMBOLS} LEFT JOIN load_log USING (symbol)
    )
    SELECT symbol, count(log_id) OVER own AS attempts, started_at AS last_attempt, failure AS last_failure,
           max(if(succeeded, started_at, NULL)) OVER own AS last_success
    FROM attempts WINDOW own AS (PARTITION BY symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY started_at DESC, log_id DESC) = 1 AND NOT succeeded
"""

AFTER_CLOSE_RUN = f"""
    WITH built AS ({COMPANY_TABLE_BUILD}),
    known AS (SELECT ticker AS symbol, bool_or(active) AS active FROM built WHERE ticker IS NOT NULL GROUP BY ticker),
    universe AS (SELECT symbol FROM known WHERE active),
    due AS {symbols_to_refresh("2022-05-10", "(FROM universe)")},
    fresh AS {requested_bars("due", "2005-01-01", "2022-06-16")},
    refreshed AS (
        SELECT symbol, time_end FROM stockdata_hist WHERE symbol NOT IN (SELECT symbol FROM fresh WHERE NOT dropped)
        UNION ALL SELECT symbol, t FROM fresh WHERE NOT dropped
    ),
    newcomers AS (FROM universe EXCEPT SELECT symbol FROM refreshed),
    added AS {requested_bars("newcomers", "2005-01-01", "2022-06-16")},
    history AS (
        SELECT symbol, count(*) AS n, epoch_ms(min(time_end))::DATE AS first_date,
               epoch_ms(max(time_end))::DATE AS last_date
        FROM (FROM refreshed UNION ALL SELECT symbol, t FROM added WHERE NOT dropped) GROUP BY symbol
    ),
    refresh_log AS (SELECT symbol, {_OUTCOME} AS split_refresh FROM due LEFT JOIN fresh USING (symbol) GROUP BY 1),
    listing_log AS (SELECT symbol, {_OUTCOME} AS new_listing FROM newcomers LEFT JOIN added USING (symbol) GROUP BY 1)
    SELECT symbol, coalesce(active, false) AS active, split_refresh, new_listing, coalesce(n, 0) AS history_rows,
           first_date, last_date
    FROM known LEFT JOIN refresh_log USING (symbol) LEFT JOIN listing_log USING (symbol)
         FULL JOIN history USING (symbol)
"""
