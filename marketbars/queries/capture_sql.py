"""Expected results of the capture and listener queries, in DuckDB SQL."""

from marketbars.queries.common_sql import json_objects, json_value
from marketbars.schemas import TABLES

_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"

# Message schema for each feed: required keys, and known keys grouped by SQL type.
_REQUIRED = {
    "stock": "sym v av vw o c h l a z s e",
    "crypto": "pair v vw z o c h l s e",
    "option": "sym x p s c t",
}
_KEY_TYPES = {
    "stock": {"VARCHAR": "sym", "BIGINT": "v av s e", "DOUBLE": "op vw o c h l a z"},
    "crypto": {"VARCHAR": "pair", "BIGINT": "s e", "DOUBLE": "v vw z o c h l"},
    "option": {"VARCHAR": "sym", "BIGINT": "x s t q", "DOUBLE": "p"},
}


def _case_by_feed(expressions: dict[str, str]) -> str:
    return f"CASE feed {' '.join(f'WHEN {feed!r} THEN {sql}' for feed, sql in expressions.items())} END"


def _has_type_mismatch(key: str, sql_type: str) -> str:
    return f"(json_type(m, '$.{key}') <> 'NULL' AND {json_value('m', key, sql_type)} IS NULL)"


def _has_any_type_mismatch(keys_by_type: dict[str, str]) -> str:
    return " OR ".join(
        _has_type_mismatch(key, sql_type)
        for sql_type, keys in keys_by_type.items()
        for key in keys.split()
    )


_FRAMES = """(
    SELECT *, coalesce(len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items), false) AS well_formed
    FROM (SELECT *, CASE WHEN NOT json_valid(raw) THEN NULL
                         WHEN json_type(raw) = 'ARRAY' THEN json_extract(raw, '$[*]') END AS items
          FROM live_frames WHERE feed IN ('stock', 'crypto', 'option'))
)"""

MESSAGES = json_objects(
    "live_frames WHERE feed IN ('stock', 'crypto', 'option')", "raw"
)

CONTRACT_COLUMNS = rf"""
    regexp_replace({json_value("m", "sym", "VARCHAR")}, '^O:', '') AS symbol,
    regexp_full_match(symbol, '(?s).+\d{{6}}[CP]\d{{8}}')
        AND try_strptime('20' || symbol[-15:-10], '%Y%m%d') IS NOT NULL AS valid,
    if(valid, symbol[:-16], NULL) AS underlying_symbol,
    if(valid, try_strptime('20' || symbol[-15:-10], '%Y%m%d')::DATE, NULL) AS expiry_date,
    if(valid, symbol[-9:-9], NULL) AS option_type,
    if(valid, try_cast(symbol[-8:] AS BIGINT) / 1000, NULL) AS strike,
    epoch_ms(expiry_date + INTERVAL 20 HOURS) AS expiration_timestamp
"""

_REQUIRED_KEYS = _case_by_feed(
    {feed: str(keys.split()) for feed, keys in _REQUIRED.items()}
)

_BAD_CONDITIONS = """json_type(m, '$.c') NOT IN ('NULL', 'ARRAY')
    OR len([1 FOR kind IN json_type(m, '$.c[*]') IF kind NOT IN ('BIGINT', 'UBIGINT')]) > 0"""

_VALIDATION_FLAGS = f"""(
    SELECT *, NOT list_has_all(json_keys(m), {_REQUIRED_KEYS}) AS lacking,
           if(feed = 'option', json_type(m, '$.t'), json_type(m, '$.e')) = 'NULL' AS timeless,
           {_case_by_feed({feed: _has_any_type_mismatch(keys_by_type) for feed, keys_by_type in _KEY_TYPES.items()})}
               OR feed = 'option' AND ({_BAD_CONDITIONS}) AS unfit,
           feed = 'option' AND valid IS NOT TRUE AS invalid
    FROM (SELECT *, {CONTRACT_COLUMNS} FROM {MESSAGES})
)"""

FRAME_QUARANTINE = f"""
    WITH faults AS (
        SELECT frame_id, bool_or(lacking) AS lacking, bool_or(timeless) AS timeless, bool_or(unfit) AS unfit,
               bool_or(invalid) AS invalid
        FROM {_VALIDATION_FLAGS} GROUP BY frame_id
    )
    SELECT frame_id, feed, len(items)::INT AS messages,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN len(items) = 0 THEN 'empty'
                WHEN NOT json_exists(items[1], '$.ev') THEN 'no_ev' WHEN (items[1] ->> '$.ev') = 'status' THEN 'status'
                WHEN lacking THEN 'missing_key' WHEN timeless THEN 'null_time' WHEN unfit THEN 'bad_type'
                WHEN invalid THEN 'bad_symbol' ELSE 'accepted' END AS outcome
    FROM {_FRAMES} LEFT JOIN faults USING (frame_id)
"""

_ACCEPTED_MESSAGES = f"""(
    FROM {MESSAGES} WHERE frame_id IN (SELECT frame_id FROM ({FRAME_QUARANTINE}) WHERE outcome = 'accepted')
)"""

_PRICE_COLUMNS = """(m ->> 'o')::DOUBLE AS tick_open, (m ->> 'c')::DOUBLE AS tick_close,
             (m ->> 'h')::DOUBLE AS tick_high, (m ->> 'l')::DOUBLE AS tick_low"""
_TIME_COLUMNS = f"""(m ->> 's')::BIGINT AS time_beg, (m ->> 'e')::BIGINT AS time_end,
             strftime(epoch_ms(time_end), {_TIMESTAMP_FORMAT}) AS tdate"""

STREAM_STOCK_BARS = f"""
    SELECT m ->> 'sym' AS symbol, (m ->> 'v')::BIGINT AS tick_volume, (m ->> 'av')::BIGINT AS total_volume,
           (m ->> 'op')::DOUBLE AS opening_price, (m ->> 'vw')::DOUBLE AS tick_vwap, {_PRICE_COLUMNS},
           (m ->> 'a')::DOUBLE AS vwap, (m ->> 'z')::DOUBLE AS avg_trade_size, {_TIME_COLUMNS}
    FROM {_ACCEPTED_MESSAGES} WHERE feed = 'stock'
"""

STREAM_CRYPTO_BARS = f"""
    SELECT m ->> 'pair' AS pair, (m ->> 'v')::DOUBLE AS tick_volume, (m ->> 'vw')::DOUBLE AS tick_vwap,
           (m ->> 'z')::DOUBLE AS avg_trade_size, {_PRICE_COLUMNS}, {_TIME_COLUMNS}
    FROM {_ACCEPTED_MESSAGES} WHERE feed = 'crypto'
"""

STREAM_OPTION_TRADES = f"""
    SELECT underlying_symbol, symbol, strike, option_type, expiry_date || ' 20:00:00' AS expiration,
           expiration_timestamp, (m ->> 'p')::DOUBLE AS price, (m ->> 's')::BIGINT AS trade_size,
           (m ->> 't')::BIGINT AS trade_time, (m ->> 'x')::BIGINT AS exch_id,
           replace(trim(m ->> 'c', '[]'), ',', ', ') AS trade_conditions,
           strftime(epoch_ms(trade_time), {_TIMESTAMP_FORMAT}) AS tdate, (m ->> 'q')::BIGINT AS sequence
    FROM (SELECT m, {CONTRACT_COLUMNS} FROM {_ACCEPTED_MESSAGES} WHERE feed = 'option')
"""

STREAM_CAPTURE_TO_TABLES = f"""
    SELECT feed, instrument, count(*) AS row_count, min(ms) AS first_ms, max(ms) AS last_ms
    FROM (SELECT 'stock' AS feed, symbol AS instrument, time_end AS ms FROM ({STREAM_STOCK_BARS})
          UNION ALL SELECT 'crypto', pair, time_end FROM ({STREAM_CRYPTO_BARS})
          UNION ALL SELECT 'option', symbol, trade_time FROM ({STREAM_OPTION_TRADES}))
    GROUP BY feed, instrument
"""


def _build_values_array(keys_by_type: dict[str, str]) -> str:
    numeric_exprs = (
        json_value("m", key, sql_type)
        for sql_type in ("BIGINT", "DOUBLE")
        for key in keys_by_type[sql_type].split()
    )
    return f"json_array({', '.join(numeric_exprs)})"


QUARANTINE_REPLAY = f"""
    SELECT frame_id, place AS message_no, feed,
           CASE feed WHEN 'option' THEN symbol WHEN 'crypto' THEN m ->> 'pair' ELSE m ->> 'sym' END AS instrument,
           (m ->> if(feed = 'option', 't', 'e'))::BIGINT AS event_ms,
           (m ->> if(feed = 'option', 'p', 'c'))::DOUBLE AS price,
           (m ->> if(feed = 'option', 's', 'v'))::DOUBLE AS quantity
    FROM {_VALIDATION_FLAGS} JOIN ({FRAME_QUARANTINE}) USING (frame_id, feed)
    WHERE outcome <> 'status' AND (lacking OR timeless OR unfit OR invalid) IS NOT TRUE
    QUALIFY outcome <> 'accepted' AND row_number() OVER (
        PARTITION BY feed, instrument, if(feed = 'option', m ->> 'c', NULL),
                     {_case_by_feed({feed: _build_values_array(keys_by_type) for feed, keys_by_type in _KEY_TYPES.items()})}
        ORDER BY outcome <> 'accepted', frame_id, place) = 1
"""

STREAM_SCHEMA_DRIFT = f"""
    SELECT feed, field_name, count(*) AS messages, count(DISTINCT frame_id) AS frames,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (SELECT *, unnest(json_keys(m)) AS field_name FROM {MESSAGES} WHERE (m ->> 'ev') IS DISTINCT FROM 'status')
    WHERE NOT list_contains(string_split(CASE feed WHEN 'stock' THEN 'ev sym v av op vw o c h l a z s e'
                                                   WHEN 'crypto' THEN 'ev pair v vw z o c h l s e'
                                                   ELSE 'ev sym x p s c t q' END, ' '), field_name)
    GROUP BY feed, field_name
"""

# Maps each queue to its target table and its instrument, event time, price and quantity columns.
_QUEUES = {
    "stock-list": ("stockdata", "symbol", "time_end", "tick_close", "tick_volume"),
    "crypto-list": ("crypto_min", "pair", "time_end", "tick_close", "tick_volume"),
    "options-trades-list": (
        "optionstrades",
        "symbol",
        "trade_time",
        "price",
        "trade_size",
    ),
}
_SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
}


def _build_queue_validation_sql(
    queue: str,
    table: str,
    instrument_col: str,
    time_col: str,
    price_col: str,
    quantity_col: str,
) -> str:
    has_type_mismatch = " OR ".join(
        _has_type_mismatch(field.name, _SQL_TYPES[field.dataType.simpleString()])
        for field in TABLES[table]
    )
    return f"""
        SELECT message_id, queue_name, body,
               CASE WHEN json_type(m) IS DISTINCT FROM 'OBJECT' THEN 'malformed' WHEN {has_type_mismatch} THEN 'bad_type'
                    WHEN (m ->> '{time_col}') IS NULL THEN 'null_time' END AS reason,
               '{table}' AS target_table, m ->> '{instrument_col}' AS instrument,
               {json_value("m", time_col, "BIGINT")} AS event_ms, {json_value("m", price_col, "DOUBLE")} AS price,
               {json_value("m", quantity_col, "DOUBLE")} AS quantity, m ->> 'tdate' AS tdate, m ->> 'save_date' AS save_date
        FROM (SELECT *, try_cast(body AS JSON) AS m FROM queue_messages WHERE queue_name = '{queue}')
    """


_VALIDATED_MESSAGES = " UNION ALL ".join(
    _build_queue_validation_sql(queue, *config) for queue, config in _QUEUES.items()
)

STREAM_QUEUE_LISTENER = f"SELECT * EXCLUDE (message_id, queue_name, body, reason) FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NULL"

QUEUE_REJECTS = f"SELECT message_id, queue_name, body, reason FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NOT NULL"
