"""Expected results of the company queries, in DuckDB SQL."""

from marketbars.queries.common_sql import ACTIVE_SYMBOLS, json_value

_RESPONSES = """(
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results') END AS results FROM company_details
)"""
_VALID_RESPONSES = f"(SELECT * FROM {_RESPONSES} WHERE json_type(results) = 'OBJECT')"
_LATEST_RESPONSES = f"(SELECT * FROM {_VALID_RESPONSES} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY response_id DESC) = 1)"
_TRACKED_COLUMNS = f"""
    {json_value("results", "name", "VARCHAR")} AS name, {json_value("results", "active", "BOOLEAN")} AS active,
    {json_value("results", "primary_exchange", "VARCHAR")} AS primary_exchange
"""


def _canonical_json(key: str) -> str:
    """Return an expression that serializes a nested object to its storage format: JSON with sorted keys."""
    sorted_entries = (
        f"list_sort(map_entries(try_cast(results -> '$.{key}' AS MAP(VARCHAR, JSON))))"
    )
    return f"if(json_type(results, '$.{key}') = 'OBJECT', to_json(map_from_entries({sorted_entries}))::VARCHAR, NULL)"


SYMBOL_MASTER_AUDIT = """
    WITH lines AS (
        SELECT line_no, nullif(replace(split_part(line_text, '|', 1), ' ', '.'), '') AS symbol,
               nullif(split_part(line_text, '|', 2), '') AS issue_name,
               nullif(split_part(line_text, '|', 3), '') AS market,
               CASE WHEN split_part(line_text, '|', 4) <> 'N' THEN 'not_real_issue'
                    WHEN market = 'U' THEN 'over_the_counter'
                    WHEN symbol IS NULL THEN 'no_symbol' END AS objection
        FROM symbol_master WHERE line_no > (SELECT min(line_no) FROM symbol_master)
    )
    SELECT line_no, symbol, issue_name, market,
           coalesce(objection, if(row_number() OVER alike = 1, 'kept', 'repeated')) AS outcome
    FROM lines WINDOW alike AS (PARTITION BY symbol, objection ORDER BY line_no)
"""

SYMBOL_MASTER_CLEAN = f"SELECT symbol, line_no AS first_line FROM ({SYMBOL_MASTER_AUDIT}) WHERE outcome = 'kept'"

_LISTED_SYMBOLS = f"(SELECT symbol FROM ({SYMBOL_MASTER_CLEAN}))"

COMPANY_TABLE_BUILD = f"""
    SELECT symbol, {json_value("results", "ticker", "VARCHAR")} AS ticker, {_TRACKED_COLUMNS},
           {json_value("results", "sic_code", "VARCHAR")} AS sic_code,
           {json_value("results", "market_cap", "DOUBLE")} AS market_cap,
           {json_value("results", "total_employees", "BIGINT")} AS total_employees,
           {json_value("results", "address.city", "VARCHAR")} AS city,
           {_canonical_json("address")} AS address, {_canonical_json("branding")} AS branding
    FROM {_LATEST_RESPONSES} WHERE symbol IN {_LISTED_SYMBOLS}
"""

MISSING_DETAILS = f"""
    SELECT symbol, count(response_id) AS attempts, max(fetched_at) AS last_attempt
    FROM {_LISTED_SYMBOLS} LEFT JOIN company_details USING (symbol)
    WHERE symbol NOT IN (SELECT symbol FROM {_VALID_RESPONSES}) GROUP BY symbol
"""

COMPANY_FIELD_UNION = f"""
    WITH fields AS (
        SELECT symbol, field.key AS field_name,
               CASE WHEN field.type = 'VARCHAR' THEN 'string'
                    WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(field.type) END AS json_kind
        FROM {_VALID_RESPONSES}, json_each(results) AS field
    )
    SELECT field_name, json_kind, count(*) AS responses, count(DISTINCT symbol) AS symbols,
           count(nullif(json_kind, 'null')) OVER (PARTITION BY field_name) > 1 AS conflicting
    FROM fields GROUP BY field_name, json_kind
"""

COMPANY_CHANGES = f"""
    WITH fresh AS (SELECT symbol, {_TRACKED_COLUMNS} FROM {_LATEST_RESPONSES})
    SELECT symbol, if(symbol IN (SELECT ticker FROM companies), 'changed', 'added') AS change_kind,
           name, active, primary_exchange
    FROM fresh WHERE NOT EXISTS (
        SELECT 1 FROM companies AS old
        WHERE old.ticker = fresh.symbol AND old.name IS NOT DISTINCT FROM fresh.name
          AND old.active IS NOT DISTINCT FROM fresh.active
          AND old.primary_exchange IS NOT DISTINCT FROM fresh.primary_exchange)
    UNION ALL
    SELECT DISTINCT ticker, 'removed', NULL, NULL, NULL FROM companies
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT symbol FROM fresh)
"""

COMPANY_VERSIONS = f"""
    WITH states AS (
        SELECT symbol, fetched_at, response_id, {_TRACKED_COLUMNS}, json_array(name, active, primary_exchange) AS state
        FROM {_VALID_RESPONSES}
    ), flagged AS (
        SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS new
        FROM states
    ), counted AS (
        SELECT *, sum(new::INT) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id)::BIGINT AS version_no
        FROM flagged
    )
    SELECT symbol, version_no, name, active, primary_exchange, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY symbol ORDER BY version_no) AS valid_to, count(*) AS responses
    FROM counted GROUP BY symbol, version_no, name, active, primary_exchange
"""

ACTIVE_UNIVERSE = f"""
    SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_no, count(*) OVER () AS total_symbols FROM {ACTIVE_SYMBOLS}
"""
