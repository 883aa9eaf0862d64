"""Tests for building the companies table from landed files. Listings and responses are synthetic."""

import json

import pytest

from marketbars.jobs.dimensions import build_companies
from marketbars.plans import companies, listing
from marketbars.schemas import COMPANY, RESPONSE
from marketbars.sources.readers import read, read_listing
from marketbars.sources.table import Table
from tests.rows import make_response
from tests.support import assert_rows_equal, make_df

LISTING = """Symbol|Issue_Name|Primary_Listing_Mkt|test_issue_flag
XYZ B|two-part symbol|N|N
AAA|no market is kept||N
NA|must not turn into null|Q|N
PNK|over the counter|U|N
TST|test issue|Q|Y
|no symbol|Q|N
"""


@pytest.fixture
def lines(spark, tmp_path):
    (tmp_path / "listing.txt").write_text(LISTING)
    return read_listing(spark, f"{tmp_path}/listing.txt")


def test_extracts_valid_listed_symbols(lines):
    assert_rows_equal(
        listing.get_listed_symbols(lines).select("symbol"),
        [("XYZ.B",), ("AAA",), ("NA",)],
    )


def test_schema_includes_all_fields_of_selected_responses(spark, tmp_path, lines):
    responses = [
        make_response(1, "AAA", {"outdated": 1}),
        make_response(
            2,
            "AAA",
            {
                "ticker": "AAA",
                "address": {"city": "Y"},
                "lot": 100,
                "ratio": 1,
                "shares": 5,
                "Name": "x",
            },
        ),
        make_response(
            3,
            "NA",
            {
                "lot": "100s",
                "ratio": 0.5,
                "tags": ["a", 1],
                "a.b": True,
                "symbol": "s",
                "never": None,
            },
        ),
        make_response(4, "NA", None),
        make_response(5, "PNK", {"unlisted": 1}),
    ]
    (tmp_path / "details.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in responses)
    )
    table = Table(spark, f"{tmp_path}/companies")
    table.replace(spark.sql("SELECT 1 AS old_column"))
    companies_df = build_companies(
        lines, read(spark, f"{tmp_path}/details.json", RESPONSE), table
    )

    assert companies_df.columns[:12] == ["symbol", *COMPANY.names]
    assert dict(companies_df.dtypes[12:]) == {
        "Name_": "string",
        "a.b": "boolean",
        "lot": "string",
        "never": "string",
        "ratio": "double",
        "shares": "bigint",
        "symbol_": "string",
        "tags": "string",
    }
    rows = {row.symbol: row for row in companies_df.collect()}
    assert (rows["AAA"].address, *rows["AAA"][12:]) == (
        '{"city":"Y"}',
        "x",
        None,
        "100",
        None,
        1.0,
        5,
        None,
        None,
    )
    assert rows["NA"][12:] == (None, True, "100s", None, 0.5, None, "s", '["a",1]')


def test_fields_over_limit_are_preserved_in_overflow_column(spark, monkeypatch):
    monkeypatch.setattr(companies, "MAX_FIELDS", 2)
    fields_by_symbol = {
        "A": {"ticker": "A", "w": 0, "x": 1},
        "B": {"x": 2, "y": 3},
        "C": {"x": 4, "z": 5},
    }
    responses_df = make_df(
        spark,
        "company_details",
        [make_response(1, *item) for item in fields_by_symbol.items()],
    )
    companies_df = companies.build_company_rows(
        companies.get_latest_results(responses_df)
    )
    assert_rows_equal(
        companies_df.select("ticker", *companies_df.columns[12:]),
        [("A", 1, None, '{"w":0}'), (None, 2, 3, None), (None, 4, None, '{"z":5}')],
    )


def test_json_parsing_tolerates_duplicate_keys_and_rejects_trailing_text(spark, lines):
    duplicate_keys_json = '{"results":{"ticker":"AAA","name":"a","name":"b","address":{"city":"x","city":"y"},"active":true}}'
    bodies = {
        "AAA": duplicate_keys_json,
        "NA": '{"results":{"ticker":"NA"}},"x":1',
        "XYZ.B": '{"results":{}},"x":{}',
    }
    responses_df = make_df(
        spark,
        "company_details",
        [
            make_response(1, symbol, None) | {"body": bodies[symbol]}
            for symbol in bodies
        ],
    )
    companies_df = companies.build_company_rows(
        companies.get_listed_results(lines, responses_df)
    )
    assert_rows_equal(
        companies_df.select("ticker", "name", "active", "address"),
        [("AAA", "b", True, '{"city":"y"}')],
    )
    assert_rows_equal(
        companies.find_symbols_missing_details(lines, responses_df).select("symbol"),
        [("NA",), ("XYZ.B",)],
    )
    assert_rows_equal(
        companies.profile_field_types(responses_df).select(
            "field_name", "json_kind", "responses"
        ),
        [
            ("ticker", "string", 1),
            ("name", "string", 1),
            ("address", "object", 1),
            ("active", "boolean", 1),
        ],
    )
