"""Queries on the symbol listing, company details and symbol universe."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.json_values import ANY_VALUE, parse, strict_cast
from marketbars.jobs import dimensions
from marketbars.operators import universe
from marketbars.plans import companies, listing
from marketbars.queries._sandbox import create_temp_table
from marketbars.schemas import STRING, struct
from marketbars.sources.readers import load, get_table_path, read_listing


def _load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing(spark, get_table_path(spark, data_dir, "symbol_master"))


def _load_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "company_details", spread=True)


def company_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company table from the listing and detail responses, and return its main columns."""
    companies_df = dimensions.build_companies(
        _load_listing(spark, data_dir),
        _load_details(spark, data_dir),
        create_temp_table(spark),
    )
    city = strict_cast(parse("address", struct(city=ANY_VALUE))["city"], STRING).alias(
        "city"
    )
    main_cols = [
        "symbol",
        "ticker",
        "name",
        "active",
        "primary_exchange",
        "sic_code",
        "market_cap",
        "total_employees",
    ]
    return companies_df.select(*main_cols, city, "address", "branding")


def symbol_master_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols to request details for, excluding test and over-the-counter issues."""
    return listing.get_listed_symbols(_load_listing(spark, data_dir))


def symbol_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line of the listing as kept or with its rejection reason."""
    return listing.audit(_load_listing(spark, data_dir))


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols that have no valid detail response and need a retry."""
    return companies.find_symbols_missing_details(
        _load_listing(spark, data_dir), _load_details(spark, data_dir)
    )


def company_field_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail response fields by name and JSON type, and flag type conflicts."""
    return companies.profile_field_types(_load_details(spark, data_dir))


def company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and deletes that a rebuild would apply to the company table."""
    return companies.detect_changes(
        load(spark, data_dir, "companies"), _load_details(spark, data_dir)
    )


def company_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company's name, exchange and active flag."""
    return dimensions.build_company_versions(
        _load_details(spark, data_dir), create_temp_table(spark)
    )


def active_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active symbols, numbered in load order."""
    return universe.with_symbol_numbers(
        universe.active_symbols(load(spark, data_dir, "companies"))
    )
