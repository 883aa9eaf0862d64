"""Rebuild the company and contract dimension tables. Each job returns the table it wrote."""

from pyspark.sql import DataFrame

from marketbars.plans import companies, options
from marketbars.sources.scratch import checkpoint
from marketbars.sources.table import ProgressMarkers, Table


def build_companies(
    lines: DataFrame,
    responses: DataFrame,
    table: Table,
    markers: ProgressMarkers | None = None,
) -> DataFrame:
    """Overwrite the company table, including its schema, with the latest details for every listed symbol."""
    results = checkpoint(companies.get_listed_results(lines, responses))
    return table.replace(companies.build_company_rows(results), markers)


def build_company_versions(responses: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table of dated company versions."""
    return table.replace(companies.versions(responses))


def build_contracts(live_frames: DataFrame, table: Table) -> DataFrame:
    """Overwrite the contract master with the option contracts seen on the live feed."""
    return table.replace(options.build_contract_master(live_frames))
