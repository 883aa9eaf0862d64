"""Company data parsed from the vendor's detail responses, whose schema varies between responses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from marketbars.functions import json_values
from marketbars.functions.json_values import ANY_VALUE
from marketbars.operators.hints import with_column_computed_once
from marketbars.operators.running import (
    assign_range_chunks,
    with_previous,
    with_running_sums,
)
from marketbars.plans.listing import get_listed_symbols
from marketbars.schemas import BOOLEAN, COMPANY, DOUBLE, LONG, STRING, struct
from marketbars.sources.scratch import checkpoint

NESTED_FIELDS = ("address", "branding")
TRACKED_FIELDS = ("name", "active", "primary_exchange")
# Maximum number of undeclared columns per table. Remaining fields are stored as JSON in one overflow column.
MAX_FIELDS = 10_000
OTHER_FIELDS = "other_fields"


def _with_results(responses: DataFrame, fields: Iterable[str] | None) -> DataFrame:
    """Add a ``results`` column of raw values: a struct of ``fields`` if given, otherwise a map of all fields.

    For duplicate keys at any depth, the last value is used.
    """
    json_values.allow_duplicate_keys(responses.sparkSession)
    results_type = (
        ANY_VALUE if fields is None else struct(**dict.fromkeys(fields, ANY_VALUE))
    )
    results = json_values.parse("body", struct(results=results_type))["results"]
    if fields is None:
        results = results.try_cast(MapType(STRING, ANY_VALUE))
    return with_column_computed_once(responses, "results", results)


def filter_valid_responses(
    responses: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Keep the responses whose body is a JSON object containing a ``results`` object, and add that as a column."""
    return _with_results(responses, fields).filter("results IS NOT NULL")


def get_latest_results(
    responses: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Return the ``results`` of the last valid response ingested per ``symbol``. Only that one is fully parsed."""
    latest = (
        filter_valid_responses(responses, ())
        .groupBy("symbol")
        .agg(F.max_by("body", "response_id").alias("body"))
    )
    return _with_results(latest, fields).drop("body")


def get_listed_results(listing_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest results for the listed symbols, skipping those without a valid response."""
    return get_latest_results(responses).join(
        get_listed_symbols(listing_lines), "symbol", "left_semi"
    )


def declared_field(name: str) -> Column:
    """Extract a field of the company schema from ``results``, or null if it is missing or has the wrong type."""
    value = F.col("results")[name]
    if name in NESTED_FIELDS:
        return F.when(
            json_values.json_kind(value) == "object", json_values.as_text(value)
        ).alias(name)
    return json_values.strict_cast(value, COMPANY[name].dataType).alias(name)


def _build_tracked_state() -> Column:
    return F.struct(*map(declared_field, TRACKED_FIELDS)).alias("state")


def _resolve_name_collision(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores until ``name`` is non-empty and unique. Unlike JSON keys, column names ignore case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while not name or name.lower() in lowercase_names:
        name += "_"
    return name


def build_company_rows(results: DataFrame) -> DataFrame:
    """Flatten ``results`` into columns for ``symbol``, each declared field and each undeclared field found.

    An undeclared field gets the narrowest type that fits all its values, falling back to string. Schema inference
    takes one pass over ``results``. The ``MAX_FIELDS`` most common fields become columns. A response with more fields
    than that is assumed to use data as keys and adds no columns. Fields without a column go into ``OTHER_FIELDS``.
    """
    types = (BOOLEAN, LONG, DOUBLE)
    value = F.col("value")
    non_nulls = F.count_if(json_values.is_not_null(value))
    type_checks = [
        (non_nulls > 0) & (F.count(json_values.strict_cast(value, dtype)) == non_nulls)
        for dtype in types
    ]
    discovered_fields = (
        results.withColumn("adds_columns", F.size("results") <= MAX_FIELDS)
        .select("adds_columns", F.explode("results"))
        .filter(~F.col("key").isin(COMPANY.names))
        .groupBy(F.expr("if(adds_columns, key, NULL)").alias("key"))
        .agg(F.array(*type_checks), F.count("*").alias("responses"))
        .orderBy(F.desc("responses"), "key")
        .drop("responses")
        .take(MAX_FIELDS + 1)
    )
    selected_fields = dict(
        [row for row in discovered_fields if row.key is not None][:MAX_FIELDS]
    )

    columns = {"symbol": F.col("symbol")} | {
        name: declared_field(name) for name in COMPANY.names
    }
    for key, matches in sorted(selected_fields.items()):
        field, name = F.col("results")[key], _resolve_name_collision(key, columns)
        typed = (
            json_values.strict_cast(field, types[matches.index(True)])
            if any(matches)
            else json_values.as_text(field)
        )
        columns[name] = typed.alias(name)
    if len(discovered_fields) > len(selected_fields):
        overflow_fields = F.map_filter(
            "results", lambda key, _: ~key.isin(*COMPANY.names, *selected_fields)
        )
        name = _resolve_name_collision(OTHER_FIELDS, columns)
        columns[name] = F.when(
            F.size(overflow_fields) > 0, F.to_json(overflow_fields)
        ).alias(name)
    return results.select(*columns.values())


def find_symbols_missing_details(
    listing_lines: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find the listed symbols without a valid response, with their number of ``attempts`` and ``last_attempt``."""
    attempt_stats = (
        _with_results(responses, ())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            F.count("results").alias("usable"),
        )
    )
    missing = (
        get_listed_symbols(listing_lines)
        .join(attempt_stats, "symbol", "left")
        .filter("coalesce(usable, 0) = 0")
    )
    return missing.selectExpr(
        "symbol", "coalesce(attempts, 0) AS attempts", "last_attempt"
    )


def profile_field_types(responses: DataFrame) -> DataFrame:
    """Count each field's occurrences by JSON type, and flag fields with more than one non-null type."""
    counts = (
        filter_valid_responses(responses)
        .select("symbol", F.explode("results").alias("field_name", "value"))
        .groupBy("field_name", json_values.json_kind(F.col("value")).alias("json_kind"))
        .agg(
            F.count("*").alias("responses"), F.count_distinct("symbol").alias("symbols")
        )
    )
    return counts.withColumn(
        "conflicting",
        F.expr("count_if(json_kind <> 'null') OVER (PARTITION BY field_name) > 1"),
    )


def detect_changes(companies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the symbols that a rebuild would add, remove or change in a tracked field, with their new values."""
    incoming = get_latest_results(responses, TRACKED_FIELDS).select(
        "symbol", _build_tracked_state()
    )
    stored = companies.filter("ticker IS NOT NULL").select(
        "ticker", F.struct(*TRACKED_FIELDS)
    )
    states = (
        incoming.withColumn("is_fresh", F.lit(True))
        .union(stored.withColumn("is_fresh", F.lit(False)))
        .groupBy("symbol", "state")
        .agg(
            F.expr("any(is_fresh) AS is_fresh"),
            F.expr("any(NOT is_fresh) AS is_stored"),
        )
    )
    change_kind = """CASE WHEN NOT any(is_stored) THEN 'added'
                          WHEN NOT any(is_fresh) THEN 'removed'
                          WHEN NOT any(is_fresh AND is_stored) THEN 'changed' END AS change_kind"""
    changes = states.groupBy("symbol").agg(
        F.expr(change_kind), F.expr("max(state) FILTER (WHERE is_fresh) AS fresh")
    )
    return changes.filter("change_kind IS NOT NULL").select(
        "symbol", "change_kind", "fresh.*"
    )


def versions(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's tracked fields, with version numbers and validity intervals."""
    order_by = ["fetched_at", "response_id"]
    states = filter_valid_responses(responses, TRACKED_FIELDS).select(
        "symbol", *order_by, _build_tracked_state()
    )
    states = assign_range_chunks(checkpoint(states), "symbol", *order_by)
    flagged = with_previous(states, ["symbol"], order_by, ["state"]).withColumn(
        "begins", F.expr("state IS DISTINCT FROM previous.state")
    )
    numbered = with_running_sums(
        flagged, ["symbol"], order_by, {"version_no": F.col("begins").cast("long")}
    )
    version_starts = numbered.groupBy("symbol", "version_no", "state").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("responses")
    )
    # Emit each version twice so that its valid_from also becomes the previous version's valid_to.
    exploded = version_starts.select("*", F.explode(F.lit([0, 1])).alias("back"))
    return (
        exploded.groupBy("symbol", F.expr("version_no - back AS version_no"))
        .agg(
            F.expr("min_by(struct(state, valid_from, responses), back) AS own"),
            F.expr("min(valid_from) FILTER (WHERE back = 1) AS valid_to"),
        )
        .filter("version_no > 0")
        .select(
            "symbol",
            "version_no",
            "own.state.*",
            "own.valid_from",
            "valid_to",
            "own.responses",
        )
    )
