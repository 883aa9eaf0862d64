"""Parse the exchange listing file and select the symbols to track."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.hints import prepare_skew_join

# The file's four pipe-delimited columns, its flag for non-test issues and its over-the-counter market code.
LISTING_COLUMNS = ("symbol", "issue_name", "market", "test_issue_flag")
NON_TEST_ISSUE_FLAG = "N"
OVER_THE_COUNTER = "U"


def entries(lines: DataFrame) -> DataFrame:
    """Parse the lines after the header into columns, with the rejection reason in ``objection`` (null if valid).

    Fields are not unquoted or trimmed, and only empty fields become null, since ``NA`` is a valid symbol. Spaces
    in a symbol are replaced with dots to match the vendor's share class notation.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    fields = {
        name: F.nullif(F.get(F.split("line_text", r"\|"), index), F.lit(""))
        for index, name in enumerate(LISTING_COLUMNS)
    }
    fields["symbol"] = F.translate(fields["symbol"], " ", ".")
    rejection_reason = (
        F.when(
            ~F.col("test_issue_flag").eqNullSafe(NON_TEST_ISSUE_FLAG), "not_real_issue"
        )
        .when(F.col("market") == OVER_THE_COUNTER, "over_the_counter")
        .when(F.isnull("symbol"), "no_symbol")
    )
    data_lines = lines.filter(F.col("line_no") > header_line_no)
    return data_lines.withColumns(fields).select(
        "line_no", *LISTING_COLUMNS, rejection_reason.alias("objection")
    )


def get_listed_symbols(lines: DataFrame) -> DataFrame:
    """Return each non-test, exchange-listed ``symbol`` with its first valid line number as ``first_line``."""
    return (
        entries(lines)
        .filter("objection IS NULL")
        .groupBy("symbol")
        .agg(F.min("line_no").alias("first_line"))
    )


def audit(lines: DataFrame) -> DataFrame:
    """Label each data line with an ``outcome``: its rejection reason, ``repeated`` or ``kept``."""
    outcome = (
        "coalesce(objection, if(line_no = first_line, 'kept', 'repeated')) AS outcome"
    )
    with_first_line = entries(lines).join(
        prepare_skew_join(get_listed_symbols(lines)), "symbol", "left"
    )
    return with_first_line.selectExpr(
        "line_no", "symbol", "issue_name", "market", outcome
    )
