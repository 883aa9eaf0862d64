"""Planning and reporting for history loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import (
    DateSpan,
    is_milliseconds,
    is_nanoseconds,
    to_milliseconds,
    utc_time,
)
from marketbars.operators.running import assign_range_chunks, with_running_sums
from marketbars.operators.universe import active_symbols, with_symbol_numbers
from marketbars.operators.vendor_bars import defect_reason

# Symbols per request batch, symbols between compactions, and date ranges per backfill.
SYMBOLS_PER_BATCH = 20
COMPACTION_INTERVAL = 2_000
NUM_DATE_RANGES = 2

_ELAPSED_MS = "CASE WHEN failure IS NULL THEN fetch_ms + save_ms END AS elapsed_ms"


def build_work_plan(
    companies: DataFrame,
    span: DateSpan,
    symbols_per_batch: int = SYMBOLS_PER_BATCH,
    compaction_interval: int = COMPACTION_INTERVAL,
    num_date_ranges: int = NUM_DATE_RANGES,
) -> DataFrame:
    """Build one work unit per active symbol and date range, with its batch number and compaction flag."""
    ranges = [
        F.struct(
            F.lit(number).alias("range_no"),
            F.lit(part.first).alias("range_start"),
            F.lit(part.last).alias("range_end"),
        )
        for number, part in enumerate(span.cut(num_date_ranges), start=1)
    ]
    work_units = with_symbol_numbers(active_symbols(companies)).select(
        "*", F.inline(F.array(*ranges))
    )
    return work_units.selectExpr(
        "symbol",
        "range_no",
        "symbol_no",
        "total_symbols",
        f"(symbol_no - 1) DIV {symbols_per_batch} + 1 AS batch_no",
        f"symbol_no % {compaction_interval} = 0 AS compact_after",
        "range_start",
        "range_end",
    )


def get_last_attempted_symbol(load_log: DataFrame) -> str | None:
    """Return the symbol of the latest load attempt, or ``None`` if the log is empty."""
    latest_attempt = (
        load_log.orderBy(F.desc("started_at"), F.desc("log_id"))
        .select("symbol")
        .first()
    )
    return latest_attempt.symbol if latest_attempt else None


def compute_running_mean_duration(load_log: DataFrame) -> DataFrame:
    """Number the attempts within each run and compute the running mean duration of the successful ones."""
    order_by = ["started_at", "log_id"]
    attempts = assign_range_chunks(
        load_log.selectExpr("run_id", "symbol", *order_by, _ELAPSED_MS),
        "run_id",
        *order_by,
    )
    measures = {
        "attempt_no": F.lit(1),
        "spent_ms": F.col("elapsed_ms"),
        "successes": F.expr("int(elapsed_ms IS NOT NULL)"),
    }
    return with_running_sums(attempts, ["run_id"], order_by, measures).selectExpr(
        "log_id",
        "run_id",
        "symbol",
        "attempt_no",
        "attempt_no_total AS run_attempts",
        "elapsed_ms",
        "try_divide(spent_ms, successes) AS mean_ms",
    )


def build_retry_list(load_log: DataFrame, companies: DataFrame) -> DataFrame:
    """List the active symbols that still need loading because they have no attempts or the latest one failed."""
    attempt_stats = (
        load_log.selectExpr("*", _ELAPSED_MS)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("max(struct(started_at, log_id, elapsed_ms, failure)) AS latest"),
            F.expr(
                "max(started_at) FILTER (WHERE elapsed_ms IS NOT NULL) AS last_success"
            ),
        )
    )
    pending_symbols = (
        active_symbols(companies)
        .join(attempt_stats, "symbol", "left")
        .filter("latest.elapsed_ms IS NULL")
    )
    return pending_symbols.selectExpr(
        "symbol",
        "coalesce(attempts, 0) AS attempts",
        "latest.started_at AS last_attempt",
        "latest.failure AS last_failure",
        "last_success",
    )


def find_failed_symbols(load_log: DataFrame, companies: DataFrame) -> DataFrame:
    """Find the active symbols that were never attempted or whose latest attempt logged a failure."""
    return (
        build_retry_list(load_log, companies)
        .filter("attempts = 0 OR last_failure IS NOT NULL")
        .select("symbol")
    )


def build_payload_report(bars: DataFrame) -> DataFrame:
    """Profile the landed vendor bars per symbol: invalid bars, missing optional fields and timestamp units."""
    time_ms = to_milliseconds("t")
    counts = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count(defect_reason()).alias("bad_bars"),
        F.count_if(F.isnull("vw")).alias("no_vwap"),
        F.count_if(F.isnull("op")).alias("no_opening"),
        F.count_if(is_milliseconds("t")).alias("ms_times"),
        F.count_if(is_nanoseconds("t")).alias("ns_times"),
        (F.count("t") - F.count(time_ms)).alias("other_times"),
        utc_time(F.min(time_ms)).alias("first_time"),
        utc_time(F.max(time_ms)).alias("last_time"),
    )
    return counts.withColumn("quarantined", F.col("bad_bars") > 0)
