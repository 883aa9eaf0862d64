"""Ingest vendor bar responses into a landing table, and use them to fill gaps in the history."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import utc_date
from marketbars.jobs.screening import BAD_BARS, LoadAudit
from marketbars.operators.responses import MALFORMED, explode_bars, with_bars
from marketbars.operators.vendor_bars import defect_reason, history_rows
from marketbars.plans.coverage import find_missing_dates
from marketbars.sources.compaction import compact_small_writes
from marketbars.sources.scratch import materialized
from marketbars.sources.table import Table

LANDING = "landing"
GAP_REPAIR = "gap repair"


@contextmanager
def _accepted_bars(
    parsed: DataFrame, reason: Column, audit: LoadAudit, load: str
) -> Iterator[DataFrame]:
    """Parse responses once, quarantine those with a non-null ``reason``, and yield the bars of the rest."""
    classified = parsed.withColumn("reason", reason).withColumn(
        "body", F.expr("if(reason IS NULL, NULL, body)")
    )
    with materialized(classified) as responses:
        audit.quarantine_responses(load, responses.filter("reason IS NOT NULL"))
        yield explode_bars(responses.filter("reason IS NULL"))


def land_responses(
    responses: DataFrame, landing_table: Table, audit: LoadAudit
) -> None:
    """Append the raw bars of responses not yet in ``landing_table`` in one commit, for downstream loads to read.

    Duplicate and invalid bars are left for the loads to validate. A body that is not an array of objects is quarantined.
    """
    new_responses = responses.join(
        landing_table.read().filter("bar_no = 1"), "response_id", "left_anti"
    )
    with _accepted_bars(
        with_bars(new_responses), F.when(F.isnull("bars"), MALFORMED), audit, LANDING
    ) as bars:
        landing_table.append(bars)
    compact_small_writes(landing_table)


def repair_gaps(responses: DataFrame, history: Table, audit: LoadAudit) -> DataFrame:
    """Append bars for trading days missing within a symbol's history, and return the new rows.

    One invalid bar quarantines the whole response. If a bar has several versions, the last one in the most recently
    landed response is used. The gaps are filled in one commit, so a rerun appends nothing.
    """
    has_invalid_bar = F.exists("bars", lambda bar: F.isnotnull(defect_reason(bar)))
    reason = F.when(F.isnull("bars"), MALFORMED).when(has_invalid_bar, BAD_BARS)
    with _accepted_bars(
        with_bars(responses, oversized_time=2**63 - 1), reason, audit, GAP_REPAIR
    ) as bars:
        dated_bars = bars.withColumn("day", utc_date("t"))
        gap_bars = dated_bars.join(
            find_missing_dates(history.read()), ["symbol", "day"], "left_semi"
        )
        latest_bar = F.max_by(
            F.struct(*bars.columns), F.struct("response_id", "bar_no")
        ).alias("bar")
        staged_dirs = history.stage(
            history_rows(
                gap_bars.groupBy("symbol", "t").agg(latest_bar).select("bar.*")
            )
        )
    history.commit(staged_dirs)
    compact_small_writes(history)
    return history.read_folders(staged_dirs)
