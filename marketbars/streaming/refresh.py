"""Refresh a symbol's history as soon as its stock split record arrives."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from marketbars.functions.epoch import DateSpan
from marketbars.jobs.refresh import refresh_split_symbols
from marketbars.jobs.screening import LoadAudit
from marketbars.sources.readers import load
from marketbars.sources.table import Table
from marketbars.streaming.runtime import MicroBatch, StreamManager


def refresh_on_arrival(
    streams: StreamManager,
    splits_df: DataFrame,
    data_dir: str,
    history: Table,
    audit: LoadAudit,
    window: DateSpan,
    span: DateSpan,
    today: Callable[[], date] | None = None,
) -> None:
    """Run the split refresh for each micro-batch of split records.

    Every batch reloads the history table, and the vendor bars and companies in ``data_dir``. If ``today`` is given,
    it is called per batch and ``window`` and ``span`` are extended to that date, which multi-day jobs require.
    """

    def process_batch(batch: MicroBatch) -> None:
        history.refresh()
        audit.catch_up(history)
        if batch.is_new_to(history):
            bars_df, companies_df = (
                load(history.spark, data_dir, table_name)
                for table_name in ("raw_bars", "companies")
            )
            min_end_date = today() if today else date.min
            date_spans = (
                DateSpan(date_span.first, max(date_span.last, min_end_date))
                for date_span in (window, span)
            )
            refresh_split_symbols(
                batch.rows,
                bars_df,
                companies_df,
                history,
                audit,
                *date_spans,
                batch.marks
            )

    streams.for_each_batch("split-refresh", splits_df, process_batch)
