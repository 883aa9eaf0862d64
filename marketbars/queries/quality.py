"""Data quality checks for stored bars and live feeds."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.epoch import DateSpan
from marketbars.plans import quality
from marketbars.queries import VENDOR_SPAN
from marketbars.sources.readers import load


def bar_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate bars per table and instrument."""
    table_names = ("stockdata_hist", "stockdata", "crypto_min")
    return quality.count_quality_violations(
        {name: load(spark, data_dir, name) for name in table_names}
    )


def lost_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing second bars from gaps in cumulative daily volume."""
    return quality.find_volume_gaps(load(spark, data_dir, "stockdata"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than two minutes in which a feed delivered no frames."""
    return quality.find_outages(load(spark, data_dir, "live_frames"))


def live_vendor_reconcile(
    spark: SparkSession, data_dir: str, span: DateSpan = VENDOR_SPAN
) -> DataFrame:
    """Reconcile captured live bars with the vendor's minute bars, per symbol and day."""
    return quality.reconcile_live_with_vendor(
        load(spark, data_dir, "stockdata"), load(spark, data_dir, "raw_bars"), span
    )
