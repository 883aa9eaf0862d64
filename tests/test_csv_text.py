"""Tests that a CSV export scans its source once and still detects any mismatch in the written files."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketbars.session import scoped_settings
from marketbars.sources import csv_text
from marketbars.sources.compaction import RowMismatchError
from marketbars.sources.csv_text import RECORD_TEXT, export_csv, read_csv_text
from tests.rows import company
from tests.support import assert_rows_equal, make_df, to_sorted_tuples


def test_export_reads_each_row_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_reads(value):
        rows_read.add(1)
        return value

    exported_df = export_csv(
        spark.range(5).select(count_reads("id").alias("id")).repartition(2),
        f"{tmp_path}/text",
    )
    assert_rows_equal(exported_df, [(i, str(i)) for i in range(5)])
    assert rows_read.value == 5


# Synthetic corrupt files: a missing, duplicated or modified row, a null replaced by an empty string, and an empty file.
@pytest.mark.parametrize(
    "damaged", ["1,a\n", "1,a\n2,\n2,\n", "1,b\n2,\n", '1,a\n2,""\n', ""]
)
def test_export_raises_when_files_differ_from_source(
    spark, tmp_path, monkeypatch, damaged
):
    (tmp_path / "damaged").write_text(damaged)
    df = spark.sql("VALUES (1, 'a'), (2, NULL)")
    monkeypatch.setattr(
        csv_text,
        "read_csv_text",
        lambda *_: read_csv_text(spark, f"{tmp_path}/damaged", df.schema),
    )
    with pytest.raises(RowMismatchError):
        export_csv(df, f"{tmp_path}/text")


def test_export_round_trips_nulls_duplicates_and_empty_input(spark, tmp_path):
    edge_case_df = make_df(
        spark,
        "companies",
        [company("A"), company("A"), company(""), company(None, None)],
    )
    edge_case_df = edge_case_df.withColumnsRenamed(
        {"name": "a.`b", "address": "sign", "branding": "row_hash"}
    )
    empty_dfs = (
        make_df(spark, "companies", []),
        edge_case_df.limit(0),
        edge_case_df.filter("ticker = 'B'").repartition(2),
    )
    for i, df in enumerate([edge_case_df, edge_case_df.select("ticker"), *empty_dfs]):
        assert_rows_equal(
            export_csv(df, f"{tmp_path}/{i}").drop(RECORD_TEXT), to_sorted_tuples(df)
        )


def test_export_uses_current_session_config(spark, tmp_path):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        exported_df = export_csv(
            spark.sql("SELECT timestamp_seconds(0) AS instant"), f"{tmp_path}/text"
        )
        assert_rows_equal(exported_df.select(RECORD_TEXT), [("1970-01-01 09:00:00",)])


def test_export_skips_non_modifiable_configs(spark, tmp_path):
    new_session = spark.newSession()
    with scoped_settings(
        new_session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        new_session.conf.set("spark.executor.memory", "3g")
    assert_rows_equal(export_csv(new_session.range(1), f"{tmp_path}/text"), [(0, "0")])


def test_export_preserves_active_session(spark, tmp_path):
    export_csv(spark.range(1), f"{tmp_path}/text")
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            SparkSession.active().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        )


def test_classifier_runs_after_export(spark, tmp_path):
    export_csv(spark.range(1), f"{tmp_path}/text")
    train_df = spark.range(2).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert_rows_equal(
        LogisticRegression(maxIter=2)
        .fit(train_df)
        .transform(train_df)
        .select("prediction"),
        [(0.0,), (1.0,)],
    )
