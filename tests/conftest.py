"""Fixtures shared by all tests."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from marketbars.schemas import TABLES
from marketbars.session import build_session, scoped_settings
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table, get_test_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession in a time zone with daylight saving time, which must not affect any result."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Codegen dominates runtime on tiny tables, so share the codegen cache across all tests and streams.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("marketbars tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, spark_conf):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest shared dataset with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, schema in TABLES.items():
        edge_cases = make_arrow_table(schema, EDGE_CASE_ROWS[name])
        base_table = pq.read_table(
            f"{get_test_data_dir('sf0.001')}/{name}.parquet"
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
