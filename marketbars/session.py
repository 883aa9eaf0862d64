"""Spark session configuration. The library works with any session but is tuned for these settings."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import SparkConf, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "marketbars", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using the recommended values for keys not already configured."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_unified_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap execution and storage memory of the current executors, in bytes."""
    return sum(
        executor.totalOnHeapStorageMemory()
        for executor in spark._jsc.sc().statusTracker().getExecutorInfos()
    )


def bind_to_new_session(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a new session with the same settings as its current one."""
    session = df.sparkSession.newSession()
    for key, value in df.sparkSession.conf.getAll.items() - session.conf.getAll.items():
        # A reused session also lists cluster-level settings, which Spark ignored and cannot set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return session.range(1).select(*null_columns).limit(0).union(df)


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], object]) -> Iterator[None]:
    """Run an independent job in a background thread. On exit, wait for it and raise if it failed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield
        future.result()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` while holding a lock, and restore the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
