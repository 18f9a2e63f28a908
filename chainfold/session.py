"""Spark session configuration and a helper for running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from chainfold.functions.documents import ALLOW_DUPLICATE_KEYS_CONF

T = TypeVar("T")

CONCURRENT_JOBS = 8

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Keep streaming state on disk in RocksDB so that it can exceed the heap size.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A batch runs one small plan per event table, so much of its time is spent on codegen. By default,
# Spark caches only 100 generated classes and isolates them per session.
_CODEGEN_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    **_CODEGEN_SETTINGS,
    **STATE_STORE_SETTINGS,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with recommended settings. Master and resources come from spark-submit."""
    builder = SparkSession.builder.appName("chainfold")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with isolated temp views and this session's config plus any overrides."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **(overrides or {})}.items():
        if inherited_conf.get(key) != value and new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish before returning or raising. They inherit the caller's job
    group, so stopping a streaming query also cancels the writes that it started.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
