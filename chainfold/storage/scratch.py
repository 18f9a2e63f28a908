"""Intermediate results staged in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from copy import copy
from functools import cache
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from chainfold.storage.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Logs and events are mostly hex digits, which Zstandard compresses by half and Snappy not at all.
ZSTD_OPTIONS = {"compression": "zstd"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="chainfold-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def observe_metrics(rows: DataFrame, **measures: str) -> tuple[DataFrame, Observation]:
    """Observe the row ``count`` and named aggregates, available once the rows are written."""
    observation = Observation()
    metric_exprs = (expr(f"{sql} AS {name}") for name, sql in measures.items())
    return (
        rows.observe(observation, expr("count(*) AS count"), *metric_exprs),
        observation,
    )


class Scratch:
    """A private directory for the intermediate tables of one job.

    When used as a context manager, it deletes the directory on exit. Otherwise the directory is
    retained, so DataFrames backed by it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark))
        self._options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def with_options(self, options: Mapping[str, str]) -> Self:
        """Return a copy that shares this directory and uses additional Parquet writer options."""
        clone = copy(self)
        clone._options = {**self._options, **options}
        return clone

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        return self._folder / uuid.uuid4().hex

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize rows to Parquet and read them back with truncated lineage and known size."""
        path = self.new_path()
        rows.write.options(**self._options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def stage_measured(
        self, rows: DataFrame, **measures: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage rows, collecting their ``count`` and the given metrics in the same pass."""
        observed_df, observation = observe_metrics(rows, **measures)
        return self.stage(observed_df), observation.get
