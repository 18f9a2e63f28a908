"""A client that reads event tables incrementally using only their SQL names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.sql import literal, quoted
from chainfold.operators.grouping import aggregate
from chainfold.sources.schemas import ENVELOPE_COLUMNS
from chainfold.storage.results import Results

_ENVELOPES = "envelopes"


class TableFollower:
    """Copies the envelope columns of new rows to a folder that also stores a cursor per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._results = Results(spark, folder)

    @property
    def cursors(self) -> dict[str, int]:
        """The highest ``indexer_id`` read from each table."""
        return self._results.progress.get("cursors", {})

    def envelopes(self) -> DataFrame:
        """Return all fetched envelopes with their ``event_table`` and 1-based ``fetch_no``."""
        return self._results.read(_ENVELOPES)

    def fetch(self, tables: Iterable[str]) -> DataFrame:
        """Copy and return all rows past the cursors, advancing the cursors in the same commit."""
        cursors = self.cursors
        fetch_no = self._results.progress.get("fetches", 0) + 1
        query = " UNION ALL ".join(
            f"SELECT {literal(table)} AS event_table, {fetch_no} AS fetch_no, {', '.join(ENVELOPE_COLUMNS)}"
            f" FROM {quoted(table)} WHERE indexer_id > {cursors.get(table, 0)}"
            for table in tables
        )
        num_partitions = self._spark.sparkContext.defaultParallelism
        part = self._results.write(
            _ENVELOPES, self._spark.sql(query).coalesce(num_partitions)
        )
        fetched_df = self._results.read_part(part)
        max_ids = aggregate(fetched_df, ["event_table"], "max(indexer_id)").collect()
        self._results.commit(
            extend=[part], cursors=cursors | dict(max_ids), fetches=fetch_no
        )
        return fetched_df
