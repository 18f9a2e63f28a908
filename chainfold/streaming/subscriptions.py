"""Exactly-once delivery of event table rows to a subscriber, in bounded batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainfold.operators.joins import lookup
from chainfold.operators.numbering import NumberedRows
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import Store
from chainfold.streaming.queries import for_each_batch, for_each_trigger

_OUTBOX = "outbox"


class Subscription:
    """A subscriber's outbox and cursor, stored in one folder and committed atomically.

    Rows with an ``indexer_id`` above ``after`` are delivered in id order. Each gets a sequential
    ``delivery_no``, a ``batch_no``, and a ``next_cursor`` holding the highest id in its batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, after: int = 0, batch_size: int = 100
    ):
        if batch_size < 1:
            raise ValueError("a batch holds at least one row")
        self._results = Results(spark, folder)
        self._progress = f"{folder}/_progress"
        self._after, self._batch_size = after, batch_size

    @property
    def cursor(self) -> int:
        """The highest id delivered so far."""
        return self._results.progress.get("cursor", self._after)

    def deliveries(self) -> DataFrame:
        """Return all delivered rows."""
        return self._results.read(_OUTBOX)

    def follow(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Deliver a stream of event table rows, resuming from the saved cursor."""
        filtered_df = events.filter(f"indexer_id > {self._after}")

        def deliver_batch(batch_df: DataFrame, _: int) -> None:
            self._deliver(self._undelivered(batch_df))

        return for_each_batch(filtered_df, deliver_batch, self._progress, interval)

    def follow_table(
        self, store: Store, table: str, interval: str | None = None
    ) -> StreamingQuery:
        """Run ``catch_up`` every ``interval``, or once if no interval is given."""
        catch_up = partial(self.catch_up, store, table)
        return for_each_trigger(
            store.spark, catch_up, f"{self._progress}_of_table", interval
        )

    def catch_up(self, store: Store, table: str) -> None:
        """Deliver the table's committed rows with ids above the cursor.

        The store tracks the id range of each folder, so only folders with new rows are read, file
        listing is skipped when nothing is new, and compaction does not cause redelivery.
        """
        store = store.snapshot()
        start_id = (
            max(self.cursor, self._results.progress.get("examined", self.cursor)) + 1
        )
        if store.last_id(table) >= start_id:
            self._deliver(
                store.read_ids(table, start_id), examined=store.last_id(table)
            )

    def _deliver(self, df: DataFrame, **progress: int) -> None:
        row_offset, batch_offset = (
            self._results.progress.get(key, 0) for key in ("rows", "batches")
        )
        with Scratch(self._results.spark) as scratch:
            numbered = NumberedRows(df, ["indexer_id"], scratch)
            batched_df = numbered.all().selectExpr(
                "* EXCEPT (ordinal)",
                f"{row_offset} + ordinal AS delivery_no",
                f"{batch_offset} + (ordinal - 1) div {self._batch_size} + 1 AS batch_no",
            )
            batched_df = batched_df.selectExpr(
                "*", "max(indexer_id) OVER (PARTITION BY batch_no) AS next_cursor"
            )
            part = self._results.write(
                _OUTBOX,
                batched_df,
                cursor=f"greatest(max(indexer_id), {self.cursor})",
                batches=f"greatest(max(batch_no), {batch_offset})",
            )
        self._results.commit(
            extend=[part],
            cursor=part.measures["cursor"],
            batches=part.measures["batches"],
            rows=row_offset + numbered.total,
            **progress,
        )

    def _undelivered(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, checking those behind the cursor against the outbox so none is skipped.

        Such rows are rare: they come from a replayed batch or were rewritten by a correction.
        """
        df = df.dropDuplicates(["indexer_id"])
        if self.cursor == self._after:
            return df
        (min_id,) = df.selectExpr("min(indexer_id)").first()
        if min_id is None or min_id > self.cursor:
            return df
        delivered_df = (
            self.deliveries().filter(f"indexer_id >= {min_id}").selectExpr("indexer_id")
        )
        return lookup(df, delivered_df, ["indexer_id"], "left_anti")
