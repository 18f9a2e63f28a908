"""Index contract outputs as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainfold.ingest.indexer import Indexer
from chainfold.sources.node import NodeTables
from chainfold.streaming.queries import for_each_batch


def stream_outputs(
    outputs: DataFrame,
    indexer: Indexer,
    read_node: Callable[[], NodeTables],
    checkpoint_dir: str,
    interval: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Index a stream of outputs exactly once across restarts, including late arrivals.

    ``read_node`` is called for each batch. It returns the lookup tables and all outputs received
    so far, which are used to backfill newly discovered contracts. A transaction should arrive
    before its outputs, since its height is part of the log key. ``after_batch`` runs after each
    batch, for example to republish views. Each batch uses the indexer's current rules.
    """

    def index_batch(batch_df: DataFrame, _: int) -> None:
        indexer.index_arrivals(batch_df, read_node())
        if after_batch:
            after_batch()

    return for_each_batch(outputs, index_batch, checkpoint_dir, interval)
