"""Populate event tables from raw logs stored by another indexer."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainfold.ingest.appending import NewEvents
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import FROM_START, prepare_stored_logs
from chainfold.rules import RuleSet
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import REGISTRY, Store, atomic
from chainfold.streaming.queries import for_each_batch


def stream_events(
    raw_logs: DataFrame,
    store: Store,
    rules: RuleSet,
    checkpoint_dir: str,
    tables: Iterable[str] | None = None,
    interval: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Decode a raw log stream into ``tables`` (default: all) exactly once, including late events.

    Logs are deduplicated by event hash, keeping the lowest id from the earliest batch.
    """
    store.ensure_tables(rules.tables)
    decoder = Decoder(rules, tables)

    @atomic
    def append_events(store: Store, batch_df: DataFrame) -> None:
        with Scratch(store.spark) as scratch:
            logs = prepare_stored_logs(batch_df, rules, store.read(REGISTRY)).filter(
                FROM_START
            )
            logs, heights = store.stage_with_heights(decoder.candidates(logs), scratch)
            if heights:
                NewEvents(store, decoder, logs, scratch, heights).append()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_events(store, batch_df)
        after_batch()

    return for_each_batch(raw_logs, process_batch, checkpoint_dir, interval)
