"""Helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process a micro-batch every ``interval``; if omitted, process available data and stop.

    Progress is saved in ``checkpoint_dir``. The last batch may be replayed after a restart.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def for_each_trigger(
    spark: SparkSession,
    callback: Callable[[], object],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``callback``, which reads its own input, every ``interval`` (or once if omitted)."""
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        rate_reader.load(), lambda *_: callback(), checkpoint_dir, interval
    )
