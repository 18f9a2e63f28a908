"""Ingest a push feed with one flat log per frame."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainfold.functions.documents import json_source, json_string, with_parsed_json
from chainfold.functions.numbers import to_bigint
from chainfold.functions.times import parse_timestamp
from chainfold.ingest.appending import append_logs
from chainfold.ingest.enrich import LOG_KEY_COLUMNS
from chainfold.ingest.events import FROM_START
from chainfold.ingest.indexer import Indexer
from chainfold.ingest.routing import with_tracking
from chainfold.operators.grouping import first_per_key
from chainfold.storage.commits import retried
from chainfold.storage.store import REGISTRY
from chainfold.streaming.queries import for_each_batch

logger = logging.getLogger(__name__)

FRAME_FAULTS_TABLE = "frame_faults"

_EVENT_PATH = ("payload", "data", "logs")
_IS_FAULT = "kind IN ('error', 'unreadable')"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse frames into log columns and a ``kind``: 'log', 'control', 'empty', 'error' or 'unreadable'.

    Keep-alives and other non-data frames are 'control'. Only faults retain the raw ``frame``.
    """

    def extract_string(key: str) -> str:
        return json_string("document", [*_EVENT_PATH, key])

    def extract_json(*keys: str) -> str:
        return json_source("document", [*_EVENT_PATH, *keys])

    parsed_df = with_parsed_json(frames, "frame", "document").selectExpr(
        "frame_no",
        "frame",
        "document",
        f"{json_string('document', ['type'])} AS frame_type",
        f"{extract_string('contractAddress')} AS contract_id",
        f"{extract_json('blockHeight')} AS height_text",
        f"{extract_string('timestamp')} AS time_text",
        f"coalesce({extract_string('txHash')}, nvl2({extract_json('txHash')}, NULL, '')) AS tx_hash",
        f"coalesce({extract_string('log')}, nvl2({extract_json('log')}, NULL, '')) AS log",
    )
    parsed_df = parsed_df.selectExpr(
        "*",
        f"{to_bigint('height_text')} AS block_height",
        f"{parse_timestamp('time_text')} AS ts",
    )
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in (*LOG_KEY_COLUMNS, "ts")
    )
    return parsed_df.selectExpr(
        "frame_no",
        *LOG_KEY_COLUMNS,
        "ts",
        f"""CASE WHEN frame_type IS NULL THEN 'unreadable'
                 WHEN frame_type = 'error' THEN 'error'
                 WHEN frame_type <> 'data' THEN 'control'
                 WHEN {is_complete} THEN 'log'
                 WHEN coalesce({extract_json()}, '{{}}') = '{{}}' THEN 'empty'
                 ELSE 'unreadable' END AS kind""",
        f"if({_IS_FAULT}, frame, NULL) AS frame",
    )


def stream_frames(
    frames: DataFrame,
    indexer: Indexer,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append logs of tracked contracts from a frame stream, keeping the first frame per log.

    Error and unreadable frames are written to the ``frame_faults`` table in the store's reports.
    """
    reports = indexer.store.reports

    @retried
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with indexer.writing() as (store, scratch):
            parsed_df, stats = scratch.stage_measured(
                parse_frames(batch_df), faults=f"count_if({_IS_FAULT})"
            )
            if stats["faults"] and batch_id != reports.progress.get(checkpoint_dir):
                logger.warning(
                    "%d of %d frames are faulty", stats["faults"], stats["count"]
                )
                faults = parsed_df.filter(_IS_FAULT).selectExpr(
                    "frame_no", "kind", "frame"
                )
                reports.commit(
                    extend=[reports.write(FRAME_FAULTS_TABLE, faults)],
                    **{checkpoint_dir: batch_id},
                )
            logs = parsed_df.filter("kind = 'log'").drop("kind", "frame")
            logs = with_tracking(logs, indexer.rules, store.read(REGISTRY)).filter(
                FROM_START
            )
            logs = first_per_key(logs, LOG_KEY_COLUMNS, ["frame_no"])
            append_logs(store, indexer.decoder, logs, ["frame_no"], scratch)

    return for_each_batch(frames, ingest_batch, checkpoint_dir, interval)
