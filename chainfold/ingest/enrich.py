"""Flatten outputs into logs and enrich each log with its transaction, height and timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal
from chainfold.functions.times import parse_timestamp
from chainfold.operators.grouping import aggregate, first_per_key
from chainfold.operators.intervals import min_over_covering_intervals
from chainfold.operators.joins import lookup, lookup_nullable_keys
from chainfold.sources.node import VALID_OUTPUT_FILTER, NodeTables
from chainfold.storage.scratch import Scratch

OUTPUT_ORDER = ("output_height", "output_id", "result_pos", "log_pos")
LOG_KEY_COLUMNS = ("contract_id", "block_height", "tx_hash", "log")


def transaction_id(input_expr: str) -> str:
    """Return SQL for an input's transaction id, which is the text before its first dash."""
    return f"substring_index({input_expr}, '-', 1)"


def explode_output_logs(outputs: DataFrame) -> DataFrame:
    """Explode valid outputs, including failed calls, to one row per log, keeping other columns.

    ``tx_hash`` is the input of the log's result, or the output's id if there is none.
    """
    results = outputs.filter(VALID_OUTPUT_FILTER).selectExpr(
        "* EXCEPT (id, block_height, results)",
        "id AS output_id",
        "block_height AS output_height",
        "posexplode(results.logs) AS (result_pos, logs)",
    )
    results = results.selectExpr(
        "* EXCEPT (inputs)",
        "coalesce(get(inputs, result_pos), output_id) AS tx_hash",
        f"{transaction_id('get(inputs, result_pos)')} AS tx_id",
    )
    logs = results.selectExpr("* EXCEPT (logs)", "posexplode(logs) AS (log_pos, log)")
    return logs.filter("log IS NOT NULL")


def resolve_heights(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``block_height``: the transaction's inclusion height, defaulting to the output height."""
    tx_heights = transactions.selectExpr("id AS tx_id", "anchr_height").distinct()
    return lookup_nullable_keys(logs, tx_heights, ["tx_id"], "output_id").selectExpr(
        "* EXCEPT (tx_id, anchr_height)",
        "coalesce(anchr_height, output_height) AS block_height",
        "nvl2(anchr_height, 'transaction', 'output') AS height_source",
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate by contract, height, transaction and text, keeping the first in output order."""
    return first_per_key(logs, LOG_KEY_COLUMNS, OUTPUT_ORDER)


def resolve_times(
    logs: DataFrame,
    node: NodeTables,
    fallback_time: datetime,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``ts``: the earliest time of the block, else of a covering range, else ``fallback_time``.

    If ``scratch`` is given, the block times are staged. Spark then knows their size up front and
    avoids shuffling the logs if the times are small enough to broadcast.
    """
    times = scratch.stage(_block_times(node)) if scratch else _block_times(node)
    return lookup(logs, times, ["block_height"]).selectExpr(
        "* EXCEPT (found)",
        f"coalesce(found.ts, {literal(fallback_time)}) AS ts",
        "coalesce(found.source, 'clock') AS time_source",
    )


def _block_times(node: NodeTables) -> DataFrame:
    """Return the timestamp, in the ``found`` struct, for each height that a log can resolve to.

    The heights come from two single-column scans, which avoids resolving the logs twice.
    """
    heights = (
        node.outputs.selectExpr("block_height AS point")
        .union(node.transactions.selectExpr("anchr_height"))
        .distinct()
    )
    ranges = node.ranges.selectExpr(
        "start_block AS low", "end_block AS high", f"{parse_timestamp('ts')} AS value"
    )
    block_times = node.blocks.selectExpr(
        "block.block_number AS block_height",
        "1 AS preference",
        f"{parse_timestamp('block.timestamp')} AS ts",
        "'block' AS source",
    )
    range_times = min_over_covering_intervals(heights, ranges).selectExpr(
        "point", "2", "value", "'range'"
    )
    times = block_times.union(range_times).filter("ts IS NOT NULL")
    return aggregate(
        times, ["block_height"], "min(struct(preference, ts, source)) AS found"
    )
