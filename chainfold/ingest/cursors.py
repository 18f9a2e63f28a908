"""Per-contract indexing cursors, checkpointed by polls or derived from the stored raw logs."""

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal
from chainfold.ingest.enrich import OUTPUT_ORDER, explode_output_logs
from chainfold.ingest.routing import start_height, with_tracking
from chainfold.operators.constants import listed, empty_dataframe
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import lookup, with_event_aggregates
from chainfold.rules import RuleSet
from chainfold.sources.node import (
    VALID_OUTPUT_FILTER,
    prune_outputs_by_height,
    filter_outputs_with_logs,
)
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, Store

ABOVE_START = "block_height > start_height"

_CONTRACT_KEY = ["contract_address AS contract_id"]
_CURSOR_EXPR = "max(block_height) AS cursor_height"

# Checksum over a set of outputs that strictly increases with each added output.
_CHECKSUM_EXPR = f"sum(pmod(xxhash64(block_height), {2**20}) + 1)"


class Poll:
    """An incremental read of a node's outputs, resuming from the progress in the store's reports.

    The ``cursors`` table holds each contract's ``cursor_height``, initially the maximum height of
    its stored logs. The ``polls`` table records what each poll read per contract. Both are
    committed atomically with the discovery watermark, after all of the poll's other writes.

    The cursors and watermark only advance to outputs with logs. Checksums of the outputs left above
    them are saved in the ``silent`` table and alongside the watermark. Two narrow columns are thus
    enough to locate new or late-arriving outputs, and nested logs are read only at those heights.
    """

    def __init__(self, store: Store, rules: RuleSet, outputs: DataFrame):
        self._saved = store.reports
        self._rules = rules
        self._outputs = outputs.filter(VALID_OUTPUT_FILTER)
        self._templates = [
            [rule.log_type, rule.parse_mode, rule.token_delimiter]
            for rule in rules
            if rule.discovers
        ]
        progress = self._saved.progress
        discovery_state = (
            progress if progress.get("templates") == self._templates else {}
        )
        self._mark = discovery_state.get("discovery_mark")
        self._above_mark = discovery_state.get("above_mark")
        self._above_cursors: DataFrame | None = None
        if not self._saved.folders("cursors"):
            self._saved.publish("cursors", get_max_heights(store.read(RAW_LOGS)))

    def unsearched(self) -> DataFrame:
        """Return the outputs with logs above the discovery watermark, and advance it past them."""
        if self._checksum_above_mark() == self._above_mark:
            return self._outputs.filter("false")
        outputs = filter_outputs_with_logs(self._outputs, self._mark)
        watermark_expr = f"coalesce(max(block_height), {literal(self._mark)})"
        (self._mark,) = outputs.selectExpr(watermark_expr).first()
        self._above_mark = self._checksum_above_mark()
        return outputs

    def unread(self, registry: DataFrame, scratch: Scratch) -> DataFrame | None:
        """Return outputs with logs above ``from_height``, their contract's cursor or start height.

        Return None if no output has arrived above those heights since the last poll.
        """
        checkpoints = (
            self._saved.read(t) for t in ("cursors", "silent") if self._saved.folders(t)
        )
        empty_checksums = empty_dataframe(
            registry.sparkSession, {"silent_to": "bigint", "checksum": "bigint"}
        )
        contracts = _join_tracked_contracts(
            self._rules, registry, empty_checksums, *checkpoints
        ).selectExpr("*", "greatest(cursor_height, start_height) AS from_height")
        contracts, metrics = scratch.stage_measured(contracts, least="min(from_height)")

        def filter_above_cursors(outputs: DataFrame, *extra_columns: str) -> DataFrame:
            cursors = contracts.select("contract_id", "from_height", *extra_columns)
            tracked = lookup(outputs, cursors, ["contract_id"], "inner")
            return tracked.filter("block_height > from_height")

        recent_outputs = self._outputs.filter(
            f"block_height > {literal(metrics['least'])}"
        )
        group_keys = [
            "contract_id",
            "block_height",
            "block_height <= silent_to AS examined",
            "checksum",
        ]
        heights = filter_above_cursors(recent_outputs, "silent_to", "checksum")
        heights = scratch.stage(
            aggregate(heights, group_keys, f"{_CHECKSUM_EXPR} AS share")
        )
        unchanged_expr = "sum(share) = max(checksum) AS same"
        compared = with_event_aggregates(
            heights, heights.filter("examined"), "contract_id", unchanged_expr, hot=True
        )
        outputs = prune_outputs_by_height(
            self._outputs, compared.filter("(examined AND same) IS NOT TRUE")
        )
        if outputs is None:
            return None
        self._above_cursors = heights
        return filter_above_cursors(
            filter_outputs_with_logs(outputs, None), "discover_event"
        )

    def advance(self, read_stats: DataFrame) -> None:
        """Commit the poll, given one row with the ``next_height`` of each contract it read."""
        reports, watermark = self._saved, self._mark
        poll_no = reports.progress.get("polls", 0) + 1
        poll_exprs = (
            f"{poll_no} AS poll_no",
            "*",
            f"bigint({literal(watermark)}) AS discovery_mark",
        )
        poll_parts, checkpoint_parts = [], []
        if self._above_cursors is not None or not reports.folders("polls"):
            poll_parts.append(
                reports.write("polls", read_stats.selectExpr(*poll_exprs))
            )
        if self._above_cursors is not None:
            new_cursors = reports.read_part(*poll_parts).selectExpr(
                "contract_id", "next_height cursor_height"
            )
            heights = lookup(self._above_cursors, new_cursors, ["contract_id"])
            checksums = aggregate(
                heights.filter("(block_height <= cursor_height) IS NOT TRUE"),
                ["contract_id"],
                "max(block_height) AS silent_to",
                "sum(share) AS checksum",
            )
            tables = {
                "cursors": outer_join_by_contract(reports.read("cursors"), new_cursors),
                "silent": checksums,
            }
            checkpoint_parts = [reports.write(name, df) for name, df in tables.items()]
        discovery_state = {"discovery_mark": watermark, "above_mark": self._above_mark}
        reports.commit(
            checkpoint_parts,
            poll_parts,
            polls=poll_no,
            templates=self._templates,
            **discovery_state,
        )

    def _checksum_above_mark(self) -> int | None:
        predicate = "true" if self._mark is None else f"block_height > {self._mark}"
        return self._outputs.filter(predicate).selectExpr(_CHECKSUM_EXPR).first()[0]


def get_max_heights(raw_logs: DataFrame) -> DataFrame:
    """Return each contract's maximum height in a raw log table as ``cursor_height``."""
    return aggregate(raw_logs, _CONTRACT_KEY, _CURSOR_EXPR)


def refresh_max_heights(store: Store) -> DataFrame:
    """Incrementally update and return the ``get_max_heights`` result in the store's reports."""
    reports, table = store.reports, "newest_heights"
    last_id = reports.progress.get("last_log_id")
    logs = (
        store.read(RAW_LOGS)
        if last_id is None
        else store.read_ids(RAW_LOGS, last_id + 1)
    )
    saved_heights = [reports.read(table)] if reports.folders(table) else []
    new_heights = logs.selectExpr(
        *_CONTRACT_KEY, "block_height AS cursor_height", "id AS last_id"
    )
    part = reports.write(
        table,
        outer_join_by_contract(new_heights, *saved_heights),
        last_id="max(last_id)",
    )
    reports.commit([part], last_log_id=part.measures["last_id"])
    return reports.read_part(part)


def with_tracking_and_cursors(
    df: DataFrame, rules: RuleSet, registry: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Apply ``with_tracking``, adding ``cursor_height`` (max stored height) in the same join."""
    cursors = get_max_heights(raw_logs)
    contracts = outer_join_by_contract(
        registry.selectExpr("contract_id", "discover_event"), cursors
    )
    return with_tracking(df, rules, contracts, "cursor_height")


def filter_tracked_outputs(
    outputs: DataFrame,
    rules: RuleSet,
    registry: DataFrame,
    beyond: DataFrame | None = None,
) -> DataFrame:
    """Return the outputs of tracked contracts that are strictly above their start height.

    If the raw log table ``beyond`` is given, they must also exceed their contract's maximum there.
    """
    if beyond is None:
        return with_tracking(outputs, rules, registry).filter(ABOVE_START)
    unread_filter = f"{ABOVE_START} AND (block_height > cursor_height) IS NOT FALSE"
    return with_tracking_and_cursors(outputs, rules, registry, beyond).filter(
        unread_filter
    )


def poll_progress(
    outputs: DataFrame,
    rules: RuleSet,
    registry: DataFrame,
    logs_before: DataFrame,
    logs_after: DataFrame,
) -> DataFrame:
    """Report a poll's resume height, logs read and added, and next height per tracked contract.

    ``logs_before`` and ``logs_after`` are snapshots of the raw log table before and after the poll.
    """
    polled_logs = explode_output_logs(
        filter_tracked_outputs(outputs, rules, registry, beyond=logs_before)
    )
    contracts = _join_tracked_contracts(
        rules,
        registry,
        aggregate(logs_before, _CONTRACT_KEY, _CURSOR_EXPR, "count(*) AS logs_before"),
        aggregate(logs_after, _CONTRACT_KEY, "count(*) AS total_logs"),
        aggregate(
            polled_logs.selectExpr("contract_id", *OUTPUT_ORDER).distinct(),
            ["contract_id"],
            "count(*) AS logs_read",
            "max(output_height) AS last_read",
        ),
    ).fillna(0, ["logs_before", "total_logs", "logs_read"])
    return contracts.selectExpr(
        "contract_id",
        "greatest(cursor_height, start_height) AS resume_height",
        "logs_read",
        "total_logs - logs_before AS logs_added",
        "total_logs",
        "greatest(last_read, cursor_height, start_height) AS next_height",
    )


def outer_join_by_contract(*dfs: DataFrame) -> DataFrame:
    """Full outer join on ``contract_id`` in one shuffle, keeping the maximum of each column."""
    combined = union_by_name(*dfs)
    max_exprs = (
        f"max({name}) AS {name}" for name in combined.columns if name != "contract_id"
    )
    return aggregate(combined, ["contract_id"], *max_exprs)


def _join_tracked_contracts(
    rules: RuleSet, registry: DataFrame, *dfs: DataFrame
) -> DataFrame:
    """Return each tracked contract with its ``start_height`` and its columns from ``dfs``."""
    addresses = sorted({rule.address for rule in rules if rule.address})
    contracts = outer_join_by_contract(
        registry.selectExpr("contract_id", "discover_event"),
        listed(registry.sparkSession, "contract_id", addresses),
        *dfs,
    )
    tracked = contracts.selectExpr("*", f"{start_height(rules)} AS start_height")
    return tracked.filter("start_height IS NOT NULL")
