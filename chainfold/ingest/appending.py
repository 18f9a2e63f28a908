"""Idempotent appends of logs and events to a store.

Each table is deduplicated against its own rows. New events are never inferred from the new rows in
the raw log table, because a log can be stored long before a rule decodes it.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from chainfold.functions.documents import exceeds_parser_limits
from chainfold.functions.sql import literal, is_in, quoted
from chainfold.functions.text import EVENT_HASH
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.enrich import LOG_KEY_COLUMNS
from chainfold.operators.bitmaps import apply_bloom_filter, split_by_membership
from chainfold.operators.grouping import aggregate, first_per_key
from chainfold.operators.joins import lookup
from chainfold.operators.numbering import NumberedSubset, NumberedRows, with_positions
from chainfold.session import run_concurrently
from chainfold.storage.scratch import ZSTD_OPTIONS, Scratch
from chainfold.storage.store import (
    QUARANTINE,
    RAW_LOGS,
    STORED_COLUMN_NAMES,
    HeightRanges,
    Store,
)

# Sentinel targets for logs that are not written to an event table. Neither is a valid table name.
_UNMAPPED = "(unmapped)"
_REJECTED = "(rejected)"

# Placeholder in the quarantine's ``bad_columns`` for a log that could not be parsed for routing.
PARSER_LIMIT_EXCEEDED = "(too deep or too long for the JSON parser)"

# Small Parquet pages let a scan of one table's decoded logs skip nearly all rows of other tables.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}


@dataclass(frozen=True)
class AppendResult:
    """Counts of the rows a batch appended and of its unmapped and rejected logs."""

    contracts: int = 0
    logs: int = 0
    events: dict[str, int] = field(default_factory=dict)
    unmapped: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class DecodedLogs:
    """At most ``count`` staged logs, each with a ``target``, a ``position`` and decoded slots."""

    rows: DataFrame
    count: int

    def events(self, tables: Iterable[str]) -> DataFrame:
        """Return the events of the given tables, keeping the lowest ``log_id`` per event hash."""
        accepted = self.rows.filter(is_in("target", tables))
        return first_per_key(accepted, ["event_hash", "event_table"], ["log_id"])


def decode_logs(
    decoder: Decoder, logs: DataFrame, scratch: Scratch, *extra_columns: str
) -> DecodedLogs:
    """Order logs before decoding widens them, then decode and stage them with ``extra_columns``."""
    routed = decoder.route(logs.repartitionByRange("log_id"))
    quarantine_expr = f"if(event_table IS NULL, {exceeds_parser_limits('log')}, rejected) AS set_aside"
    decoded = (
        decoder.decode(routed)
        .selectExpr("*", quarantine_expr)
        .selectExpr(
            "log_id",
            "contract_id",
            "block_height",
            "tx_hash",
            "ts",
            (
                "output_id"
                if "output_id" in logs.columns
                else "CAST(NULL AS string) AS output_id"
            ),
            "rule_no",
            "event_table",
            "event_hash",
            *(slot.name for slot in decoder.slots),
            f"if(set_aside, '{_REJECTED}', coalesce(event_table, '{_UNMAPPED}')) AS target",
            "if(rejected OR event_table IS NULL, log_id, NULL) AS _kept_apart",
            f"{decoder.bad_columns()} AS bad_columns",
            "if(set_aside, log, NULL) AS log",
            *extra_columns,
        )
    )
    decoded, metrics = scratch.with_options(
        ZSTD_OPTIONS | _SMALL_PAGE_OPTIONS
    ).stage_measured(with_positions(decoded, "target", ["log_id"]))
    return DecodedLogs(decoded, metrics["count"])


class NewEvents:
    """Events that are not yet in the store, decoded once, numbered and ready to append.

    Logs need ``log_id``, ``ts`` and the decoder's input columns. If ``heights`` is given, only
    those heights are checked for existing events. The store should be a transaction, so that the
    check still holds when the events are committed.

    The logs may already have been decoded by an equivalent decoder. Only the hashes and positions
    of the decoded rows are shuffled.
    """

    def __init__(
        self,
        store: Store,
        decoder: Decoder,
        logs: DataFrame | DecodedLogs,
        scratch: Scratch,
        heights: HeightRanges | None = None,
    ):
        self._store = store
        self._decoder = decoder
        self._heights = heights
        scratch = scratch.with_options(ZSTD_OPTIONS)
        if not isinstance(logs, DecodedLogs):
            logs = decode_logs(decoder, logs, scratch)
        decoded = logs.rows
        stored = store.envelopes(decoder.tables, heights).selectExpr(
            "event_table AS target", "indexer_log_hash AS event_hash"
        )
        if heights is not None:
            stored = apply_bloom_filter(stored, decoded, ["event_hash"], logs.count)
        self._numbered = NumberedSubset(
            decoded, _find_missing_events(decoded, stored), "target", scratch
        )

    def rows(self) -> DataFrame:
        """Return the new events of all tables, with their values in the decoder's slots."""
        return self._numbered.all().filter("target = event_table")

    def append(self) -> AppendResult:
        """Append the new events to their tables and quarantine the rejected logs."""
        counts = dict(self._numbered.counts)
        unmapped_count = counts.pop(_UNMAPPED, 0)
        rejected_count = counts.pop(_REJECTED, 0)
        last_ids = self._store.reserve_ids(counts)
        tables_by_size = sorted(counts, key=counts.get, reverse=True)
        writes = [
            partial(self._append_table, table, last_ids[table])
            for table in tables_by_size
        ]
        if rejected_count:
            reasons_expr = f"coalesce(bad_columns, array({literal(PARSER_LIMIT_EXCEEDED)})) AS bad_columns"
            rejected_logs = self._numbered.of(_REJECTED).selectExpr(
                "* EXCEPT (bad_columns)", reasons_expr
            )
            writes.insert(
                0, partial(quarantine, self._store, rejected_logs, self._heights)
            )
        run_concurrently(self._store.spark, writes)
        return AppendResult(
            events=counts, unmapped=unmapped_count, rejected=rejected_count
        )

    def _append_table(self, table: str, last_id: int) -> None:
        events = self._numbered.of(table).selectExpr(
            f"{last_id} + ordinal AS indexer_id",
            *(
                f"{attribute} AS {column}"
                for attribute, column in STORED_COLUMN_NAMES.items()
            ),
            *(
                f"{expr} AS {quoted(name)}"
                for name, expr in self._decoder.columns(table).items()
            ),
        )
        self._store.append(table, events)


def _find_missing_events(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``target`` and first ``position`` of each decoded event that is not yet stored."""
    key_exprs = ("target", "unhex(event_hash) AS digest")
    occurrences = decoded.selectExpr(*key_exprs, "_kept_apart", "position")
    # A stored hash that is null or not lowercase hex cannot match any event.
    stored = stored.filter("event_hash = lower(hex(unhex(event_hash)))")
    occurrences = occurrences.union(stored.selectExpr(*key_exprs, "NULL", "-1"))
    first_positions = aggregate(
        occurrences, ["target", "digest", "_kept_apart"], "min(position) AS position"
    )
    return first_positions.filter("position >= 0")


def quarantine(
    store: Store, rejected_logs: DataFrame, heights: HeightRanges | None = None
) -> None:
    """Quarantine rejected logs with ``bad_columns`` as the reason, skipping any already there."""
    quarantined_ids = store.read(QUARANTINE, heights).selectExpr("log_id")
    store.append(
        QUARANTINE, lookup(rejected_logs, quarantined_ids, ["log_id"], "left_anti")
    )


def append_logs(
    store: Store,
    decoder: Decoder,
    logs: DataFrame,
    order: Sequence[str],
    scratch: Scratch,
) -> AppendResult:
    """Append a batch of logs and their events within a store transaction.

    The logs must be deduplicated, timestamped and from tracked contracts. New logs get ids in the
    given order, above all existing ids. Store reads are pruned to the batch's height ranges.
    """
    numbered = NumberedRows(logs, order, scratch.with_options(ZSTD_OPTIONS))
    if not numbered.total:
        return AppendResult()
    batch = numbered.all()
    heights, stored_ids, stored_count = None, None, 0
    if store.filled([RAW_LOGS]):
        heights = store.heights_of(batch)
        raw_logs = store.read(RAW_LOGS, heights)
        stored_ids, stored_count = _lookup_stored_ids(
            raw_logs, batch, numbered.total, scratch
        )

    new_count = numbered.total - stored_count
    last_id = (
        store.reserve_ids({RAW_LOGS: numbered.total})[RAW_LOGS] if new_count else 0
    )
    existing_logs, new_logs = (
        split_by_membership(batch, stored_ids, "ordinal", scratch)
        if stored_count
        else (None, batch)
    )
    batch = new_logs.selectExpr("* EXCEPT (ordinal)", f"{last_id} + ordinal AS log_id")
    new_raw_logs = batch.selectExpr(
        "*", "log_id AS id", "contract_id AS contract_address", "md5(log) AS log_hash"
    )
    if stored_count:
        existing_logs = lookup(existing_logs, stored_ids, ["ordinal"]).drop("ordinal")
        batch = batch.unionByName(
            existing_logs.withColumnRenamed("stored_id", "log_id")
        )
    tasks = [partial(NewEvents, store, decoder, batch, scratch, heights)]
    if new_count:
        tasks.append(partial(store.append, RAW_LOGS, new_raw_logs))
    events = run_concurrently(store.spark, tasks)[0]
    return replace(events.append(), logs=new_count)


def _lookup_stored_ids(
    raw_logs: DataFrame, batch: DataFrame, count: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the ``stored_id`` of each already stored ``ordinal`` in the batch, and their count.

    Stored logs are Bloom-filtered during the scan, then joined to the batch's ``count`` logs on a
    SHA-256 digest. Key values are length-prefixed before hashing to keep their boundaries distinct.
    """
    stored = raw_logs.selectExpr(
        "id AS stored_id",
        "contract_address AS contract_id",
        "block_height",
        "tx_hash",
        "log",
    )
    key_exprs = (
        f"octet_length(string({name})) || ':' || string({name})"
        for name in LOG_KEY_COLUMNS
    )
    # explode() stops the join's null check from being pushed down and hashing unfiltered logs.
    digest_expr = (
        f"explode(array(unhex(sha2({' || '.join(key_exprs)}, 256)))) AS digest"
    )
    stored = apply_bloom_filter(stored, batch, LOG_KEY_COLUMNS, count).selectExpr(
        "stored_id", digest_expr
    )
    matches = lookup(
        stored, batch.selectExpr("ordinal", digest_expr), ["digest"], "inner"
    )
    min_ids = aggregate(matches, ["ordinal"], "min(stored_id) AS stored_id")
    stored_ids, metrics = scratch.stage_measured(min_ids)
    return stored_ids, metrics["count"]
