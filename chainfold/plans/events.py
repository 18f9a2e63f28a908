"""Event sources with a common interface, so that one view definition works with all of them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cache
from typing import override

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal, is_in, quoted
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import FROM_START, prepare_stored_logs
from chainfold.ingest.routing import competing_rules
from chainfold.operators.grouping import in_event_tables, union_by_name
from chainfold.rules import RuleSet
from chainfold.sources.schemas import ENVELOPE_COLUMNS
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import STORED_COLUMN_NAMES, Store

# Columns common to all events, in addition to each table's data columns.
EVENT_ATTRIBUTES = (
    "event_table",
    "log_id",
    "event_hash",
    "contract_id",
    "block_height",
    "tx_hash",
    "ts",
)


class EventSource(ABC):
    """Provides access by name to the event tables defined by ``rules``.

    If ``is_columnar`` is true, reads scan only the required columns and row groups.
    """

    rules: RuleSet
    is_columnar = False

    @abstractmethod
    def stack(self, *tables: str) -> DataFrame:
        """Union the given event tables, filling missing columns with null.

        Data columns whose names collide with ``EVENT_ATTRIBUTES`` are prefixed with ``data_``.
        """

    def sharing(self, *tables: str) -> "EventSource":
        """Return a source optimized for a single query that reads these tables repeatedly."""
        return self

    def named(self, table: str) -> DataFrame:
        """Return a table as exposed to SQL: its events, plus envelope columns if available."""
        return self.stack(table)


@dataclass(frozen=True)
class TablesFrom:
    """Adapts a function that reads stored tables by name for use in place of a store."""

    read: Callable[[str], DataFrame]


class StoredEvents(EventSource):
    """Reads event tables from a store, pinning each to its version at the first read."""

    is_columnar = True

    def __init__(self, store: Store | TablesFrom, rules: RuleSet):
        self.rules = rules
        self._stored = cache(store.read)
        self._read = cache(lambda table: as_events(self._stored(table), table))

    @override
    def stack(self, *tables: str) -> DataFrame:
        self.rules.require(tables)
        return union_by_name(*map(self._read, tables))

    @override
    def named(self, table: str) -> DataFrame:
        return as_events(self._stored(table), table, envelope=True)


class LogEvents(EventSource):
    """Decodes events from raw logs on read, with one scan per query."""

    def __init__(
        self,
        raw_logs: DataFrame,
        rules: RuleSet,
        read_registry: Callable[[], DataFrame],
    ):
        self._raw_logs = raw_logs
        self.rules = rules
        self._read_registry = read_registry

    @override
    def stack(self, *tables: str) -> DataFrame:
        decoder = Decoder(self.rules, tables)
        return _select_event_columns(
            decoder.events(self._logs(decoder)), decoder.columns(*tables)
        )

    @override
    def sharing(self, *tables: str) -> EventSource:
        decoder = Decoder(self.rules, tables)
        return _DecodedEvents(
            decoder.shared_events(self._logs(decoder)), decoder, self.rules
        )

    def staged(self, scratch: Scratch) -> EventSource:
        """Decode all tables once and stage them in scratch space for reuse across queries."""
        decoder = Decoder(self.rules)
        slot_names = (slot.name for slot in decoder.slots)
        events = decoder.events(self._logs(decoder)).selectExpr(
            *EVENT_ATTRIBUTES, *slot_names
        )
        rebalanced = events.hint("rebalance", "event_table")
        return _DecodedEvents(
            scratch.stage(rebalanced, "event_table"), decoder, self.rules
        )

    def _logs(self, decoder: Decoder) -> DataFrame:
        registry = None
        if needs_registry(self.rules, decoder.tables):
            registry = self._read_registry()
        elif addresses := _contracts_with_template_start(self.rules, decoder.tables):
            registry = self._read_registry().filter(is_in("contract_id", addresses))
        return prepare_stored_logs(self._raw_logs, self.rules, registry).filter(
            FROM_START
        )


class _DecodedEvents(EventSource):
    """Wraps decoded events whose values are still in the decoder's slot columns."""

    def __init__(self, events: DataFrame, decoder: Decoder, rules: RuleSet):
        self._events = events
        self._decoder = decoder
        self.rules = rules

    @override
    def stack(self, *tables: str) -> DataFrame:
        return _select_event_columns(
            self._events.filter(in_event_tables(*tables)),
            self._decoder.columns(*tables),
        )


def needs_registry(rules: RuleSet, tables: Collection[str]) -> bool:
    """Return whether a template rule populates any of the tables or competes for their logs."""
    return any(rule.discover_event for rule in competing_rules(rules, tables).values())


def _contracts_with_template_start(
    rules: RuleSet, tables: Collection[str]
) -> list[str]:
    """Return the tables' static contracts whose start height changes if also registered."""
    addresses = {rule.address for rule in rules if rule.event_table in tables}
    template_starts, starts_by_address = set(), {}
    for rule in rules:
        start_height = rule.from_block_height or 0
        if rule.address in addresses:
            starts_by_address.setdefault(rule.address, template_starts - {start_height})
        if rule.discover_event:
            template_starts.add(start_height)
    return [
        address for address, other_starts in starts_by_address.items() if other_starts
    ]


def as_events(stored_df: DataFrame, table: str, envelope: bool = False) -> DataFrame:
    """Map a stored event table to the column names views use, optionally with its ``envelope``.

    Rows without a raw log ID fall back to ``indexer_id`` for ordering.
    """
    columns = stored_df.columns
    attribute_exprs = {
        **STORED_COLUMN_NAMES,
        "event_table": literal(table),
        "log_id": "indexer_id",
    }
    if STORED_COLUMN_NAMES["log_id"] in columns:
        attribute_exprs["log_id"] = (
            f"coalesce({STORED_COLUMN_NAMES['log_id']}, indexer_id)"
        )
    data_exprs = {
        name: quoted(name) for name in columns if not name.startswith("indexer_")
    }
    if envelope:
        data_exprs |= {name: name for name in ENVELOPE_COLUMNS}
    return _select_event_columns(stored_df, data_exprs, attribute_exprs)


def _select_event_columns(
    events: DataFrame,
    data_exprs: Mapping[str, str],
    attribute_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    return events.selectExpr(
        *(
            f"{attribute_exprs[name]} AS {name}" if attribute_exprs else name
            for name in EVENT_ATTRIBUTES
        ),
        *(
            f"{expr} AS {quoted(f'data_{name}' if name.lower() in EVENT_ATTRIBUTES else name)}"
            for name, expr in data_exprs.items()
        ),
    )
