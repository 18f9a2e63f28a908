"""What a view can read, and the register of all views."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import wraps
from typing import Self

from pyspark.sql import DataFrame

from chainfold.functions.times import timestamp_or_now
from chainfold.operators.rollups import Rollup
from chainfold.operators.spans import Trailing
from chainfold.operators.summaries import Summary
from chainfold.plans.events import EventSource, StoredEvents, TablesFrom, as_events
from chainfold.plans.timings import TimeDependency
from chainfold.rules import RuleSet
from chainfold.storage.store import Store

View = Callable[["Catalog"], DataFrame]

VIEWS: dict[str, View] = {}
TRAILING_VIEWS: dict[str, Callable[["Catalog"], Trailing]] = {}
SUMMARY_VIEWS: dict[str, Callable[["Catalog"], Summary]] = {}
ROLLUP_VIEWS: dict[str, Callable[["Catalog"], Rollup]] = {}


@dataclass(frozen=True)
class Catalog:
    """Event tables and settings, ``as_of`` one moment or else as of when a view is read.

    ``table`` reads the indexer's other tables by name. ``nft_since`` hides NFT collections that
    were initialised earlier. ``stored_names`` says which event tables ``table`` also offers in
    stored form. ``resolver`` decides what a view gets when it calls another one. A catalog with
    ``timings`` only serves to collect there how views depend on the time.
    """

    source: EventSource
    table: Callable[[str], DataFrame]
    as_of: datetime | None
    nft_since: datetime | None = None
    stored_names: Mapping[str, str] = field(default_factory=dict)
    resolver: Callable[[View, "Catalog"], DataFrame] | None = None
    timings: set[TimeDependency] | None = None

    @property
    def rules(self) -> RuleSet:
        """The rules that define the event tables."""
        return self.source.rules

    def now(self, timing: TimeDependency) -> str:
        """The time as SQL, for a view that depends on it only as the ``timing`` says."""
        if self.timings is None:
            return timestamp_or_now(self.as_of)
        self.timings.add(timing)
        return "CAST(NULL AS timestamp)"

    def events(self, *tables: str) -> DataFrame:
        """The events of one or more tables, told apart by ``event_table``."""
        return self.source.stack(*tables)

    def sharing(self, *tables: str) -> Self:
        """The catalog for a view that reads these event tables, and no others, in several places.

        Where events are decoded from raw logs, all those reads then share one pass over the logs.
        """
        return replace(self, source=self.source.sharing(*tables))

    def as_stored(self, table: str) -> DataFrame:
        """An event table with the stale and hand-made rows that its logs alone would not give."""
        if table in self.stored_names:
            return as_events(self.table(self.stored_names[table]), table)
        return self.events(table)


def catalog_from_store(
    store: Store | TablesFrom,
    rules: RuleSet,
    as_of: datetime | None = None,
    nft_since: datetime | None = None,
) -> Catalog:
    """A catalog over the tables of a store."""
    return Catalog(StoredEvents(store, rules), store.read, as_of, nft_since)


def view(build: View) -> View:
    """Register a function of a catalog as a view under its own name."""

    @wraps(build)
    def resolved(catalog: Catalog) -> DataFrame:
        return catalog.resolver(build, catalog) if catalog.resolver else build(catalog)

    VIEWS[build.__name__] = resolved
    return resolved


def summary_view(describe: Callable[[Catalog], Summary]) -> View:
    """Register a view of a summary, which can be computed at once or be added to."""
    SUMMARY_VIEWS[describe.__name__] = describe
    return view(wraps(describe)(lambda catalog: describe(catalog).view()))


def rollup_view(describe: Callable[[Catalog], Rollup]) -> View:
    """Register totals over details, which can be computed at once or follow their changes."""
    ROLLUP_VIEWS[describe.__name__] = describe
    return view(wraps(describe)(lambda catalog: describe(catalog).view()))


def trailing_view(describe: Callable[[Catalog], Trailing]) -> View:
    """Register totals over trailing spans, which can be computed at once or be kept current."""
    TRAILING_VIEWS[describe.__name__] = describe
    return view(wraps(describe)(lambda catalog: describe(catalog).at(catalog.as_of)))
