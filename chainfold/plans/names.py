"""SQL names that follow a store's commits."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import cache, partial
from threading import Event, RLock, Thread
from weakref import WeakMethod

from pyspark.sql import DataFrame

from chainfold.plans.catalog import View, catalog_from_store
from chainfold.plans.events import TablesFrom, as_events
from chainfold.plans.user_views import SYSTEM_TABLES, validate_view_names, create_views
from chainfold.rules import NotConfigured, RuleSet
from chainfold.session import run_concurrently
from chainfold.storage.store import Store
from chainfold.views import VIEWS

logger = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 1.0


class Names:
    """Keeps all tables and views of a store readable by name in its session, until it is closed.

    A commit in this process shows before the write returns, and one in another process about a
    second later. Only the changed tables and the views that read them are planned again. An event
    table has its envelope beside the columns that views use. Without a ``clock``, a view takes the
    time at which it is read.
    """

    def __init__(
        self, store: Store, clock: datetime | None, nft_since: datetime | None
    ):
        self._store = store
        self._clock = clock
        self._nft_since = nft_since
        self._lock, self._closed = RLock(), Event()
        self._read_rules: Callable[[], RuleSet] | None = None
        self._rules = RuleSet([])
        self._user_views: set[str] = set()
        self._shown: dict[str, object] = {}
        self._tables_of: dict[str, set[str]] = {}
        store.on_commit(self.refresh)
        Thread(
            target=_watch, args=(WeakMethod(self.refresh), self._closed), daemon=True
        ).start()

    def define(
        self, read_rules: Callable[[], RuleSet], user_views: Mapping[str, str]
    ) -> None:
        """Define all names. Users' views are kept as SQL text, so they follow what they read."""
        with self._lock:
            validate_view_names(read_rules(), user_views)
            self._read_rules, self._user_views = read_rules, {
                *map(str.lower, user_views)
            }
            self.refresh()
            create_views(self._store.spark, user_views)

    def refresh(self) -> list[str]:
        """Catch up with the store now; returns the names that had to be planned again."""
        with self._lock:
            if self._closed.is_set() or not self._read_rules:
                return []
            store = self._store.snapshot()
            rules = self._read_rules()
            versions = {
                name: store.version(name)
                for name in (*SYSTEM_TABLES, *store.event_tables)
            }
            changed = {
                name for name in versions if versions[name] != self._shown.get(name)
            }
            new_rules = rules.rules != self._rules.rules
            views = [
                n for n in VIEWS if new_rules or changed & self._tables_of.get(n, set())
            ]
            stale = [
                n
                for n in (*sorted(changed), *views)
                if n.lower() not in self._user_views
            ]

            plans = run_concurrently(
                store.spark, map(self._planner(store, rules), stale)
            )
            for name, rows in zip(stale, plans):
                if rows is not None:
                    rows.createOrReplaceTempView(name)
            self._shown, self._rules = versions, rules
            return stale

    def close(self) -> None:
        """Stop following. The names keep showing what they show now."""
        self._closed.set()

    def _planner(
        self, store: Store, rules: RuleSet
    ) -> Callable[[str], Callable[[], DataFrame]]:
        """Plans each table and view once, noting which tables a view reads, also through others."""
        read_once = cache(store.read)

        @cache
        def planned(build: View) -> DataFrame:
            tables = set()

            def read(table: str) -> DataFrame:
                tables.add(table)
                return read_once(table)

            def resolve(other: View, _: object) -> DataFrame:
                rows = planned(other)
                tables.update(self._tables_of[other.__name__])
                return rows

            catalog = catalog_from_store(
                TablesFrom(read), rules, self._clock, self._nft_since
            )
            rows = build(replace(catalog, resolver=resolve))
            self._tables_of[build.__name__] = tables
            return rows

        def plan(name: str) -> DataFrame | None:
            if name in SYSTEM_TABLES:
                return read_once(name)
            if name in store.event_tables:
                return as_events(read_once(name), name, envelope=True)
            with suppress(NotConfigured):
                return planned(VIEWS[name].__wrapped__)
            return None

        return lambda name: partial(plan, name)


def _watch(refresh: WeakMethod, closed: Event) -> None:
    """Look for other processes' commits, each time by asking for one file name."""
    while not closed.wait(POLL_INTERVAL_SECONDS) and refresh():
        try:
            refresh()()
        except Exception as error:
            logger.warning("the names could not follow the store: %s", error)
