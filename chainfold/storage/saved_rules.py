"""Persistence for a store's rules and the progress of rule migrations."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from chainfold.rules import Field, Rule, RuleSet
from chainfold.storage.files import StateFile
from chainfold.storage.store import Store


@dataclass(frozen=True)
class RuleVersion:
    """A store's target ``rules``, with a version ``number`` that increments on each change.

    During a migration, ``earlier`` lists all previous rule sets under which rows may have been
    written, and ``done`` maps each completed step to its row counts per table.
    """

    number: int
    rules: RuleSet
    earlier: list[RuleSet]
    done: Mapping[str, Mapping[str, int]]


class RuleStore:
    """Persists a store's rules. A new store is initialized with the ``first`` rule set."""

    def __init__(self, store: Store, first: RuleSet):
        self._state = StateFile(store.spark, store.root / "_rules", {})
        initial = {"number": 1, "rules": _saved(first), "earlier": [], "done": {}}
        self._state.update(lambda state: state or state.update(initial))

    def current(self) -> RuleVersion:
        """Return the latest version saved by any process."""
        state = self._state.current()
        previous = [*map(_deserialize_rules, state["earlier"])]
        return RuleVersion(
            state["number"], _deserialize_rules(state["rules"]), previous, state["done"]
        )

    def aim_at(self, rules: RuleSet) -> None:
        """Start a migration if the rules have changed, superseding any migration in progress."""
        target_rules = _saved(rules)

        def start_migration(state: dict[str, Any]) -> None:
            if state["rules"] != target_rules:
                previous = [*state["earlier"], state["rules"]]
                state.update(
                    number=state["number"] + 1,
                    rules=target_rules,
                    earlier=previous,
                    done={},
                )

        self._state.update(start_migration)

    def record(self, version: RuleVersion, **progress: Any) -> None:
        """Save ``done`` or ``earlier`` for a version, unless it has been superseded."""
        self._state.update(
            lambda state: state["number"] > version.number or state.update(progress)
        )


def _saved(rules: RuleSet) -> list[dict[str, Any]]:
    return json.loads(json.dumps([*map(asdict, rules)]))


def _deserialize_rules(serialized: list[dict[str, Any]]) -> RuleSet:
    return RuleSet(
        Rule(**rule | {"fields": tuple(Field(**field) for field in rule["fields"])})
        for rule in serialized
    )
