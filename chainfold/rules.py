"""Rules that map logs to event table rows."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from chainfold.functions.numbers import AMOUNT_TYPE

JSON = "json"
DELIMITED = "csv"

# Supported field kinds and their SQL types.
KIND_TO_SQL_TYPE = {
    "string": "string",
    "numeric": AMOUNT_TYPE,
    "bigint": "bigint",
    "boolean": "boolean",
    "bool": "boolean",
}

_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_POSITION_PATTERN = re.compile(r"[0-9]{1,9}")
_ENVELOPE_PREFIX = "indexer_"


class InvalidRules(ValueError):
    """The rules cannot be applied. Raised before anything is written."""


class NotConfigured(LookupError):
    """The requested event table or app is not defined in the rules."""


@dataclass(frozen=True)
class Field:
    """An event column, with its data type and selector (a dotted JSON path or a token position).

    If ``token_count`` is set, the field applies only to logs with that many tokens, so one rule can
    cover the layouts of several contract versions.
    """

    name: str
    kind: str
    selector: str
    token_count: int | None = None

    @property
    def path(self) -> tuple[str, ...]:
        """The JSON selector split into its keys."""
        return tuple(self.selector.removeprefix("$.").split("."))


@dataclass(frozen=True)
class Rule:
    """Routes logs of one type to an event table.

    A rule applies to the contract at ``address`` or, as a template, to every contract discovered
    through a log of type ``discover_event``.
    """

    log_type: str
    event_table: str
    fields: tuple[Field, ...] = ()
    parse_mode: str = JSON
    token_delimiter: str = ""
    key_delimiter: str = ""
    address: str = ""
    discover_event: str = ""
    from_block_height: int | None = None
    app: str = ""

    @property
    def can_match(self) -> bool:
        """Whether the parse mode is supported. If not, the rule only tracks its contract."""
        return self.parse_mode in (JSON, DELIMITED)

    @property
    def discovers(self) -> bool:
        """Whether a log that matches this rule triggers contract discovery."""
        return bool(self.discover_event) and self.log_type == self.discover_event


class RuleSet:
    """Validated rules in configuration order. Each log is routed by the first matching rule."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        self.tables: dict[str, dict[str, str]] = {}
        for rule_number, rule in enumerate(self.rules, start=1):
            error = next(_iter_validation_errors(rule), None) or self._declare(rule)
            if error:
                raise InvalidRules(
                    f"rule {rule_number} (log type {rule.log_type!r}): {error}"
                )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def require(self, tables: Iterable[str]) -> None:
        """Raise ``NotConfigured`` if any of the given event tables has no rule."""
        for table in tables:
            if table not in self.tables:
                raise NotConfigured(f"no rule feeds the event table {table!r}")

    def address_of(self, app: str) -> str:
        """Return an app's static contract address."""
        for rule in self.rules:
            if rule.app == app and rule.address:
                return rule.address
        raise NotConfigured(f"no rule gives an address for the app {app!r}")

    def _declare(self, rule: Rule) -> str | None:
        """Merge a rule's columns into its table schema, returning an error message on conflict."""
        if _differs_only_in_case(rule.event_table, self.tables):
            return f"table {rule.event_table} differs from another only in letter case"
        schema = self.tables.setdefault(rule.event_table, {})
        for field in rule.fields:
            if _differs_only_in_case(field.name, schema):
                return f"column {field.name} differs from another only in letter case"
            sql_type = schema.setdefault(field.name, KIND_TO_SQL_TYPE[field.kind])
            if sql_type != KIND_TO_SQL_TYPE[field.kind]:
                return (
                    f"column {field.name} of {rule.event_table} is already a {sql_type}"
                )
        return None


def _iter_validation_errors(rule: Rule) -> Iterator[str]:
    if not isinstance(rule.log_type, str):
        yield "the log type must be text"
    if not _NAME_PATTERN.fullmatch(rule.event_table or ""):
        yield f"{rule.event_table!r} is not a table name"
    for field in rule.fields:
        if not _NAME_PATTERN.fullmatch(field.name or ""):
            yield f"{field.name!r} is not a column name"
        elif field.name.lower().startswith(_ENVELOPE_PREFIX):
            yield f"column {field.name} uses the reserved prefix {_ENVELOPE_PREFIX}"
        elif field.kind not in KIND_TO_SQL_TYPE:
            yield f"column {field.name} has the unknown kind {field.kind!r}"
        elif not field.selector:
            yield f"column {field.name} has no selector"
        elif rule.parse_mode == DELIMITED and not _POSITION_PATTERN.fullmatch(
            field.selector
        ):
            yield f"column {field.name} needs a token position, not {field.selector!r}"
        elif rule.parse_mode == JSON and field.token_count is not None:
            yield f"column {field.name} has a token count, but JSON logs have no tokens"
        elif rule.parse_mode == JSON and any(
            "'" in key and '"' in key for key in field.path
        ):
            yield f"column {field.name} selects a key with both kinds of quotes"


def _differs_only_in_case(name: str, existing_names: Iterable[str]) -> bool:
    return any(
        other != name and other.lower() == name.lower() for other in existing_names
    )
