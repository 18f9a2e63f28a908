"""Decode routed logs into typed values for any number of event tables in a single pass.

Rules are embedded in the query plan as data: a constant array of *layouts* locates each value in a
log, and one expression per type extracts them all. Tables share a few typed columns called *slots*:
every table's first string goes in ``_text0``, its second amount in ``_number1``, and so on. This
keeps the plan small regardless of the number of rules and keeps shuffled rows narrow. Restoring a
table's own columns only requires renaming its slots.
"""

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainfold.functions.documents import marked_key, escaped_members, unescape_text
from chainfold.functions.numbers import AMOUNT_TYPE, to_amount, to_bigint
from chainfold.functions.sql import any_of, case_when, literal, is_in, translate
from chainfold.functions.text import (
    EVENT_HASH,
    substring_after,
    is_strict_true,
    parse_boolean,
    tokens,
    trim_whitespace,
)
from chainfold.ingest.routing import competing_rules, may_match, matches_contract, route
from chainfold.operators.grouping import first_per_key
from chainfold.rules import DELIMITED, JSON, Rule, RuleSet

_SLOT_PREFIXES = {
    "string": "_text",
    AMOUNT_TYPE: "_number",
    "bigint": "_integer",
    "boolean": "_flag",
}

# Indexed by layout, type and slot. Each entry is a token position, or a JSON object index and key.
_LAYOUTS_TYPE = "array<array<array<struct<position: int, key: string, kind: string>>>>"

# With more rules than this, searching a log for each type costs more than routing it.
_MAX_SEARCHED_TYPES = 12


@dataclass(frozen=True)
class Slot:
    """A shared column that holds each table's ``index``-th column of a given type."""

    sql_type: str
    index: int

    @property
    def name(self) -> str:
        """The slot's column name in decoded logs."""
        return f"{_SLOT_PREFIXES[self.sql_type]}{self.index}"

    @property
    def text(self) -> str:
        """SQL expression for the extracted text before casting."""
        return f"get({_element_for_type('_texts', self.sql_type)}, {self.index})"

    @property
    def is_bad(self) -> str:
        """SQL predicate that is true when non-null text cannot be cast to the slot's type."""
        return f"({self.text} IS NOT NULL AND {self.name} IS NULL)"


class Decoder:
    """Decodes logs for the given event tables, or for all tables by default.

    Logs need ``contract_id``, ``discover_event``, ``block_height``, ``tx_hash`` and ``log``.
    """

    def __init__(self, rules: RuleSet, tables: Iterable[str] | None = None):
        self.tables = list(rules.tables if tables is None else dict.fromkeys(tables))
        rules.require(self.tables)
        self._competing = competing_rules(rules, self.tables)
        self._rules = {
            n: r for n, r in self._competing.items() if r.event_table in self.tables
        }
        self._slots_of = {
            table: _assign_slots(rules.tables[table]) for table in self.tables
        }
        self.slots = list(
            dict.fromkeys(s for t in self._slots_of.values() for s in t.values())
        )
        self._typed_slots = [slot for slot in self.slots if slot.sql_type != "string"]
        self._objects: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for rule_no, rule in self._rules.items():
            for field in rule.fields if rule.parse_mode == JSON else ():
                self._objects[field.path[:-1]].append(rule_no)

    def candidates(self, logs: DataFrame) -> DataFrame:
        """Filter out logs that cannot belong to the selected tables, without parsing them."""
        rules = list(self._rules.values())
        log_type_filter = (
            may_match(rules) if len(rules) <= _MAX_SEARCHED_TYPES else "true"
        )
        return logs.filter(f"{matches_contract(rules)} AND {log_type_filter}")

    def route(self, logs: DataFrame) -> DataFrame:
        """Add ``event_table``, which is null for logs not routed to one of the selected tables."""
        table_by_rule = {
            rule_no: rule.event_table for rule_no, rule in self._rules.items()
        }
        table_expr = f"{translate('rule_no', table_by_rule, 'string')} AS event_table"
        return route(logs, self._competing).selectExpr("*", table_expr)

    def select(self, logs: DataFrame) -> DataFrame:
        """Apply ``route`` and keep only the logs routed to the selected tables."""
        return self.route(self.candidates(logs)).filter(is_in("rule_no", self._rules))

    def decode(self, routed: DataFrame) -> DataFrame:
        """Add the slots, ``event_hash``, ``token_count`` and ``rejected`` to routed logs."""
        layouts_expr, layout_index_expr = self._layouts()
        layout_expr = f"get({layouts_expr}, _layout)"
        delimited_rules = {
            n: rule for n, rule in self._rules.items() if rule.parse_mode == DELIMITED
        }
        key_delimiters = {
            rule_no: rule.key_delimiter for rule_no, rule in delimited_rules.items()
        }
        parsed = routed.selectExpr(
            "*",
            f"{_tokens_expr(delimited_rules)} AS _tokens",
            f"{self._members()} AS _members",
            f"{translate('rule_no', key_delimiters, 'string')} AS _key_delimiter",
            "array_size(_tokens) AS token_count",
            f"{layout_index_expr} AS _layout",
            f"{_extract_texts_expr(layout_expr)} AS _texts",
        )
        types = dict.fromkeys(slot.sql_type for slot in self.slots)
        typed = parsed.selectExpr(
            "*",
            *(
                f"{_cast_values_expr(sql_type, layout_expr)} AS {_SLOT_PREFIXES[sql_type]}"
                for sql_type in types
            ),
            *(
                f"get({_SLOT_PREFIXES[s.sql_type]}, {s.index}) AS {s.name}"
                for s in self.slots
            ),
        )
        # explode() blocks pushdown of filters on ``rejected``, which would repeat the decoding.
        rejected_expr = (
            f"explode(array({any_of(slot.is_bad for slot in self._typed_slots)}))"
        )
        return typed.selectExpr(
            "*", f"{EVENT_HASH} AS event_hash", f"{rejected_expr} AS rejected"
        )

    def events(self, logs: DataFrame) -> DataFrame:
        """Decode logs, drop rejected ones and keep the lowest ``log_id`` per event hash."""
        return first_per_key(
            self._accepted(logs), ["event_hash", "event_table"], ["log_id"]
        )

    def shared_events(self, logs: DataFrame) -> DataFrame:
        """Return ``events`` in a form that a query can read several times but decode only once.

        Spark reuses an exchange only if its plan is identical for all consumers. Packing the
        columns for the shuffle keeps predicate pushdown and column pruning from changing that plan.
        """
        columns = ["event_table", "contract_id", "block_height", "tx_hash", "ts"]
        columns += (slot.name for slot in self.slots)
        packed = self._accepted(logs).selectExpr(
            "event_hash",
            "event_table",
            "log_id",
            f"array(struct({', '.join(columns)})) AS packed",
        )
        deduplicated = first_per_key(packed, ["event_hash", "event_table"], ["log_id"])
        return deduplicated.selectExpr("event_hash", "log_id", "inline(packed)")

    def columns(self, *tables: str) -> dict[str, str]:
        """Map each column of the given tables to a SQL expression valid for those tables' rows."""
        sources: dict[str, dict[Slot, list[str]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for table in tables:
            for name, slot in self._slots_of[table].items():
                sources[name][slot].append(table)
        column_exprs = {}
        for name, tables_by_slot in sources.items():
            first_slot, *other_slots = tables_by_slot
            if any(other.sql_type != first_slot.sql_type for other in other_slots):
                raise ValueError(f"the tables {tables} disagree on the type of {name}")
            branches = [
                (is_in("event_table", tables_by_slot[slot]), slot.name)
                for slot in tables_by_slot
            ]
            is_shared = len(tables_by_slot[first_slot]) == len(tables)
            column_exprs[name] = (
                first_slot.name
                if is_shared
                else case_when(branches, first_slot.sql_type)
            )
        return column_exprs

    def rule_column(self, slot: Slot) -> str:
        """Return SQL for the column name that a row's rule maps to ``slot``, or null if none."""
        column_by_rule = {
            rule_no: field.name
            for rule_no, rule in self._rules.items()
            for field in rule.fields
            if self._slots_of[rule.event_table][field.name] == slot
        }
        return translate("rule_no", column_by_rule, "string")

    def bad_columns(self) -> str:
        """Return SQL for the sorted names of a log's invalid columns, or null if not rejected."""
        name_exprs = [
            f"if({slot.is_bad}, {self.rule_column(slot)}, NULL)"
            for slot in self._typed_slots
        ]
        array_expr = f"CAST(array({', '.join(name_exprs)}) AS array<string>)"
        return f"if(rejected, sort_array(array_compact({array_expr})), NULL)"

    def filled_columns(self) -> str:
        """Return SQL that counts a row's non-null slots."""
        return f"({' + '.join(['0', *(f'nvl2({slot.name}, 1, 0)' for slot in self.slots)])})"

    def null_columns(self) -> str:
        """Return SQL that counts the nulls among the distinct columns of a row's rule."""
        column_counts = {
            n: len({field.name for field in rule.fields})
            for n, rule in self._rules.items()
        }
        return f"{translate('rule_no', column_counts, 'int')} - {self.filled_columns()}"

    def _accepted(self, logs: DataFrame) -> DataFrame:
        return self.decode(self.select(logs)).filter("NOT rejected")

    def _layouts(self) -> tuple[str, str]:
        """Return SQL for the constant array of all layouts and for a log's index into it.

        A rule has one layout for each token count it specifies, plus a default for all other logs.
        """
        layouts = []
        count_branches = []
        default_indexes = {}
        for rule_no, rule in self._rules.items():
            for count in sorted({field.token_count for field in rule.fields} - {None}):
                condition = f"rule_no = {rule_no} AND token_count = {count}"
                count_branches.append((condition, str(len(layouts))))
                layouts.append(self._layout(rule, count))
            default_indexes[rule_no] = len(layouts)
            layouts.append(self._layout(rule, None))
        index_expr = case_when(
            [*count_branches, ("true", translate("rule_no", default_indexes, "int"))],
            "int",
        )
        return (
            f"from_json({literal(json.dumps(layouts))}, '{_LAYOUTS_TYPE}')",
            index_expr,
        )

    def _layout(self, rule: Rule, token_count: int | None) -> list[list[dict | None]]:
        """Locate each slot's text, preferring fields for this token count over generic ones."""
        fields = [
            f
            for count in (token_count, None)
            for f in rule.fields
            if f.token_count == count
        ]
        layout: dict[str, list[dict | None]] = {
            sql_type: [] for sql_type in _SLOT_PREFIXES
        }
        for name, slot in self._slots_of[rule.event_table].items():
            field = next((field for field in fields if field.name == name), None)
            if field is None:
                location = None
            elif rule.parse_mode == JSON:
                position = list(self._objects).index(field.path[:-1])
                key = marked_key(field.path[-1])
                location = {"position": position, "key": key, "kind": field.kind}
            else:
                location = {"position": int(field.selector), "kind": field.kind}
            layout[slot.sql_type].append(location)
        return list(layout.values())

    def _members(self) -> str:
        """Return SQL for the JSON objects that a log's rule reads, as an array of maps."""
        object_exprs = (
            f"if({is_in('rule_no', rule_numbers)}, {escaped_members('document', path)}, NULL)"
            for path, rule_numbers in self._objects.items()
        )
        return f"CAST(array({', '.join(object_exprs)}) AS array<map<string, string>>)"


def _assign_slots(columns: dict[str, str]) -> dict[str, Slot]:
    types = list(columns.values())
    return {
        name: Slot(types[i], types[:i].count(types[i]))
        for i, name in enumerate(columns)
    }


def _element_for_type(array_expr: str, sql_type: str) -> str:
    return f"get({array_expr}, {list(_SLOT_PREFIXES).index(sql_type)})"


def _tokens_expr(rules: dict[int, Rule]) -> str:
    rules_by_delimiter = defaultdict(list)
    for rule_no, rule in rules.items():
        rules_by_delimiter[rule.token_delimiter].append(rule_no)
    branches = (
        (is_in("rule_no", rule_numbers), tokens("log", d))
        for d, rule_numbers in rules_by_delimiter.items()
    )
    return case_when(branches, "array<string>")


def _extract_texts_expr(layout_expr: str) -> str:
    """Return SQL for a layout's raw values by type. Only delimited logs have a key delimiter."""
    member_expr = unescape_text("get(_members, place.position)[place.key]")
    token_expr = trim_whitespace("get(_tokens, place.position)")
    texts_expr = f"transform(places, place -> if(place.key IS NULL, {token_expr}, {member_expr}))"
    values_expr = (
        f"transform({texts_expr}, text -> {substring_after('text', '_key_delimiter')})"
    )
    return f"transform({layout_expr}, places -> {values_expr})"


def _cast_values_expr(sql_type: str, layout_expr: str) -> str:
    """Return SQL that casts the raw values for ``sql_type``, yielding null for invalid ones."""
    texts_expr = _element_for_type("_texts", sql_type)
    if sql_type == "string":
        return texts_expr
    if sql_type == "boolean":
        boolean_expr = f"if(place.kind = 'bool', {is_strict_true('text')}, {parse_boolean('text')})"
        return f"zip_with({texts_expr}, {_element_for_type(layout_expr, sql_type)}, (text, place) -> {boolean_expr})"
    # JSON values must be numeric after trimming, whereas non-numeric delimited tokens default to 0.
    trimmed_expr = f"if(_tokens IS NULL, transform({texts_expr}, text -> {trim_whitespace('text')}), {texts_expr})"
    parse_number = to_amount if sql_type == AMOUNT_TYPE else to_bigint
    return f"transform({trimmed_expr}, text -> {parse_number('text', 'if(_tokens IS NULL, NULL, 0)')})"
