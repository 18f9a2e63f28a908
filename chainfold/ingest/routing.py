"""Identify tracked contracts and route each of their logs to its matching rule."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from chainfold.functions.documents import json_string, with_parsed_json
from chainfold.functions.sql import any_of, literal, is_in, translate
from chainfold.functions.text import substring_before
from chainfold.operators.joins import lookup
from chainfold.rules import JSON, Rule, RuleSet


def with_tracking(
    df: DataFrame, rules: RuleSet, registry: DataFrame | None, *extra_columns: str
) -> DataFrame:
    """Add the ``discover_event``, ``start_height`` and ``extra_columns`` of each row's contract.

    The start height is null if no rule covers the contract. Without a registry only static
    contracts are tracked.
    """
    if registry is None:
        df = df.selectExpr("*", "CAST(NULL AS string) AS discover_event")
    else:
        contracts = registry.selectExpr("contract_id", "discover_event", *extra_columns)
        df = lookup(df, contracts, ["contract_id"])
    return df.selectExpr("*", f"{start_height(rules)} AS start_height")


def start_height(rules: RuleSet) -> str:
    """Build an expression for a contract's indexing start height, taken from its first rule."""
    first_rule = _least(_first_rule_exprs(dict(enumerate(rules))))
    heights = [rule.from_block_height or 0 for rule in rules]
    return f"get(from_json('{heights}', 'array<bigint>'), {first_rule})"


def matches_contract(rules: Iterable[Rule]) -> str:
    """Build a predicate that is true if any of the rules applies to a row's contract."""
    rules = list(rules)
    return any_of(
        [
            is_in("contract_id", (rule.address for rule in rules if rule.address)),
            is_in(
                "discover_event",
                (rule.discover_event for rule in rules if rule.discover_event),
            ),
        ]
    )


def may_match(rules: Iterable[Rule]) -> str:
    """Build a cheap prefilter for logs that may match one of the rules, with no false negatives.

    A JSON log contains its quoted type verbatim unless it uses an escape sequence.
    """
    substrings = []
    for rule in rules:
        substrings += (
            [f'"{rule.log_type}"', "\\"] if rule.parse_mode == JSON else [rule.log_type]
        )
    return any_of(f"contains(log, {literal(substring)})" for substring in substrings)


def competing_rules(rules: RuleSet, tables: Collection[str]) -> dict[int, Rule]:
    """Return the rules for ``tables`` and any earlier overlapping rules, keyed by position."""
    matchable_rules = {
        rule_no: rule for rule_no, rule in enumerate(rules) if rule.can_match
    }
    target_rules = {
        rule_no: rule
        for rule_no, rule in matchable_rules.items()
        if rule.event_table in tables
    }
    return {
        rule_no: rule
        for rule_no, rule in matchable_rules.items()
        if rule_no in target_rules
        or any(
            rule_no < target_no and _rules_overlap(rule, target)
            for target_no, target in target_rules.items()
        )
    }


def route(
    logs: DataFrame, rules: Mapping[int, Rule], any_contract: bool = False
) -> DataFrame:
    """Add ``rule_no``: the key of the first matching rule for the log's contract, or null.

    With ``any_contract`` all rules apply to every log. A log is parsed only in the formats used by
    its contract's rules, and JSON is parsed once, into the ``document`` column.
    """

    def restrict_to_contracts(expression: str, rule_subset: Iterable[Rule]) -> str:
        return (
            expression
            if any_contract
            else f"if({matches_contract(rule_subset)}, {expression}, NULL)"
        )

    rules_by_format: dict[str, dict[int, Rule]] = defaultdict(dict)
    for rule_no, rule in rules.items():
        if rule.can_match:
            rules_by_format[_log_type_expr(rule)][rule_no] = rule
    json_rules = [rule for rule in rules.values() if rule.parse_mode == JSON]
    if json_rules:
        logs = with_parsed_json(
            logs, restrict_to_contracts("log", json_rules), "document"
        )

    type_exprs, match_exprs = [], []
    for index, (type_expr, format_rules) in enumerate(rules_by_format.items()):
        type_exprs.append(
            f"{restrict_to_contracts(type_expr, format_rules.values())} AS _type{index}"
        )
        if any_contract:
            first_by_type = {
                format_rules[rule_no].log_type: rule_no
                for rule_no in sorted(format_rules, reverse=True)
            }
            match_exprs.append(translate(f"_type{index}", first_by_type, "int"))
        else:
            match_exprs += _first_rule_exprs(format_rules, f"_type{index}")
    typed_logs = logs.selectExpr("*", *type_exprs)
    # The explode stops downstream filters on rule_no from re-evaluating the match expressions.
    return typed_logs.selectExpr(
        "*", f"explode(array({_least(match_exprs)})) AS rule_no"
    )


def _first_rule_exprs(
    rules: Mapping[int, Rule], log_type: str | None = None
) -> list[str]:
    """Build lookups of a row's first rule by address and by template, optionally per log type.

    The map literals are flat because Spark cannot detect that two plans with nested maps are equal.
    """
    lookups = []
    for column, attribute in (
        ("contract_id", "address"),
        ("discover_event", "discover_event"),
    ):
        contract_keys = {n: getattr(rule, attribute) for n, rule in rules.items()}
        contract_keys = {
            rule_no: key
            for rule_no, key in sorted(contract_keys.items(), reverse=True)
            if key
        }
        first_by_key = {key: rule_no for rule_no, key in contract_keys.items()}
        if log_type and contract_keys:
            first_by_type = {
                f"{first_by_key[key]}:{rules[n].log_type}": n
                for n, key in contract_keys.items()
            }
            prefix = translate(
                column, {key: f"{n}:" for key, n in first_by_key.items()}, "string"
            )
            lookups.append(
                translate(f"concat({prefix}, {log_type})", first_by_type, "int")
            )
        elif contract_keys:
            lookups.append(translate(column, first_by_key, "int"))
    return lookups


def _least(exprs: list[str]) -> str:
    """Build the minimum of any number of nullable integers; Spark's ``least`` needs at least two."""
    if len(exprs) > 1:
        return f"least({', '.join(exprs)})"
    return exprs[0] if exprs else "CAST(NULL AS int)"


def _log_type_expr(rule: Rule) -> str:
    """Build an expression that extracts a log's type using the rule's format."""
    if rule.parse_mode == JSON:
        return json_string("document", ["type"])
    return substring_before("log", rule.token_delimiter)


def _rules_overlap(left: Rule, right: Rule) -> bool:
    """Return whether a log could match both rules, ignoring which contracts they apply to."""
    if (left.parse_mode, left.token_delimiter) == (
        right.parse_mode,
        right.token_delimiter,
    ):
        return left.log_type == right.log_type
    left_prefix, right_prefix = (
        "{" if rule.parse_mode == JSON else rule.log_type for rule in (left, right)
    )
    return left_prefix.startswith(right_prefix) or right_prefix.startswith(left_prefix)
