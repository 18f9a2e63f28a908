"""Profile the logs that contracts emit, to help write and debug rules."""

from collections import defaultdict

from pyspark.sql import DataFrame

from chainfold.functions.documents import json_leaves, json_string, with_parsed_json
from chainfold.functions.numbers import is_number
from chainfold.functions.sql import case_when, literal, is_in, translate
from chainfold.functions.text import (
    substring_after,
    substring_before,
    tokens,
    trim_whitespace,
)
from chainfold.ingest.events import prepare_stored_logs
from chainfold.ingest.routing import route
from chainfold.operators.grouping import aggregate
from chainfold.rules import DELIMITED, JSON, RuleSet

# Fallback delimiters for logs that match no rule.
_TOKEN_DELIMITER, _KEY_DELIMITER = "|", "="

_LAYOUT_KEY = ("contract_id", "parse_mode", "log_type", "token_count")


def profile_layouts(
    raw_logs: DataFrame, rules: RuleSet, registry: DataFrame
) -> DataFrame:
    """Return one row per contract, log type, layout and field, including untracked contracts.

    A delimited log's fields are its tokens after the first. A JSON log's fields are the values
    reachable by a dotted path, excluding objects and the log type. Logs without fields, including
    those with ``parse_mode`` 'other', are counted under a null ``selector``.

    Each row reports how many logs contain the field (``logs``), how many have a numeric value in
    it (``numbers``), how many have it mapped by a rule (``selected``), and their height range.
    The logs are scanned once and partially aggregated before the only shuffle.
    """
    routed = route(
        prepare_stored_logs(raw_logs, rules, registry), dict(enumerate(rules))
    )
    return aggregate(
        _explode_fields(routed, rules),
        [*_LAYOUT_KEY, "selector"],
        "count(*) AS logs",
        f"count_if({is_number(trim_whitespace('text'))}) AS numbers",
        f"count_if({_is_selected(rules)}) AS selected",
        "min(block_height) AS first_height",
        "max(block_height) AS last_height",
    )


def _explode_fields(routed: DataFrame, rules: RuleSet) -> DataFrame:
    """Explode each log into one row per field, with the layout, ``selector`` and ``text``."""
    delimited_rules = {
        n: rule for n, rule in enumerate(rules) if rule.parse_mode == DELIMITED
    }
    rule_nos_by_delimiter = defaultdict(list)
    for rule_no, rule in delimited_rules.items():
        rule_nos_by_delimiter[rule.token_delimiter].append(rule_no)
    is_object = f"startswith({trim_whitespace('log')}, '{{')"
    use_fallback = f"rule_no IS NULL AND contains(log, {literal(_TOKEN_DELIMITER)}) AND NOT {is_object}"
    formats = [
        (is_in("rule_no", rule_nos), delimiter)
        for delimiter, rule_nos in rule_nos_by_delimiter.items()
    ]
    formats.append((use_fallback, _TOKEN_DELIMITER))
    tokens_expr = case_when(
        ((condition, tokens("log", delimiter)) for condition, delimiter in formats),
        "array<string>",
    )
    type_expr = case_when(
        (
            (condition, substring_before("log", delimiter))
            for condition, delimiter in formats
        ),
        "string",
    )
    key_delimiter_expr = translate(
        "rule_no", {n: r.key_delimiter for n, r in delimited_rules.items()}, "string"
    )

    logs = routed.selectExpr(
        "contract_id",
        "block_height",
        "log",
        "rule_no",
        (
            "document"
            if "document" in routed.columns
            else "CAST(NULL AS variant) AS document"
        ),
        f"{tokens_expr} AS tokens",
        f"coalesce({key_delimiter_expr}, {literal(_KEY_DELIMITER)}) AS marker",
    )
    # Logs from contracts with JSON rules were already parsed during routing.
    logs = with_parsed_json(
        logs, f"if(document IS NULL AND {is_object}, log, NULL)", "other"
    )
    logs = logs.selectExpr("*", "coalesce(document, other) AS parsed").selectExpr(
        "*", f"coalesce({type_expr}, {json_string('parsed', ['type'])}) AS log_type"
    )
    value_expr = substring_after(trim_whitespace("token"), "marker")
    fields_expr = f"""CASE
        WHEN tokens IS NOT NULL THEN transform(slice(tokens, 2, size(tokens)), (token, place) ->
            struct(string(place + 1) AS selector, {value_expr} AS text))
        WHEN log_type IS NOT NULL
            THEN filter({json_leaves("parsed")}, leaf -> leaf.selector <> '$.type') END"""
    return logs.selectExpr(
        "contract_id",
        "block_height",
        "rule_no",
        "log_type",
        f"nvl2(tokens, '{DELIMITED}', nvl2(log_type, '{JSON}', 'other')) AS parse_mode",
        "array_size(tokens) AS token_count",
        f"inline_outer({fields_expr})",
    )


def _is_selected(rules: RuleSet) -> str:
    """Build a predicate: the log's rule maps this selector, for the log's token count or for any."""
    selected_keys = []
    for rule_no, rule in enumerate(rules):
        for field in rule.fields:
            token_count = "" if field.token_count is None else field.token_count
            is_positional = rule.parse_mode == DELIMITED
            selector = (
                int(field.selector) if is_positional else ".".join(["$", *field.path])
            )
            selected_keys.append(f"{rule_no}:{token_count}:{selector}")
    key_exprs = (
        f"concat(rule_no, ':', {token_count}, ':', selector)"
        for token_count in ("''", "token_count")
    )
    return " OR ".join(is_in(key_expr, selected_keys) for key_expr in key_exprs)
