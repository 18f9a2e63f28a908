"""Preview the values that rules extract from each log, one row per value, to validate the rules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chainfold.functions.numbers import AMOUNT_TYPE
from chainfold.functions.sql import literal, is_in
from chainfold.ingest.decoding import Decoder, Slot
from chainfold.ingest.enrich import explode_output_logs
from chainfold.ingest.routing import with_tracking
from chainfold.rules import DELIMITED, JSON, RuleSet

_LOG_POSITION_COLUMNS = ("output_id", "result_pos", "log_pos")

# Maps each result column to the SQL types it holds.
_VALUE_COLUMNS = {
    "text_value": ("string",),
    "number_value": (AMOUNT_TYPE, "bigint"),
    "flag_value": ("boolean",),
}


def extract_json_values(
    outputs: DataFrame, rules: RuleSet, registry: DataFrame
) -> DataFrame:
    """Return the extracted text, before casting, for each JSON log and rule column."""
    decoder, decoded = _decode_outputs(outputs, rules, registry, JSON)
    row_exprs = [[decoder.rule_column(slot), slot.text] for slot in decoder.slots]
    values = _unpivot(decoded, row_exprs, "column_name string, value_text string")
    return values.selectExpr(
        *_LOG_POSITION_COLUMNS, "column_name", "event_table", "value_text"
    )


def extract_delimited_values(
    outputs: DataFrame, rules: RuleSet, registry: DataFrame
) -> DataFrame:
    """Return the typed value for each delimited log and rule column, excluding rejected logs."""
    decoder, decoded = _decode_outputs(outputs, rules, registry, DELIMITED)
    row_exprs = [
        [decoder.rule_column(slot), *_typed_value_exprs(slot)] for slot in decoder.slots
    ]
    value_schema = ", ".join(
        f"{name} {types[0]}" for name, types in _VALUE_COLUMNS.items()
    )
    values = _unpivot(
        decoded.filter("NOT rejected"), row_exprs, f"column_name string, {value_schema}"
    )
    return values.selectExpr(
        *_LOG_POSITION_COLUMNS,
        "column_name",
        "event_table",
        "token_count",
        *_VALUE_COLUMNS,
    )


def _decode_outputs(
    outputs: DataFrame, rules: RuleSet, registry: DataFrame, parse_mode: str
) -> tuple[Decoder, DataFrame]:
    mode_rules = {
        rule_no: rule
        for rule_no, rule in enumerate(rules)
        if rule.parse_mode == parse_mode
    }
    decoder = Decoder(
        rules, dict.fromkeys(rule.event_table for rule in mode_rules.values())
    )
    logs = decoder.candidates(
        explode_output_logs(with_tracking(outputs, rules, registry))
    ).selectExpr(
        *_LOG_POSITION_COLUMNS,
        "contract_id",
        "discover_event",
        "output_height AS block_height",
        "tx_hash",
        "log",
    )
    routed = decoder.route(logs.distinct()).filter(is_in("rule_no", mode_rules))
    return decoder, decoder.decode(routed)


def _typed_value_exprs(slot: Slot) -> list[str]:
    return [
        slot.name if slot.sql_type in types else "NULL"
        for types in _VALUE_COLUMNS.values()
    ]


def _unpivot(
    decoded: DataFrame, row_exprs: Iterable[list[str]], schema: str
) -> DataFrame:
    structs = [f"struct({', '.join(exprs)})" for exprs in row_exprs] or [literal(None)]
    typed_structs = ", ".join(
        f"CAST({struct} AS struct<{schema}>)" for struct in structs
    )
    values = decoded.selectExpr(
        *_LOG_POSITION_COLUMNS,
        "event_table",
        "token_count",
        f"inline(array({typed_structs}))",
    )
    return values.filter("column_name IS NOT NULL")
