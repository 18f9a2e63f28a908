"""Extract contract calls from the payload of each transaction's first operation."""

from pyspark.sql import DataFrame

from chainfold.functions.documents import (
    json_string,
    escaped_members,
    unescape_text,
    with_parsed_json,
)
from chainfold.functions.sql import literal
from chainfold.functions.text import from_base64

_JSON_OBJECT_START_PATTERN = literal(r"\A\s*\{")


def get_first_operations(transactions: DataFrame) -> DataFrame:
    """Return each transaction's raw first operation if its payload looks like a JSON object."""
    operations = transactions.selectExpr(
        "id AS tx_id",
        "first_seen",
        "get(required_auths, 0) AS signer",
        "get(ops.data.action, 0) AS raw_action",
        "get(ops.data.payload, 0) AS sent",
    )
    return operations.filter(f"sent RLIKE {_JSON_OBJECT_START_PATTERN}")


def decode_calls(operations: DataFrame) -> DataFrame:
    """Decode operation payloads, keep those that are JSON objects and resolve their ``action``.

    A payload is either plain JSON or a wrapper whose ``Data`` field holds the base64-encoded
    payload, which may itself be double-encoded as a JSON string. ``payload`` is the object's text
    and ``arguments`` its parsed form. The payload's ``type`` overrides the generic ``execute``.
    """
    outer_df = with_parsed_json(operations, "sent", "outer_document").selectExpr(
        "*", f"nullif({json_string('outer_document', ['Data'])}, '') AS encoded"
    )
    outer_df = outer_df.selectExpr("*", f"{from_base64('encoded')} AS decoded")
    inner_df = with_parsed_json(outer_df, "decoded", "inner_document").selectExpr(
        "*", f"{json_string('inner_document', [])} AS unwrapped"
    )
    calls = with_parsed_json(inner_df, "unwrapped", "innermost_document").selectExpr(
        *operations.columns,
        "nvl2(encoded, nvl2(unwrapped, 'base64_twice', 'base64'), 'plain') AS encoding",
        "nvl2(encoded, coalesce(unwrapped, decoded), sent) AS payload",
        "nvl2(encoded, nvl2(unwrapped, innermost_document, inner_document), outer_document)"
        " AS arguments",
    )
    payload_type = f"if(raw_action = 'execute', nullif({json_string('arguments', ['type'])}, ''), NULL)"
    return calls.filter(
        f"arguments IS NOT NULL AND payload RLIKE {_JSON_OBJECT_START_PATTERN}"
    ).selectExpr(
        "*", f"coalesce({payload_type}, nullif(raw_action, ''), 'unknown') AS action"
    )


def extract_call_payloads(transactions: DataFrame) -> DataFrame:
    """Return each call's action, encoding, sorted top-level keys and payload text."""
    operations = get_first_operations(transactions).selectExpr(
        "tx_id", "raw_action", "sent"
    )
    keys_expr = f"transform(map_keys({escaped_members('arguments', [])}), key -> {unescape_text('key')})"
    return decode_calls(operations.distinct()).selectExpr(
        "tx_id",
        "raw_action",
        "action",
        "encoding",
        f"sort_array({keys_expr}) AS payload_keys",
        "payload",
    )
