"""Test data builders. All contracts, accounts and logs here are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainfold.functions.sql import to_ddl
from chainfold.rules import Field, Rule, RuleSet
from chainfold.sources.node import NodeTables
from chainfold.sources.schemas import TABLE_SCHEMAS

FIXED_NOW = datetime(2030, 1, 1, tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame with the declared schema of the named input table."""
    return make_df(spark, to_ddl(TABLE_SCHEMAS[name]), rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_pipe_rule(
    log_type: str, event_table: str, *fields: Field, **rule_kwargs
) -> Rule:
    """Build a rule for pipe-delimited logs like ``type|key=value|key=value``."""
    return Rule(log_type, event_table, fields, "csv", "|", "=", **rule_kwargs)


def make_json_log(log_type: str, **attributes) -> str:
    """Build a JSON log in the format that the sample rules expect."""
    return json.dumps({"type": log_type, "attributes": attributes})


def make_transfer_log(sender: str, receiver: str, amount) -> str:
    """Build a token transfer log."""
    return json.dumps(
        {"type": "transfer", "from": sender, "to": receiver, "amount": amount}
    )


def make_output(output_id: str, height: int, contract: str, *logs: str) -> dict:
    """Build a contract output row with one result and the transaction id ``tx<output_id>``."""
    results = [{"ok": True, "logs": list(logs)}]
    metadata = {"id": output_id, "block_height": height, "contract_id": contract}
    return {**metadata, "inputs": [f"tx{output_id}"], "results": results}


def make_raw_log(
    log_id: int, height: int, contract: str, log: str, tx_hash: str = ""
) -> dict:
    """Build a row for the raw log table."""
    metadata = {"id": log_id, "block_height": height, "contract_address": contract}
    return {
        **metadata,
        "tx_hash": tx_hash or f"tx{log_id}",
        "log": log,
        "ts": FIXED_NOW,
    }


def node(
    spark: SparkSession, outputs, transactions=(), blocks=(), ranges=()
) -> NodeTables:
    """Build ``NodeTables`` from the given rows."""
    table_names = (
        "contract_outputs",
        "transaction_pool",
        "chain_blocks",
        "block_ranges",
    )
    table_rows = (outputs, transactions, blocks, ranges)
    return NodeTables(
        *(table(spark, name, rows) for name, rows in zip(table_names, table_rows))
    )


TOKEN_INIT_RULE = Rule("init_token", "token_init", discover_event="init_token")
TOKEN_TRANSFER_RULE = Rule(
    "transfer",
    "token_transfer",
    (
        Field("from_addr", "string", "$.from"),
        Field("to_addr", "string", "$.to"),
        Field("amount", "numeric", "$.amount"),
    ),
    discover_event="init_token",
)
PRICE_FIELD = Field("price", "numeric", "1")
TICK_RULE = make_pipe_rule(
    "tick", "ticks", PRICE_FIELD, address="beacon", from_block_height=10
)
RULES = RuleSet([TOKEN_INIT_RULE, TOKEN_TRANSFER_RULE, TICK_RULE])
DISCOVERY_LOG = '{"type":"init_token"}'
