"""Jobs that repair stored tables or rebuild history."""

from pyspark.sql import DataFrame, SparkSession

from chainfold.ingest.appending import quarantine
from chainfold.ingest.audits import find_rejected_logs
from chainfold.ingest.events import FROM_START
from chainfold.ingest.indexer import Indexer
from chainfold.jobs.ingest import LOOK_BACK_BLOCKS
from chainfold.jobs.setting import CLOCK, catalog, init_store
from chainfold.operators.joins import lookup
from chainfold.repair import legacy_pools
from chainfold.repair.calls import extract_call_payloads
from chainfold.repair.columns import fill_null_columns
from chainfold.repair.findings import event_table_findings
from chainfold.repair.layout import EIGHT_TOKEN_FEE, fill_layout
from chainfold.repair.opening_balances import (
    DEPOSITS,
    reconcile_deposits,
    get_state_balances,
)
from chainfold.repair.release import release_quarantine
from chainfold.repair.replay import replay
from chainfold.sources.config import read_rules
from chainfold.sources.export import STORED_EVENT_TABLES, Export
from chainfold.sources.schemas import FEE_COLUMNS
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY

# Accounts that can hold bridged funds without ever having signed a transaction.
SEED_ACCOUNTS = ("acct:reserve.desk",)

_FEE_TABLE = "pool_fee"


def audit_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Audit stored fees and deposits against the raw logs for missing, duplicate or incorrect rows."""
    export = Export(spark, folder)
    stored_tables = {
        table: export.table(name) for table, name in STORED_EVENT_TABLES.items()
    }
    return event_table_findings(catalog(spark, folder), stored_tables)


def release_quarantined_logs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Decode stored logs with the previous rules, then retry rejected logs with the current rules."""
    export = Export(spark, folder)
    rules = export.rules
    previous_rules = read_rules(spark, f"{folder}/earlier_mappings.parquet")
    store = init_store(export, RAW_LOGS, REGISTRY, target=target)
    raw_logs = export.table(RAW_LOGS)
    with Scratch(spark) as scratch:
        replay(store, previous_rules, scratch, raw_logs=raw_logs)
    # Replay skips logs below the start height, but new rules may lower that height.
    max_start_height = max(
        (rule.from_block_height or 0 for rule in previous_rules), default=0
    )
    early_logs = raw_logs.filter(f"block_height < {max_start_height}")
    quarantine(
        store,
        find_rejected_logs(
            early_logs, previous_rules, store.read(REGISTRY), f"NOT {FROM_START}"
        ),
    )
    return release_quarantine(store, rules, Scratch(spark))


def replay_raw_logs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay the stored raw logs to insert missing events and return one row per inserted event."""
    export = Export(spark, folder)
    rules = export.rules
    store = init_store(export, REGISTRY, *STORED_EVENT_TABLES, target=target)
    return replay(
        store, rules, Scratch(spark), raw_logs=export.table(RAW_LOGS)
    ).inserted


def repair_null_columns(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill nulls in recent fee rows from their logs; return all rows with a ``changed`` flag."""
    export = Export(spark, folder)
    rules = export.rules
    store = init_store(export, REGISTRY, _FEE_TABLE, target=target)
    fee_struct = f"struct({', '.join(FEE_COLUMNS)})"
    fees_before = store.read(_FEE_TABLE).selectExpr(
        "indexer_id", f"{fee_struct} AS before"
    )
    fill_null_columns(store, rules, LOOK_BACK_BLOCKS, export.table(RAW_LOGS))
    return lookup(store.read(_FEE_TABLE), fees_before, ["indexer_id"]).selectExpr(
        "indexer_id", *FEE_COLUMNS, f"{fee_struct} IS DISTINCT FROM before AS changed"
    )


def repair_fee_layout(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill eight-token fee rows that were stored empty and return all rows with their status."""
    export = Export(spark, folder)
    store = init_store(export, _FEE_TABLE, target=target)
    repair = fill_layout(store, export.table(RAW_LOGS), EIGHT_TOKEN_FEE, Scratch(spark))
    return lookup(store.read(_FEE_TABLE), repair.statuses, ["indexer_id"]).selectExpr(
        "indexer_id", *FEE_COLUMNS, "coalesce(status, 'untouched') AS status"
    )


def decode_call_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each transaction's call and effective action, regardless of payload encoding."""
    return extract_call_payloads(Export(spark, folder).table("transaction_pool"))


def rebuild_pool_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild events from call payloads and return values for contracts that emitted no logs."""
    export = Export(spark, folder)
    outputs = export.table("contract_outputs")
    transactions = export.table("transaction_pool")
    return legacy_pools.rebuild_events(outputs, transactions)


def backfill_legacy_pools(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge events rebuilt from calls into the pool tables; report calls by action and outcome."""
    export = Export(spark, folder)
    rules = export.rules
    store = init_store(export, REGISTRY, target=target)
    with Scratch(spark) as scratch:
        replay(
            store, rules, scratch, legacy_pools.REBUILT_COLUMNS, export.table(RAW_LOGS)
        )
    outputs = export.table("contract_outputs")
    transactions = export.table("transaction_pool")
    calls = legacy_pools.extract_legacy_calls(outputs, transactions)
    return legacy_pools.merge_legacy_calls(
        Indexer(store, rules, CLOCK), calls, Scratch(spark)
    )


def bridge_state_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known account's balance as recorded in the bridge contract's state."""
    export = Export(spark, folder)
    transactions = export.table("transaction_pool")
    state = export.table("state_entries")
    return get_state_balances(
        transactions, state, export.rules.address_of("bridge"), SEED_ACCOUNTS
    )


def snapshot_opening_balances(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Reconcile the bridge's deposits with its state and return all deposits and how each changed."""
    export = Export(spark, folder)
    bridge_address = export.rules.address_of("bridge")
    balances = bridge_state_balances(spark, folder)
    store = init_store(export, DEPOSITS, target=target)
    return reconcile_deposits(store, balances, bridge_address, CLOCK).deposits
