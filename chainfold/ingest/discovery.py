"""Find and register new contracts from their discovery logs."""

from datetime import datetime

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal, translate
from chainfold.ingest.enrich import OUTPUT_ORDER, explode_output_logs
from chainfold.ingest.routing import may_match, route
from chainfold.operators.grouping import first_per_key
from chainfold.operators.joins import lookup
from chainfold.operators.numbering import NumberedRows
from chainfold.rules import RuleSet
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import REGISTRY, Store


def find_new_contracts(
    outputs: DataFrame, rules: RuleSet, registry: DataFrame
) -> DataFrame:
    """Return the first discovery log of each contract that is not in the registry."""
    templates = {rule_no: rule for rule_no, rule in enumerate(rules) if rule.discovers}
    event_by_rule = {
        rule_no: rule.discover_event for rule_no, rule in templates.items()
    }
    logs = explode_output_logs(outputs).filter(may_match(templates.values()))
    discovery_logs = (
        route(logs, templates, any_contract=True)
        .filter("rule_no IS NOT NULL")
        .selectExpr(
            "contract_id",
            f"{translate('rule_no', event_by_rule, 'string')} AS discover_event",
            "output_height AS block_height",
            *OUTPUT_ORDER,
        )
    )
    first_logs = first_per_key(discovery_logs, ["contract_id"], OUTPUT_ORDER)
    return lookup(
        first_logs, registry.selectExpr("contract_id"), ["contract_id"], "left_anti"
    )


def extend_registry(registry: DataFrame, new_contracts: DataFrame) -> DataFrame:
    """Return the ``discover_event`` of each registered or newly discovered contract."""
    columns = ("contract_id", "discover_event")
    return registry.selectExpr(*columns).union(new_contracts.selectExpr(*columns))


def register_contracts(store: Store, contracts: NumberedRows, now: datetime) -> None:
    """Append new contracts to the stored registry, assigning ids in ``ordinal`` order."""
    if contracts.total:
        last_id = store.reserve_ids({REGISTRY: contracts.total})[REGISTRY]
        entries = contracts.all().selectExpr(
            "*", f"{last_id} + ordinal AS id", f"{literal(now)} AS discovered_at"
        )
        store.append(REGISTRY, entries)


def discover(
    store: Store, rules: RuleSet, outputs: DataFrame, scratch: Scratch
) -> NumberedRows:
    """Find and number the unregistered contracts in ``outputs``, without registering them."""
    return NumberedRows(
        find_new_contracts(outputs, rules, store.read(REGISTRY)), OUTPUT_ORDER, scratch
    )
