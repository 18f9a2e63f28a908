"""Views of the indexer's internal state."""

from pyspark.sql import DataFrame

from chainfold.ingest.audits import health_summary
from chainfold.operators.summaries import Summary
from chainfold.plans.catalog import Catalog, summary_view, view
from chainfold.storage.store import RAW_LOGS, REGISTRY


@summary_view
def ingest_health(catalog: Catalog) -> Summary:
    """Return ingestion progress and log volume, including unmapped logs."""
    return health_summary(catalog.table(RAW_LOGS), catalog.as_of)


@view
def contract_types(catalog: Catalog) -> DataFrame:
    """Return each registered contract with its discovery event type."""
    return catalog.table(REGISTRY).selectExpr(
        "contract_id",
        "discover_event AS contract_type",
        "block_height",
        "discovered_at",
    )
