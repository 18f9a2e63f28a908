"""Connected components and reachability on the transfer graph."""

from pyspark.sql import DataFrame

from chainfold.operators.components import connected_components
from chainfold.operators.reachability import find_earliest_arrivals
from chainfold.plans.catalog import Catalog
from chainfold.storage.scratch import Scratch
from chainfold.views.bridge import get_issuer


def find_holder_clusters(catalog: Catalog, scratch: Scratch) -> DataFrame:
    """Cluster each token's accounts by the connected components of its transfer graph.

    The cluster ID is the minimum account in the component. Mints and burns do not connect accounts.
    """
    sender = "nullif(from_addr, '')"
    receiver = "nullif(to_addr, '')"
    edges_df = catalog.events("token_transfer").selectExpr(
        "contract_id AS graph",
        f"coalesce({sender}, {receiver}) AS a",
        f"coalesce({receiver}, {sender}) AS b",
    )
    return connected_components(edges_df.filter("a IS NOT NULL"), scratch).selectExpr(
        "graph AS contract_id",
        "node AS account",
        "component AS cluster",
        "size AS cluster_size",
    )


def trace_bridged_funds(catalog: Catalog, scratch: Scratch) -> DataFrame:
    """Return each account the bridge issuer's funds could have reached, with the earliest block."""
    edges_df = (
        catalog.events("bridge_transfer")
        .filter("amount > 0 AND from_addr IS NOT NULL AND to_addr IS NOT NULL")
        .selectExpr("from_addr AS source", "to_addr AS target", "block_height AS time")
    )
    reachable_df = find_earliest_arrivals(edges_df, get_issuer(catalog.rules), scratch)
    return reachable_df.selectExpr("node AS account", "time AS reached_block", "direct")
