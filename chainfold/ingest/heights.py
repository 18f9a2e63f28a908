"""A persisted transaction-to-height lookup table that avoids a full transaction scan per batch."""

from pyspark.sql import DataFrame

from chainfold.operators.bitmaps import apply_bloom_filter
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import matching
from chainfold.sources.node import NodeTables, ParquetSource
from chainfold.storage.results import Results
from chainfold.storage.tiers import CLUSTER_KEY, TieredTable, commit_tiered_tables

_ID_HASH_EXPR = f"xxhash64(id) AS {CLUSTER_KEY}"

# A batch is large if it requests at least _LARGE_FROM transactions and at least 1/_ONE_IN of the
# node's transactions.
_LARGE_FROM, _ONE_IN = 256, 32


def lookup_batch_heights(
    node: NodeTables, tx_ids: DataFrame, id_count: int, result_store: Results
) -> DataFrame:
    """Look up heights for the ``id_count`` rows of ``tx_ids``, choosing a strategy by batch size.

    Small batches use ``lookup_transaction_heights``. A large batch would read and shuffle the
    entire lookup table, so it scans the transactions with a Bloom filter instead and may return
    a few false positives. Refreshing the lookup table is deferred to the next small batch.
    """
    if id_count >= _LARGE_FROM and (files := _get_transaction_files(node)):
        transactions = files.read()
        if id_count * _ONE_IN >= transactions.count():
            return apply_bloom_filter(
                _filter_included_transactions(transactions), tx_ids, ["id"], id_count
            )
    return lookup_transaction_heights(node, tx_ids, result_store)


def lookup_transaction_heights(
    node: NodeTables, tx_ids: DataFrame, result_store: Results
) -> DataFrame:
    """Return ``id`` and ``anchr_height`` for the requested transactions that have a height.

    File-backed transactions are looked up by ID hash in a table in ``result_store``, which is
    first updated with any new files. Other sources are scanned and filtered directly.
    """
    if files := _get_transaction_files(node):
        candidates = _refresh_lookup(result_store, files).at(
            tx_ids.selectExpr(_ID_HASH_EXPR)
        )
    else:
        candidates = node.transactions
    return _filter_included_transactions(matching(candidates, tx_ids, ["id"]))


def _get_transaction_files(node: NodeTables) -> ParquetSource | None:
    files = node.transaction_files
    return files if files and files.rows is node.transactions else None


def _refresh_lookup(result_store: Results, files: ParquetSource) -> TieredTable:
    """Sync the lookup table with its source: append new files, or rebuild on a change or removal."""
    heights = TieredTable(result_store, "heights")
    indexed_files = TieredTable(result_store, "files")
    listing = files.listing()
    file_changes = [(None, False)]
    if indexed_files.parts:
        combined = union_by_name(
            listing.selectExpr("*", "true AS is_new"), indexed_files.read()
        )
        compared = aggregate(
            combined, listing.columns, "count(*) AS sides", "max(is_new) AS is_new"
        )
        file_changes = compared.filter("sides = 1").select("path", "is_new").collect()
    if not file_changes:
        return heights

    if all(is_new for _, is_new in file_changes):
        transactions = files.read(path for path, _ in file_changes)
        listing = listing.subtract(indexed_files.read())
    else:
        transactions = files.read()
        heights.clear()
        indexed_files.clear()
    heights.add(
        _filter_included_transactions(transactions).selectExpr("*", _ID_HASH_EXPR)
    )
    indexed_files.add(listing)
    commit_tiered_tables(result_store, [heights, indexed_files])
    return heights


def _filter_included_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select("id", "anchr_height").filter("anchr_height IS NOT NULL")
