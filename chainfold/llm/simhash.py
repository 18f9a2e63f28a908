"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

Each table row holds a fingerprint's Hamming distances to 64 pivot fingerprints. By the triangle
inequality, the maximum difference between two rows is a lower bound on the distance between their
fingerprints. Pairs whose bound exceeds the threshold are pruned, and only the rest are verified.

A single table for the whole corpus would be scanned once per fingerprint, so it is sharded by
blocks of bits such that any two near-duplicate fingerprints share a shard (Manku, Jain and Das
Sarma, 2007). Skewed shards are split into sub-partitions (slabs), which are first searched
independently. This connects most of a large near-duplicate group, so its members need not be
compared across slabs. No step drops an edge that would change the connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from chainfold.llm.batches import with_computed_columns
from chainfold.llm.rows import pack_documents, unpack_documents
from chainfold.operators.components import label_components, union_find
from chainfold.operators.grouping import aggregate, first_per_key
from chainfold.operators.joins import lookup, with_group_aggregates
from chainfold.storage.scratch import Scratch

HASH_SEED = 42

# Approximate maximum number of fingerprints per slab. A tile compares two slabs of a shard.
SLAB_ROWS = 1024

# Approximate maximum number of unrelated fingerprints per shard, used to choose shard granularity.
_SHARD_ROWS = 64
_SHINGLE_BATCH_SIZE = 2**15

# Rows of a Hadamard matrix. Because they are orthogonal, the maximum difference between two table
# rows is at least the square root of the Hamming distance, so distant pairs are always pruned.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)


def find_near_duplicate_groups(
    docs: DataFrame, scratch: Scratch, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of all shingles of ``shingle_words`` words. Long texts are
    not truncated, texts with fewer words form a single shingle, and null or blank texts have
    fingerprint 0. Documents are linked if their fingerprints differ in at most ``max_distance``
    bits, and each connected component is a group.

    A group's first document is the one with the smallest ``doc_id``, which becomes the
    ``component_id``. Null ids sort last, and a hash of the text breaks ties. Duplicate rows get the
    same result, and empty input returns no rows. Only fingerprints and ids are shuffled.
    """
    return _assign_groups(
        pack_documents(docs), scratch, shingle_words, max_distance
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unchanged row, the first document, per group from ``find_near_duplicate_groups``."""
    packed_df = pack_documents(docs)
    first_keys = _labelled(packed_df, scratch, shingle_words, max_distance)
    first_keys = aggregate(first_keys, ["label"], "min(key) AS key")
    # Cast to the staged key type so that the deduplication and the join share one shuffle.
    packed_df = packed_df.withColumn(
        "key", packed_df["key"].cast(first_keys.schema["key"].dataType)
    )
    deduplicated_df = first_per_key(packed_df, ["key"], ["to_json(rest)"])
    return unpack_documents(
        deduplicated_df.join(first_keys, "key", "left_semi"), docs.columns
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority_bits.tobytes(), signed=True)


def label_fingerprints(
    fingerprints_df: DataFrame, scratch: Scratch, max_distance: int, expected_rows: int
) -> DataFrame:
    """Add a connected component ``label``, linking ``fingerprint`` values within ``max_distance``.

    ``expected_rows`` only tunes the number of shards.
    """
    shard_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in _build_bit_masks(max_distance, expected_rows)
    )
    members_df = fingerprints_df.select("fingerprint").distinct()
    members_df = members_df.selectExpr(
        "fingerprint", f"explode(array({shard_exprs})) AS shard"
    )
    skewed_shards = aggregate(
        members_df, ["shard"], f"{_slab_count_expr('count(*)')} AS slabs"
    ).filter("slabs > 1")
    skewed_shards, stats = scratch.stage_measured(skewed_shards)

    slab_expr = "pmod(hash(shard, fingerprint), coalesce(slabs, 1))"
    single_slab_tiles = lookup(members_df, skewed_shards, ["shard"]).selectExpr(
        f"xxhash64(shard, {slab_expr}) AS tile", "0Y AS side", "fingerprint"
    )
    labels = label_components(
        _near_links(single_slab_tiles, "fingerprint", max_distance), scratch
    )
    fingerprints_df = _relabel(fingerprints_df, "fingerprint", labels)
    if not stats["count"]:
        return fingerprints_df

    members_df = _relabel(
        lookup(members_df, skewed_shards, ["shard"], "left_semi"), "fingerprint", labels
    )
    edges = _near_links(
        _build_unresolved_tiles(scratch.stage(members_df)), "label", max_distance
    )
    return _relabel(fingerprints_df, "label", label_components(edges, scratch))


def _build_unresolved_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a shard, except those within its most frequent ``label``.

    Members with other labels are assigned to the first slabs, and each of those slabs is paired
    with every slab in the shard.
    """
    shard_stats = aggregate(
        aggregate(members_df, ["shard", "label"], "count(*) AS size"),
        ["shard"],
        "max(struct(size, label)).label AS main",
        f"{_slab_count_expr('max(size)')} AS main_slabs",
        f"{_slab_count_expr('sum(size) - max(size)')} AS stray_slabs",
    )
    return (
        lookup(members_df, shard_stats.filter("stray_slabs > 0"), ["shard"], "inner")
        .selectExpr(
            "*",
            "if(label = main, stray_slabs + pmod(hash(fingerprint), main_slabs),"
            " pmod(hash(fingerprint), stray_slabs)) AS slab",
            "explode(sequence(0, stray_slabs + if(label = main, 0, main_slabs) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(shard, least(slab, other), greatest(slab, other)) AS tile",
            "tinyint(sign(slab - other)) AS side",
            "fingerprint",
            "label",
        )
    )


def _slab_count_expr(rows: str) -> str:
    return f"int(ceil(({rows}) / {SLAB_ROWS}))"


def _near_links(tiles: DataFrame, node: str, limit: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ``node`` values of near-duplicates in each tile.

    The edges form spanning forests, so there are never more edges than tile members.
    """
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.selectExpr(
        "tile", "side", "fingerprint", f"{node} AS node"
    ).mapInArrow(partial(_find_tile_edges, limit=limit), "a bigint, b bigint")


def _relabel(rows: DataFrame, node: str, labels: DataFrame) -> DataFrame:
    """Set ``label`` to the component of each row's ``node``, or to the node itself if isolated."""
    rows = lookup(rows, labels.selectExpr(f"node AS {node}", "label AS merged"), [node])
    return rows.withColumn("label", coalesce("merged", node)).drop("merged")


def _assign_groups(
    rows: DataFrame, scratch: Scratch, shingle_words: int, limit: int
) -> DataFrame:
    labelled_df = _labelled(rows, scratch, shingle_words, limit)
    return with_group_aggregates(labelled_df, ["label"], "key", "min(key) AS first")


def _labelled(
    rows: DataFrame, scratch: Scratch, shingle_words: int, limit: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and connected component ``label``."""
    if shingle_words < 1 or not 0 <= limit <= 8:
        raise ValueError(
            "shingles need a word, and max_distance must be between 0 and 8"
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast("binary").to_pylist()
            ]
        ]

    fingerprints_df = with_computed_columns(
        rows.select("key", "text"), compute_fingerprints, "fingerprint bigint"
    )
    fingerprints_df, stats = scratch.stage_measured(fingerprints_df.drop("text"))
    return label_fingerprints(fingerprints_df, scratch, limit, stats["count"])


def _build_bit_masks(limit: int, rows: int) -> list[int]:
    """Build bit masks such that fingerprints within ``limit`` bits match under at least one."""
    blocks_per_mask = next(
        (n for n in (1, 2, 3) if rows <= _SHARD_ROWS << 64 * n // (limit + n)), 4
    )
    n_blocks = limit + blocks_per_mask
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array([*map(sum, combinations(block_masks, blocks_per_mask))], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = np.searchsorted(batch["tile"], batch["tile"][-1].as_py())
        pending = [batch[last_tile_start:]]
        yield _find_spanning_edges(batch[:last_tile_start], limit)
    yield from (_find_spanning_edges(remainder, limit) for remainder in pending)


def _find_spanning_edges(batch: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    """Find spanning forest edges in a batch of complete tiles by scanning forward from each row.

    Rows are sorted by their first pivot distance, so a row's scan stops once that distance alone
    differs by more than ``limit``. Runs of rows already in the same component are skipped.
    """
    tile, side, hashes, nodes = (column.to_numpy() for column in batch.columns)
    pivot_dists = np.bitwise_count(hashes.view(np.uint64)[:, None] ^ PIVOTS).astype(
        np.int8
    )
    order = np.lexsort((pivot_dists[:, 0], tile))
    tile, side, hashes, nodes, pivot_dists = (
        array[order] for array in (tile, side, hashes, nodes, pivot_dists)
    )

    _, first_indices, node_indices = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    roots = first_indices[node_indices]
    sort_keys = 128 * _run_ends(tile) + pivot_dists[:, 0]
    scan_ends = np.searchsorted(sort_keys, sort_keys + limit, "right")
    run_ends = _run_ends(roots)

    a = b = np.arange(len(hashes))
    while len(a):
        b = np.where(roots[a] == roots[b], run_ends[b], b + 1)
        is_active = b < scan_ends[a]
        a, b = a[is_active], b[is_active]
        candidates = np.flatnonzero((side[a] == -side[b]) & (roots[a] != roots[b]))
        candidates = candidates[
            np.abs(pivot_dists[a[candidates]] - pivot_dists[b[candidates]]).max(axis=1)
            <= limit
        ]
        candidates = candidates[
            np.bitwise_count(
                (hashes[a[candidates]] ^ hashes[b[candidates]]).view(np.uint64)
            )
            <= limit
        ]
        if len(candidates):
            roots = union_find(roots, a[candidates], b[candidates])
            run_ends = _run_ends(roots)
    non_roots = first_indices[roots[first_indices] != first_indices]
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the exclusive end index of its run of equal values."""
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    return np.repeat(ends, np.diff(ends, prepend=0))
