"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

A document's sketch is the k smallest hashes of its shingles under a single hash function. An
inverted index on those hashes generates candidate pairs, the sketch of each pair's union estimates
its similarity, and pairs that may meet the threshold are verified on their full shingle sets.

Two similar sketches must share one of their rarest values (Bayardo, Ma and Srikant, 2007), so only
those are indexed (prefix filtering) and common boilerplate generates no candidates. Each document
is first compared with the most representative member of its posting lists, which connects a very
large group in linear time. Members outside a list's largest group are then compared with all the
others. Tasks process tiles of bounded size and return spanning edges rather than all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from xxhash import xxh3_64_intdigest

from chainfold.llm.batches import with_computed_columns
from chainfold.llm.rows import pack_documents, unpack_documents
from chainfold.llm.shingle_sets import (
    bottom_sketches,
    count_pairwise_overlaps,
    build_shingle_sets,
    compare_union_sketches,
)
from chainfold.operators.components import label_components, union_find
from chainfold.operators.grouping import aggregate, first_per_key
from chainfold.operators.joins import lookup, matching, with_group_aggregates
from chainfold.storage.scratch import Scratch

# Approximate maximum number of shingles per slab (a hash bucket of documents). Each document also
# adds a fixed overhead to the weight, which bounds the number of documents per slab.
SLAB_WEIGHT = 2**19
_WEIGHT = "n_shingles + 512"

# Maximum number of rows in a Bloom filter. Each row holds a word index and its bits.
_BLOOM_FILTER_WORDS = 2**21

_SKETCH_BATCH_BYTES = 2**19
_TILE_COLUMNS = "tile bigint, node bigint, label bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets meet a Jaccard similarity ``threshold``.

    With sketches of ``sketch_size`` values, the false negative probability is at most
    ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs. There
    are no false negatives between sets that fit entirely in their sketches.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.sketch_size < 1:
            raise ValueError("shingles need a word, and sketches a value")
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")

    @cached_property
    def least_shared(self) -> int:
        """Chernoff lower bound on the number of values a matching pair shares in a full sketch."""
        size = self.sketch_size
        expected = float(self.threshold)

        def kl_divergence(observed: float) -> float:
            return observed * log(observed / expected) + (1 - observed) * log(
                (1 - observed) / (1 - expected)
            )

        below_expected = range(1, int(expected * size))
        tail_counts = [
            n
            for n in below_expected
            if size * kl_divergence(n / size) >= -log(self.miss_chance)
        ]
        return max(tail_counts, default=0)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        numerator, denominator = np.array(self.threshold.as_integer_ratio(), np.int64)
        return denominator * intersection >= numerator * union

    def listed(self, n_shingles: str) -> str:
        """Return SQL for the prefix length to index: one more value than a match can be missing."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_difference = f"{n_shingles} * {denominator - numerator} div {numerator}"
        return f"least({max_difference}, {self.sketch_size - self.least_shared}) + 1"


def find_similar_groups(
    docs: DataFrame, scratch: Scratch, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``is_first``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is
    represented by the distinct shingles of its full text; a text shorter than the shingle width
    yields one shingle. Groups are the connected components of the similarity graph. Null and blank
    texts have no shingles and match nothing, not even each other.

    A group's first document is the one with the smallest ``doc_id``, which becomes the
    ``component_id``. Null ids sort last, and ties are broken by a hash of the text. Duplicate rows
    get the same result, other columns are ignored, and empty input returns no rows.
    """
    labelled = _labelled(pack_documents(docs), scratch, similarity)
    return with_group_aggregates(
        labelled, ["label"], "node", "min(key) AS first"
    ).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key = first AS is_first",
    )


def drop_similar(
    docs: DataFrame, scratch: Scratch, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, the first, for each group from ``find_similar_groups``."""
    rows = pack_documents(docs)
    first_keys = aggregate(
        _labelled(rows, scratch, similarity), ["label"], "min(key) AS key"
    )
    deduplicated = first_per_key(
        matching(rows, first_keys, ["key"]), ["key"], ["to_json(rest)"]
    )
    return unpack_documents(deduplicated, docs.columns)


def _labelled(
    rows: DataFrame, scratch: Scratch, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, unique ``node`` id and component ``label``.

    Among exact duplicates, only the first node takes part in the similarity search.
    """
    sketches = scratch.stage(_compute_sketches(rows, similarity))
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = with_group_aggregates(
        non_empty.select("node", "digest"), ["digest"], "node", "min(node) AS label"
    )
    exact_duplicates = scratch.stage(
        exact_duplicates.filter("node <> label").select("node", "label")
    )
    distinct_docs = lookup(
        non_empty, exact_duplicates.select("node"), ["node"], "left_anti"
    )
    candidates, shared_values = _find_candidates(
        distinct_docs, non_empty, similarity, scratch
    )
    postings = _members(
        _select_rarest_values(candidates, shared_values, similarity), scratch
    )
    texts = scratch.stage(_get_candidate_texts(candidates, rows))
    merge_labels = partial(
        _compute_merged_labels,
        sketches=candidates,
        texts=texts,
        by=similarity,
        scratch=scratch,
    )

    labels = merge_labels(_build_hub_tiles(postings))
    labelled = sketches.selectExpr("key", "n_shingles", "node", "node AS label")
    labelled = _relabel(_relabel(labelled, exact_duplicates), labels)
    tiles, metrics = scratch.stage_measured(
        _build_unresolved_tiles(_bundle_posting_lists(_relabel(postings, labels)))
    )
    return _relabel(labelled, merge_labels(tiles)) if metrics["count"] else labelled


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_fn = partial(
        bottom_sketches, width=similarity.shingle_words, size=similarity.sketch_size
    )
    schema = "n_shingles bigint, sketch array<bigint>"
    texts = rows.select("key", "text")
    return with_computed_columns(
        texts, sketch_fn, schema, batch_bytes=_SKETCH_BATCH_BYTES
    ).selectExpr(
        "* EXCEPT (text)",
        "unhex(sha2(text, 256)) AS digest",
        "monotonically_increasing_id() AS node",
    )


def _find_candidates(
    distinct_docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return distinct candidate documents and each shared value's document count (``holders``).

    Values unique to one sketch are the rarest. Most documents have enough of them to rule out any
    match. For the rest, ``wanted`` is the number of values left to index.
    """
    postings = distinct_docs.selectExpr("node", "explode(sketch) AS value")
    frequencies = aggregate(
        postings, ["value"], "count(*) AS holders", "min(node) AS node"
    )
    group_keys = [
        "if(holders = 1, node, NULL) AS node",
        "if(holders > 1, value, NULL) AS value",
    ]
    counts = scratch.stage(
        aggregate(frequencies, group_keys, "sum(holders) AS holders")
    )
    unique_counts = counts.filter("node IS NOT NULL").selectExpr(
        "node", "holders AS private"
    )
    shared_values = counts.filter("value IS NOT NULL").drop("node")

    remaining_prefix = (
        f"int({similarity.listed('n_shingles')} - coalesce(private, 0)) AS wanted"
    )
    prefix_lengths = lookup(distinct_docs, unique_counts, ["node"]).selectExpr(
        "node", remaining_prefix
    )
    prefix_lengths = scratch.stage(prefix_lengths.filter("wanted > 0"))
    return (
        scratch.stage(
            _sieved(sketches, prefix_lengths, "node").join(prefix_lengths, "node")
        ),
        shared_values,
    )


def _get_candidate_texts(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    # Cast to the staged key type so the deduplication and the join share one shuffle of the texts.
    rows = rows.select(rows["key"].cast(candidates.schema["key"].dataType), "text")
    texts = first_per_key(_sieved(rows, candidates, "key"), ["key"], ["key"])
    return texts.join(candidates, "key").selectExpr(
        "node", "make_valid_utf8(text) AS text"
    )


def _sieved(rows: DataFrame, wanted: DataFrame, join_key: str) -> DataFrame:
    """Prefilter to rows whose join key may occur in ``wanted``, reducing the join's shuffle.

    Uses a Bloom filter of bounded size, with a false positive rate of 7% at ten million keys.
    """
    word_index = f"pmod(shiftright(xxhash64({join_key}), 6), {_BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({join_key}) & 63))"
    bloom_filter = aggregate(
        wanted, [f"{word_index} AS word"], f"bit_or({bit_mask}) AS bits"
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"word = {word_index} AND bits & {bit_mask} <> 0"),
        "left_semi",
    )


def _select_rarest_values(
    candidates: DataFrame, shared_values: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's rarest shared values; ``typical`` scores how common its values are."""
    postings = candidates.selectExpr(
        "node", "n_shingles", "wanted", "explode(sketch) AS value"
    )
    ranked = aggregate(
        lookup(postings, shared_values, ["value"], "inner"),
        ["node", "n_shingles", "wanted"],
        "sort_array(collect_list(struct(holders, value))).value AS by_rarity",
        f"sum(holders) / least(n_shingles, {similarity.sketch_size}) AS typical",
    )
    rarest_values = "explode(slice(by_rarity, 1, wanted)) AS value"
    return ranked.selectExpr("node", "n_shingles", "typical", rarest_values)


def _members(listed: DataFrame, scratch: Scratch) -> DataFrame:
    """Return posting lists with multiple members, with the most representative as the ``hub``."""
    listed = scratch.stage(listed)
    posting_lists = aggregate(
        listed, ["value"], "max(struct(typical, node)) AS hub", "count(*) AS length"
    )
    postings = lookup(listed, posting_lists.filter("length > 1"), ["value"], "inner")
    return scratch.stage(
        postings.selectExpr("value", "node", "node AS label", "n_shingles", "hub")
    )


def _build_hub_tiles(postings: DataFrame) -> DataFrame:
    """Assign each node to one ``tile`` with its top-scoring hub and other nodes of that hub."""
    spokes = aggregate(postings, ["node", "n_shingles"], "max(hub).node AS hub")
    spokes = spokes.filter("node <> hub")
    hubs = aggregate(spokes, ["hub"], f"{_slab_count_expr(f'sum({_WEIGHT})')} AS slabs")
    assignments = lookup(spokes, hubs, ["hub"], "inner").selectExpr(
        "hub", "node", "pmod(hash(node), slabs) AS slab"
    )
    assignments = assignments.union(
        hubs.selectExpr("hub", "hub", "explode(sequence(0, slabs - 1))")
    )
    return assignments.selectExpr(
        "xxhash64(hub, slab) AS tile", "node", "node AS label"
    )


def _bundle_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge posting lists that still span several labels, deduplicating members per ``bundle``.

    Near-duplicates share many posting lists, so these are searched together. Lists are merged if
    they have the same majority label or their label sets have the same two MinHash values.
    """
    posting_lists = aggregate(
        aggregate(postings, ["value", "label"], "count(*) AS size"),
        ["value"],
        "count(*) AS labels",
        "if(2 * max(size) > sum(size), max_by(label, size),"
        " xxhash64(min(xxhash64(1, label)), min(xxhash64(2, label)))) AS bundle",
    )
    bundled = lookup(postings, posting_lists.filter("labels > 1"), ["value"], "inner")
    return bundled.select("bundle", "node", "label", "n_shingles").distinct()


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a bundle except those within its highest-weight ``label``.

    Members with other labels go in the first slabs, each of which is paired with every other slab.
    """
    bundles = aggregate(
        aggregate(members, ["bundle", "label"], f"sum({_WEIGHT}) AS weight"),
        ["bundle"],
        "max(struct(weight, label)).label AS main",
        f"{_slab_count_expr('max(weight)')} AS main_slabs",
        f"{_slab_count_expr('sum(weight) - max(weight)')} AS stray_slabs",
    )
    assignments = lookup(members, bundles, ["bundle"], "inner").selectExpr(
        "*",
        "if(label = main, stray_slabs, 0)"
        " + pmod(hash(node), if(label = main, main_slabs, stray_slabs)) AS slab",
        "explode(sequence(0, stray_slabs + if(label = main, 0, main_slabs) - 1)) AS other",
    )
    tile_id = "xxhash64(bundle, least(slab, other), greatest(slab, other)) AS tile"
    return assignments.filter("slab <> other").selectExpr(tile_id, "node", "label")


def _slab_count_expr(weight: str) -> str:
    return f"int(ceil(({weight}) / {SLAB_WEIGHT}))"


def _compute_merged_labels(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    by: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Map each old label (``node``) with a verified edge in any tile to its merged ``label``."""
    tile_sketches = lookup(
        tiles, sketches.select("node", "n_shingles", "sketch"), ["node"], "inner"
    )
    candidates = _per_tile(
        tile_sketches, partial(_split_tiles_by_estimate, by=by), _TILE_COLUMNS
    ).distinct()
    verify = partial(_verify_edges, by=by)
    edges = _per_tile(
        lookup(candidates, texts, ["node"], "inner"), verify, "a bigint, b bigint"
    )
    return scratch.stage(label_components(edges, scratch))


def _per_tile(
    members: DataFrame, tile_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = np.unique(batch["tile"], return_index=True)[1]
            pending = [batch[starts[-1] :]]
            if len(starts) > 1:
                yield pa.concat_batches(
                    [tile_fn(batch[start:end]) for start, end in pairwise(starts)]
                )
        yield from map(tile_fn, pending)

    sorted_members = members.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_members.mapInArrow(process_partition, schema)


def _split_tiles_by_estimate(
    members: pa.RecordBatch, by: SimilarityConfig
) -> pa.RecordBatch:
    """Split a tile into components by estimated similarity, each keyed by a hash of its nodes."""
    nodes, labels, sizes = (
        members[name].to_numpy() for name in ("node", "label", "n_shingles")
    )
    fits_in_sketch = sizes <= by.sketch_size
    intersection, union = compare_union_sketches(
        members["sketch"].to_numpy(zero_copy_only=False), fits_in_sketch
    )
    is_candidate = (intersection > 0) & (
        intersection * by.sketch_size >= union * by.least_shared
    )
    # The sampled difference is a lower bound on the true difference, and is exact for small sets.
    min_difference = np.maximum(
        union - intersection, np.abs(np.subtract.outer(sizes, sizes))
    )
    size_sums = np.add.outer(sizes, sizes)
    is_candidate &= by.reached(
        size_sums - min_difference, size_sums + min_difference
    ) & (labels[:, None] != labels)

    roots = union_find(np.arange(len(nodes)), *np.nonzero(is_candidate))
    component_sizes = np.bincount(roots)
    tile_ids = np.zeros(len(nodes), np.uint64)
    for root in np.flatnonzero(component_sizes > 1):
        tile_ids[roots == root] = xxh3_64_intdigest(nodes[roots == root])
    subtiles = pa.record_batch(
        {"tile": tile_ids.view(np.int64), "node": nodes, "label": labels}
    )
    return subtiles.filter(component_sizes[roots] > 1)


def _verify_edges(members: pa.RecordBatch, by: SimilarityConfig) -> pa.RecordBatch:
    """Return edges between labels that span a tile's components under exact Jaccard similarity."""
    shingle_sets, _ = build_shingle_sets(members["text"], by.shingle_words)
    sizes = np.array([*map(len, shingle_sets)])
    labels = members["label"].to_numpy()
    intersection = count_pairwise_overlaps(shingle_sets)
    is_match = by.reached(intersection, np.add.outer(sizes, sizes) - intersection)
    root_labels = labels[
        union_find(np.arange(len(shingle_sets)), *np.nonzero(is_match))
    ]
    return pa.record_batch({"a": root_labels, "b": labels}).filter(
        root_labels != labels
    )


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    label_mapping = labels.selectExpr("node AS label", "label AS merged")
    rows = lookup(rows, label_mapping, ["label"])
    return rows.selectExpr(
        "* EXCEPT (label, merged)", "coalesce(merged, label) AS label"
    )
