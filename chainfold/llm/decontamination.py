"""Detect benchmark contamination in a training corpus using spaced seeds in Spark SQL.

A spaced seed hashes the words selected by a fixed mask and skips the rest (Ma, Tromp and Li, 2002).
The masks are chosen so that, for any placement of the allowed substitutions in a window, at least
one mask avoids them all (Kucherov, Noé and Roytberg, 2005). Joining on the seeds therefore has no
false negatives, and each candidate match is verified against its surrounding words (its context).

Benchmark items often share a preamble, so items with the same context for a seed are grouped into
an equivalence class and verified once. A hot seed, one shared by many classes, is replaced by
higher-weight seeds that each hash as many words as an overlap requires. This bounds the join
fan-out per document position, regardless of the number of items.
"""

from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chainfold.llm.rows import pack_documents, unpack_documents
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup

# A word is a run of letters, marks and digits, or one character of a script written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[{_CJK_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+"
_WORDS_EXPR = f"regexp_extract_all(lower(text), r'{WORD_PATTERN}', 0)"

# Split long texts into segments of this many words before generating seeds, to bound the row size.
_SEGMENT_WORDS = 1024

# The benchmark's Bloom filter has at most 2 ** _BLOOM_INDEX_BITS rows of three integers each.
_BLOOM_INDEX_BITS = 21
_BLOOM_INDEX_EXPR = f"shiftrightunsigned(seed, {64 - _BLOOM_INDEX_BITS})"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
)

# Seeds shared by more item classes than this are treated as hot. This only affects performance.
_CROWD = 32


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for matching ``window`` aligned words with up to ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed word and ``-`` an ignored word. Raises ``ValueError`` if the
    masks could miss an overlap.
    """

    masks: tuple[str, ...] = ("#######", "###--#-###", "#-#-###--##")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not all(
            mask[:1] == mask[-1:] == "#" and {*mask} <= {*"#-"} for mask in self.masks
        ):
            raise ValueError("a mask consists of # and -, and starts and ends with #")
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 words, and more than its substitutions"
            )
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss substitutions at the positions {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """Number of words spanned by all windows that can contain a seed."""
        return self.lead + self.window

    def proofs(self, mask: str) -> list[int]:
        """Return the minimal sets of context positions that confirm an overlap, as bitmasks.

        These are the windows minus their substitutions, plus the contiguous runs for short items.
        """
        seed_offsets = {self.lead + offset for offset in _hashed_offsets(mask)}
        end = self.lead + len(mask)
        min_matches = self.window - self.substitutions
        runs = (
            range(start, start + size)
            for size in range(len(mask), min_matches)
            for start in range(max(end - size, 0), self.lead + 1)
        )
        windows = (range(start, start + self.window) for start in range(self.lead + 1))
        subsets = (
            subset for window in windows for subset in combinations(window, min_matches)
        )
        return sorted(
            {
                sum(1 << n for n in subset)
                for subset in chain(runs, subsets)
                if seed_offsets <= {*subset}
            }
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Annotate each document with its overlaps with ``benchmark`` (``item_id``, ``text``).

    Words are lowercased, stripped of punctuation and compared by 64-bit hash. By default, a
    document overlaps an item if 11 of 13 aligned words match. Items of 11 words or fewer must match
    in full. This applies even to single-word items, so a common phrase flags every document that
    contains it; use ``split_short_items`` to exclude such items. An inserted or deleted word ends
    an overlap.

    Returns every input row with ``contaminated``, sorted ``item_ids``, ``n_overlap_words`` and
    merged ``overlaps`` (zero-based ``first_word``, ``n_words``). Null and empty texts never match,
    and an empty benchmark flags nothing. Items with a null id count as matches but are not listed.
    Duplicate rows get the same result, empty input gives empty output, and texts are never
    truncated.
    """
    packed_docs = pack_documents(docs)
    index = _SeedIndex(benchmark, seeds)
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.first, span.last)))"
    )
    matches = aggregate(
        _verify_candidates(index.hits(packed_docs), seeds),
        ["key"],
        "collect_set(class_id) AS classes",
        "collect_set(struct(first, last)) AS spans",
    ).selectExpr(
        "key",
        "classes",
        f"explode(array(sort_array(array_distinct({positions_expr})))) AS covered",
    )
    merged_spans_expr = """zip_with(
        filter(covered, (word, i) -> NOT get(covered, i - 1) <=> word - 1),
        filter(covered, (word, i) -> NOT get(covered, i + 1) <=> word + 1),
        (first, last) -> named_struct('first_word', first, 'n_words', last - first + 1))"""
    matches = matches.selectExpr(
        "key", "classes", "size(covered) AS words", f"{merged_spans_expr} AS spans"
    )
    matches = matches.selectExpr(
        "*", "posexplode(classes) AS (n, class_id)"
    ).selectExpr("key", "class_id", "words", "if(n = 0, spans, NULL) AS spans")
    matched_items = lookup(matches, index.classes(), ["class_id"], "inner")
    matches = aggregate(
        matched_items.selectExpr(
            "key", "words", "spans", "explode_outer(item_ids) AS item_id"
        ),
        ["key", "words"],
        "any_value(spans, true) AS spans",
        "sort_array(collect_set(item_id)) AS item_ids",
    )
    return unpack_documents(
        lookup(packed_docs, matches, ["key"]),
        docs.columns,
        contaminated="words IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        n_overlap_words="coalesce(words, 0)",
        overlaps="coalesce(spans, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    packed_docs = pack_documents(docs)
    candidates = _SeedIndex(benchmark, seeds).hits(packed_docs)
    contaminated_keys = _verify_candidates(candidates, seeds).select("key").distinct()
    return unpack_documents(
        lookup(packed_docs, contaminated_keys, ["key"], "left_anti"), docs.columns
    )


def split_short_items(
    benchmark: DataFrame, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split items into those with at least ``min_words`` words and short, empty or null ones.

    Search for the first group and only report the second: an answer like "A" matches any corpus.
    """
    has_min_words = f"size({_WORDS_EXPR}) >= {max(min_words, 1)}"
    return benchmark.filter(has_min_words), benchmark.filter(
        f"({has_min_words}) IS NOT TRUE"
    )


class _SeedIndex:
    """Index from benchmark seeds to item classes and their context words.

    A Bloom filter prunes most corpus seeds before the shuffle, and a second one identifies hot
    seeds. Both have a bounded size regardless of the benchmark. A larger benchmark only raises the
    false positive rate, to about 1 in 30 at ten million words.
    """

    def __init__(self, benchmark: DataFrame, seeds: SpacedSeeds):
        self._seeds = seeds
        self._lengths = _get_short_item_lengths(benchmark, seeds)
        item_seeds = _explode_seeds(
            benchmark, "item_id", seeds, self._lengths, whole=True
        )
        class_counts = aggregate(
            item_seeds, ["seed"], "count(DISTINCT xxhash64(context)) AS classes"
        )
        self._bitmap = aggregate(
            class_counts,
            [f"{_BLOOM_INDEX_EXPR} AS slot"],
            f"bit_or({_BLOOM_MASK_EXPR}) AS marks",
            f"bit_or(if(classes > {_CROWD}, {_BLOOM_MASK_EXPR}, 0L)) AS crowded",
        )
        min_matches_expr = f"least(n_words, {seeds.window - seeds.substitutions})"
        self._wanted = aggregate(
            self._sieved(item_seeds).filter(
                f"proof IS NULL OR bit_count(proof) = {min_matches_expr}"
            ),
            ["seed", f"{min_matches_expr} AS enough", "context AS expected"],
            "sort_array(collect_set(item_id)) AS item_ids",
        ).selectExpr("*", "unhex(md5(to_json(item_ids))) AS class_id")

    def classes(self) -> DataFrame:
        """Return the mapping from ``class_id`` to ``item_ids``."""
        return self._wanted.select("class_id", "item_ids").distinct()

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return candidate matches by joining positions in keyed texts to item classes on seed."""
        probes = self._sieved(_explode_seeds(rows, "key", self._seeds, self._lengths))
        return probes.drop("n_words", "proof").join(
            self._wanted.drop("item_ids"), "seed"
        )

    def _sieved(self, seeds_df: DataFrame) -> DataFrame:
        """Apply the Bloom filter and expand each hot seed into one masked context per ``proof``.

        Documents and items use the same filter, so false positives affect both sides consistently.
        """
        bloom_condition = (
            f"slot = {_BLOOM_INDEX_EXPR} AND ({_BLOOM_MASK_EXPR}) & ~marks = 0"
        )
        proofs = [
            self._seeds.proofs(mask) for mask in _all_masks(self._seeds, self._lengths)
        ]
        mask_proofs_expr = f"from_json('{proofs}', 'array<array<bigint>>')[mask]"
        masked_context_expr = (
            "transform(context, (word, i) -> if(getbit(proof, i) = 1, word, NULL))"
        )
        rehashed_seed_expr = "xxhash64(proof, context)"
        return (
            seeds_df.join(broadcast(self._bitmap), expr(bloom_condition))
            .selectExpr(
                "*",
                f"explode_outer(if(({_BLOOM_MASK_EXPR}) & ~crowded = 0, {mask_proofs_expr}, NULL)) proof",
            )
            .withColumn(
                "context", expr(f"if(proof IS NULL, context, {masked_context_expr})")
            )
            .filter("proof IS NULL OR size(array_compact(context)) = bit_count(proof)")
            .withColumn("seed", expr(f"if(proof IS NULL, seed, {rehashed_seed_expr})"))
            .drop("mask", *self._bitmap.columns)
        )


def _verify_candidates(candidates: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return confirmed overlaps: document ``key``, ``class_id``, ``first`` and ``last`` word."""
    match_bits_expr = " | ".join(
        f"if(context[{i}] = expected[{i}], {1 << i}L, 0L)" for i in range(seeds.context)
    )
    window_exprs = (
        f"agreeing & {(2**seeds.window - 1) << shift}L"
        for shift in range(seeds.lead + 1)
    )
    verified_bits_expr = " | ".join(
        f"if(bit_count({bits}) >= enough, {bits}, 0L)" for bits in window_exprs
    )
    position_template = f"position - {seeds.lead + 1} + length(bin({{}}))"
    # Use generators because the optimizer would inline a plain alias at every reference.
    return (
        candidates.selectExpr("*", f"explode(array({match_bits_expr})) AS agreeing")
        .selectExpr("*", f"explode(array({verified_bits_expr})) AS proven")
        .filter("proven <> 0")
        .selectExpr(
            "key",
            "class_id",
            f"{position_template.format('proven & -proven')} AS first",
            f"{position_template.format('proven')} AS last",
        )
    )


def _get_short_item_lengths(benchmark: DataFrame, seeds: SpacedSeeds) -> list[int]:
    """Return the distinct word counts of non-empty items that are shorter than every mask."""
    word_counts = benchmark.selectExpr(f"size({_WORDS_EXPR}) AS n_words")
    short_lengths = word_counts.filter(
        f"n_words BETWEEN 1 AND {min(map(len, seeds.masks)) - 1}"
    )
    return sorted(length for (length,) in short_lengths.distinct().collect())


def _all_masks(seeds: SpacedSeeds, short_lengths: list[int]) -> list[str]:
    return [*seeds.masks, *("#" * length for length in short_lengths)]


def _explode_seeds(
    rows: DataFrame,
    owner: str,
    seeds: SpacedSeeds,
    short_lengths: list[int],
    whole: bool = False,
) -> DataFrame:
    """Generate a ``seed`` and its ``context`` for each ``mask`` at every valid ``position``.

    Each of ``short_lengths`` adds a contiguous mask, which must span the entire text if ``whole``
    is true.
    """
    word_hashes_expr = f"transform({_WORDS_EXPR}, word -> xxhash64(word))"
    pad_template = "array_repeat(bigint(NULL), {})"
    padded_expr = f"concat({pad_template.format(seeds.lead)}, {word_hashes_expr}, {pad_template.format(seeds.window)})"
    segments_expr = f"""transform(sequence(0, size(words) - {seeds.context}, {_SEGMENT_WORDS}),
        start -> named_struct(
            'start', start,
            'segment', slice(words, start + 1, {_SEGMENT_WORDS + seeds.context})))"""
    seed_exprs = []
    for mask_index, mask in enumerate(_all_masks(seeds, short_lengths)):
        word_exprs = [
            f"get(segment, step + {seeds.lead + offset})"
            for offset in _hashed_offsets(mask)
        ]
        skip_condition = f"{word_exprs[-1]} IS NULL"
        if whole and mask not in seeds.masks:
            skip_condition += f" OR n_words <> {len(mask)}"
        seed_exprs.append(
            f"if({skip_condition}, NULL, xxhash64({mask_index}, {', '.join(word_exprs)}))"
        )
    steps_expr = f"sequence(0, greatest(size(segment) - {seeds.context} - 1, 0))"
    return (
        rows.filter("text <> ''")
        .selectExpr(owner, f"explode(array({padded_expr})) AS words")
        .selectExpr(
            owner, f"explode(array(size(words) - {seeds.context})) AS n_words", "words"
        )
        .selectExpr(owner, "n_words", f"inline({segments_expr})")
        .selectExpr("*", f"explode({steps_expr}) AS step")
        .selectExpr("*", f"posexplode(array({', '.join(seed_exprs)})) AS (mask, seed)")
        .filter("seed IS NOT NULL")
        .selectExpr(
            owner,
            "n_words",
            "mask",
            "seed",
            "start + step AS position",
            f"slice(segment, step + 1, {seeds.context}) AS context",
        )
    )
