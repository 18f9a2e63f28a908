"""Quality filters that reject text whose compression ratio is unusual for prose of its length."""

import json
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor

from chainfold.functions.sql import quoted
from chainfold.llm.batches import with_computed_columns
from chainfold.llm.rows import select_with_added_columns
from chainfold.llm.words import TextSegments
from chainfold.operators.grouping import aggregate
from chainfold.storage.scratch import Scratch

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)},"
    " n_bytes bigint, script int, length_class int, ratio double, chunks array<double>"
)

# The histogram has four length classes per doubling plus one for chunks, and bins ratios to 0.001.
# Each text adds one unit of weight to its length class and splits another across its chunks.
_CLASSES_PER_DOUBLING = 4
_LENGTH_CLASS_STARTS = (
    0,
    *(ceil(16 * 2 ** (n / _CLASSES_PER_DOUBLING)) for n in range(108)),
)
_CHUNK_CLASS = -1
_RATIO_STEPS = 1000
_DOCUMENT_WEIGHT = 2**20

# Scripts are classified by bytes per code point: Latin, mixed, other alphabets, and ideographs.
_SCRIPT_THRESHOLDS = (1.25, 1.55, 2.2)


class Band(NamedTuple):
    """Allowed range of the compressed-to-raw size ratio for texts of at least ``from_bytes``."""

    from_bytes: int
    low: float
    high: float


# These bands accept prose in alphabetic and ideographic scripts but reject base64. Longer texts
# compress better, while very short ones grow regardless of content because of frame overhead.
# They are outer bounds, which ``fit_quality_rules`` narrows for a given corpus.
PROSE_BANDS = (
    Band(0, 0.35, inf),
    Band(256, 0.30, 0.98),
    Band(512, 0.26, 0.90),
    Band(1024, 0.22, 0.78),
    Band(2048, 0.20, 0.72),
    Band(4096, 0.18, 0.68),
    Band(16384, 0.15, 0.62),
    Band(65536, 0.12, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept. All bounds are inclusive.

    If ``by_script`` is set, each text is checked against the rules for its script.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[Band, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    zstd_level: int = 3
    chunk_band: Band | None = None
    by_script: tuple["QualityRules", ...] = ()

    def __post_init__(self) -> None:
        starts = [band.from_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)) or self.chunk_bytes < 1:
            raise ValueError(
                "bands must ascend from 0 bytes, and chunks cannot be empty"
            )

    def band(self, size: int) -> Band:
        """Return the band for a text or chunk of ``size`` bytes."""
        return self.bands[
            bisect_right(self.bands, size, key=lambda band: band.from_bytes) - 1
        ]


@dataclass(frozen=True)
class Tolerance:
    """Number of deviations a ratio may be ``below`` or ``above`` the median for its length.

    The upper tolerance is wider because names and numbers make good text less compressible. The
    deviation is at least ``min_deviation`` times the median, and estimating it requires
    ``min_texts`` texts.
    """

    below: float = 4.0
    above: float = 6.0
    min_deviation: float = 0.015
    min_texts: int = 30

    def limits(self, median: float, deviation: float) -> tuple[float, float]:
        """Return the minimum and maximum allowed ratios."""
        deviation = max(deviation, self.min_deviation * median)
        return median - self.below * deviation, median + self.above * deviation


def fit_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tolerance: Tolerance = Tolerance(),
) -> QualityRules:
    """Return ``rules`` with the bands narrowed to the compression ratios typical of ``docs``.

    Every distinct text that passes the given rules is counted in a histogram whose size does not
    grow with the corpus. Bounds come from medians and median absolute deviations, which are robust
    to a minority of low-quality texts. Compressibility varies by script, so each script is fitted
    separately. A script with too few texts keeps the given bands.
    """
    return _fit_rules_from_metrics(
        _with_quality_metrics(docs, [], rules), rules, tolerance
    )


def _fit_rules_from_metrics(
    metrics_df: DataFrame, rules: QualityRules, tolerance: Tolerance
) -> QualityRules:
    distinct_df = (
        _with_rejection_reason(metrics_df, rules)
        .selectExpr(
            "digest",
            "reason IS NULL AS kept",
            "script",
            "length_class",
            "ratio",
            "chunks",
        )
        .distinct()
    )
    template = f"named_struct('class', {{}}, 'step', int(round({{}} * {_RATIO_STEPS})), 'weight', {{}})"
    text_expr = template.format("length_class", "ratio", f"{_DOCUMENT_WEIGHT}L")
    chunk_expr = template.format(
        _CHUNK_CLASS, "chunk", f"ceil({_DOCUMENT_WEIGHT} / size(chunks))"
    )
    samples = f"if(kept, array_append(transform(chunks, chunk -> {chunk_expr}), {text_expr}), NULL)"
    samples = distinct_df.selectExpr("script", f"inline({samples})")
    bins_df = aggregate(samples, ["script", "class", "step"], "sum(weight)")
    histograms = [defaultdict(Counter) for _ in range(len(_SCRIPT_THRESHOLDS) + 1)]
    for script, length_class, ratio_bin, weight in bins_df.collect():
        histograms[script][length_class][ratio_bin / _RATIO_STEPS] = (
            weight / _DOCUMENT_WEIGHT
        )
    return replace(
        rules,
        by_script=tuple(
            _fit_script_rules(by_class, rules, tolerance) for by_class in histograms
        ),
    )


def _fit_script_rules(
    histograms: dict[int, Counter], rules: QualityRules, tolerance: Tolerance
) -> QualityRules:
    chunk_ratios = histograms.pop(_CHUNK_CLASS, Counter())
    chunk_band = rules.chunk_band or rules.band(rules.chunk_bytes)
    if chunk_ratios.total() >= tolerance.min_texts:
        chunk_band = _narrowed(
            chunk_band,
            rules.chunk_bytes,
            *tolerance.limits(*_median_and_mad(chunk_ratios)),
        )
    return replace(
        rules, bands=_fit_bands(histograms, rules, tolerance), chunk_band=chunk_band
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and a rejection ``reason`` to the documents.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` flags documents with too few words or too many repeated words.

    Each text is compressed with Zstandard, both whole and in fixed-size chunks, with the last chunk
    overlapping the previous one. A document that passes the word checks is rejected if its
    ``compression_ratio`` is outside the band for its length, or if too many chunks are outside the
    chunk band. Chunks are checked because repetitive and incompressible sections can cancel out in
    the overall ratio.

    If ``rules`` is omitted, rules are first fitted to the documents, which costs an extra scan.
    Each row is evaluated on its full text, so duplicate rows get the same result. Empty input
    returns no rows. Null text is treated as empty: all counts are 0 and the ratio is null.
    """
    rules = rules or fit_quality_rules(docs)
    return _select_output_columns(
        _with_rejection_reason(_with_quality_metrics(docs, docs.columns, rules), rules),
        docs.columns,
    )


def build_quality_report(
    docs: DataFrame,
    scratch: Scratch,
    rules: QualityRules = QualityRules(),
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Fit the rules and return the ``apply_quality_rules`` output without the ``text`` column.

    Metrics are staged and reused for fitting and evaluation, so the texts are read only once.
    """
    columns = [name for name in docs.columns if name.lower() != "text"]
    metrics_df = scratch.stage(_with_quality_metrics(docs, columns, rules))
    return _select_output_columns(
        _with_rejection_reason(
            metrics_df, _fit_rules_from_metrics(metrics_df, rules, tolerance)
        ),
        columns,
    )


def _fit_bands(
    histograms: dict[int, Counter], rules: QualityRules, tolerance: Tolerance
) -> tuple[Band, ...]:
    """Fit a band for each length class, interpolating between classes that have enough texts."""
    pools = _pool_length_classes(
        {n: ratios.total() for n, ratios in histograms.items()}, tolerance.min_texts
    )
    if not pools:
        return rules.bands
    knots = [_median(pool) for pool in pools]
    stats = np.array(
        [
            _median_and_mad(sum((histograms[n] for n in pool), Counter()))
            for pool in pools
        ]
    )
    # Near-duplicates can dominate a length class, so smooth with a rolling median. The window for
    # the medians is symmetric to preserve their downward trend.
    radii = [min(2, n, len(pools) - 1 - n) for n in range(len(pools))]
    medians = [
        np.median(stats[n - radius : n + radius + 1, 0])
        for n, radius in enumerate(radii)
    ]
    deviations = [np.median(stats[max(n - 2, 0) : n + 3, 1]) for n in range(len(pools))]
    lows, highs = zip(
        *map(tolerance.limits, medians, np.maximum(deviations, stats[:, 1]))
    )

    # Above the longest texts, extrapolate the lower bound using its decay over the last two
    # doublings, provided the data spans at least one. Below the shortest texts, use the configured
    # upper bound.
    span = min(knots[-1] - knots[0], 2 * _CLASSES_PER_DOUBLING)
    total_decay = min(medians[-1] / np.interp(knots[-1] - span, knots, medians), 1)
    decay = total_decay ** (1 / span) if span >= _CLASSES_PER_DOUBLING else 0
    bands = []
    for start in sorted(
        {*_LENGTH_CLASS_STARTS, *(band.from_bytes for band in rules.bands)}
    ):
        length_class = _length_class(start)
        low = np.interp(length_class, knots, lows) * decay ** max(
            length_class - knots[-1], 0
        )
        high = np.interp(length_class, knots, highs, left=inf)
        bands.append(_narrowed(rules.band(start), start, low, high))
    return tuple(bands)


def _pool_length_classes(counts: dict[int, float], min_count: int) -> list[Counter]:
    """Group adjacent length classes into pools whose counts sum to at least ``min_count``."""
    pools, current_pool = [], Counter()
    for length_class, count in sorted(counts.items()):
        current_pool[length_class] = count
        if current_pool.total() >= min_count:
            pools.append(current_pool)
            current_pool = Counter()
    if pools:
        pools[-1].update(current_pool)
    return pools


def _median_and_mad(ratios: Counter) -> tuple[float, float]:
    """Return the median and the median absolute deviation, scaled to a standard deviation."""
    median = _median(ratios)
    abs_deviations = Counter()
    for ratio, count in ratios.items():
        abs_deviations[abs(ratio - median)] += count
    return median, 1.4826 * _median(abs_deviations)


def _median(counts: Counter) -> float:
    values = sorted(counts)
    return values[
        np.searchsorted(np.cumsum([counts[v] for v in values]), counts.total() / 2)
    ]


def _narrowed(band: Band, from_bytes: int, low: float, high: float) -> Band:
    return Band(from_bytes, max(band.low, float(low)), min(band.high, float(high)))


def _length_class(size: int) -> int:
    return bisect_right(_LENGTH_CLASS_STARTS, size) - 1


def _with_quality_metrics(
    docs: DataFrame, columns: Sequence[str], rules: QualityRules
) -> DataFrame:
    """Compute each text's ``digest`` and metrics, keeping ``columns`` under numbered aliases."""
    aliased_columns = (f"{quoted(name)} AS own{i}" for i, name in enumerate(columns))
    df = docs.selectExpr(*aliased_columns, "xxhash64(text) AS digest", "text")
    return with_computed_columns(
        df, partial(_compute_text_metrics, rules=rules), _METRICS_SCHEMA
    ).drop("text")


def _compute_text_metrics(texts: pa.Array, rules: QualityRules) -> tuple:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    n_bytes = pc.binary_length(texts).to_numpy()
    n_chars = pc.utf8_length(texts).to_numpy()
    n_symbols, ratios, chunk_ratios = zip(*_compute_compression_metrics(texts, rules))
    return (
        words.total(),
        n_chars - (n_bytes - words.total(words.sizes)),
        n_symbols,
        lines.total() - lines.distinct(),
        words.total(_in_repeated_runs(words)),
        n_bytes,
        np.searchsorted(_SCRIPT_THRESHOLDS, n_bytes / np.maximum(n_chars, 1), "right"),
        np.searchsorted(_LENGTH_CLASS_STARTS, n_bytes, "right") - 1,
        ratios,
        chunk_ratios,
    )


def _compute_compression_metrics(
    texts: pa.Array, rules: QualityRules
) -> Iterator[tuple]:
    """Yield each text's symbol count, compression ratio and per-chunk compression ratios."""
    compress = ZstdCompressor(level=rules.zstd_level, write_content_size=False).compress
    for text in texts.cast("binary").to_pylist():
        size, chunk_size = len(text), rules.chunk_bytes
        starts = (
            [*range(0, size - chunk_size, chunk_size), size - chunk_size]
            if size >= chunk_size
            else []
        )
        chunk_ratios = [
            len(compress(text[start : start + chunk_size])) / chunk_size
            for start in starts
        ]
        ratio = len(compress(text)) / size if size else None
        yield size - len(text.translate(None, SYMBOLS)), ratio, chunk_ratios


def _in_repeated_runs(words: TextSegments) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    trigrams, starts = words.triples()
    is_repeated = np.zeros(len(starts) + 2, bool)
    is_repeated[2:][starts] = trigrams.frequencies() > 1
    return is_repeated[:-2] | is_repeated[1:-1] | is_repeated[2:]


def _with_rejection_reason(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the rejection ``reason`` and the counts of chunks ``below`` and ``above`` their band."""
    rules_by_script = rules.by_script or [rules] * (len(_SCRIPT_THRESHOLDS) + 1)
    limits = [
        {
            "words": script_rules.min_words,
            "repeats": script_rules.max_repeat_percent,
            "odd": script_rules.max_odd_chunk_percent,
            "chunk": (
                script_rules.chunk_band or script_rules.band(script_rules.chunk_bytes)
            )._asdict(),
        }
        for script_rules in rules_by_script
    ]
    bands = [
        [band._asdict() for band in script_rules.bands]
        for script_rules in rules_by_script
    ]
    starts = [
        [band.from_bytes for band in script_rules.bands]
        for script_rules in rules_by_script
    ]

    def build_script_lookup(values: list, element_type: str) -> str:
        return f"from_json('{json.dumps(values)}', 'array<{element_type}>')[script]"

    band_type = "struct<low double, high double>"
    band_position = f"size(filter({build_script_lookup(starts, 'array<bigint>')}, start -> start <= n_bytes))"
    return metrics_df.selectExpr(
        "*",
        f"{build_script_lookup(limits, f'struct<words int, repeats int, odd int, chunk {band_type}>')} AS limits",
        f"{build_script_lookup(bands, f'array<{band_type}>')}[{band_position} - 1] AS band",
    ).selectExpr(
        "*",
        "bigint(size(filter(chunks, chunk -> chunk < limits.chunk.low))) AS below",
        "bigint(size(filter(chunks, chunk -> chunk > limits.chunk.high))) AS above",
        """CASE WHEN n_words < limits.words THEN 'too_few_words'
                WHEN 100 * n_repeat_words > limits.repeats * n_words THEN 'repeated_words'
                WHEN ratio < band.low THEN 'repetitive'
                WHEN ratio > band.high THEN 'incompressible'
                WHEN 100 * (below + above) > limits.odd * bigint(size(chunks)) THEN 'odd_chunks'
           END AS reason""",
    )


def _select_output_columns(
    evaluated_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return select_with_added_columns(
        evaluated_df,
        {name: f"own{i}" for i, name in enumerate(columns)},
        {
            **{name: name for name in _COUNT_COLUMNS},
            "base_failed": "(reason IN ('too_few_words', 'repeated_words')) IS TRUE",
            "kept": "reason IS NULL",
            "reason": "reason",
            "compression_ratio": "ratio",
            "n_chunks": "bigint(size(chunks))",
            "n_repetitive_chunks": "below",
            "n_incompressible_chunks": "above",
        },
    )
