"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chainfold.llm.batches import (
    TEXT_OR_EMPTY,
    split_by_size,
    lengths_to_offsets,
    with_computed_columns,
)
from chainfold.operators.grouping import aggregate

UNDETERMINED = "und"

# Limit on observed (language, bucket) pairs, the only entries that are collected and broadcast.
# With default settings, this is enough for 256 languages that each fill every bucket.
MAX_MODEL_CELLS = 2**26

# Per-task limits: characters processed at a time, and languages buffered as dense rows.
_WINDOW_CHARS = 2**16
_MAX_BUFFERED_LANGUAGES = 16

# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


class SparseRows(NamedTuple):
    """Rows of a sparse count matrix: source text indices, row offsets and column indices."""

    owners: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Letters are lowercased, and anything other than a letter or mark is treated as a space. Bucket 0
    is used for positions with no n-gram and has zero weight.
    """

    longest: int = 4
    bits: int = 18

    def rows(self, texts: list[str]) -> Iterator[SparseRows]:
        """Yield all hashed n-grams in batches of bounded size. Long texts span multiple rows."""
        overlap = self.longest - 1
        windows, text_indices = [], []
        for text_index, text in enumerate(texts):
            padded = f"{' ' * overlap}{text} "
            for start in range(0, len(text) + 1, _WINDOW_CHARS):
                windows.append(padded[start : start + overlap + _WINDOW_CHARS])
                text_indices.append(text_index)
        lengths = np.fromiter(map(len, windows), np.int64, len(windows))
        for batch_start, batch_end in split_by_size(lengths, _WINDOW_CHARS):
            starts = lengths_to_offsets(lengths[batch_start:batch_end])[:-1]
            buckets = self._buckets("".join(windows[batch_start:batch_end]), starts)
            yield SparseRows(
                np.array(text_indices[batch_start:batch_end]),
                starts * self.longest,
                buckets,
            )

    def _buckets(self, windows: str, starts: np.ndarray) -> np.ndarray:
        """Return the hash buckets of the n-grams ending at each character, in character order."""
        code_points = _normalize_code_points(
            np.frombuffer(windows.encode("utf-32-le"), "<u4")
        )
        has_ngram = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
        has_ngram[starts[:, None] + np.arange(self.longest - 1)] = False
        buckets = np.empty((len(code_points), self.longest), np.intp)
        hashes = np.zeros(len(code_points), np.uint32)
        for length in range(self.longest):
            hashes = (np.roll(hashes, 1) + code_points) * _HASH_MULTIPLIER
            buckets[:, length] = (hashes >> (32 - self.bits)) * has_ngram
        return buckets.ravel()


@dataclass(frozen=True)
class LogProbabilities:
    """Sparse language-by-bucket matrix that stores only the buckets ``seen`` for each language.

    Other buckets default to the language's ``unseen`` value if ``known`` from any language, else 0.
    """

    known: np.ndarray
    unseen: list[float]
    seen: list[tuple[np.ndarray, np.ndarray]]

    def row(self, language_index: int) -> np.ndarray:
        """Return the dense row of log-probabilities for one language."""
        weights = self.known * np.float32(self.unseen[language_index])
        buckets, log_probs = self.seen[language_index]
        weights[buckets] = log_probs
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted ``languages``, each with a log prior and log-probability row."""

    hashing: NgramHashing
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: LogProbabilities


def fit_language_model(
    docs: DataFrame, hashing: NgramHashing = NgramHashing(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a naive Bayes model on the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null language or no text are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated per task, so a dominant language does not cause skew. Any number of
    languages is supported as long as the observed (language, bucket) pairs fit in
    ``MAX_MODEL_CELLS``.
    """
    examples = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", f"{TEXT_OR_EMPTY} AS text"
    )
    partial_counts = examples.filter("text <> ''").mapInArrow(
        partial(_count_ngrams, hashing=hashing), "lang string, bucket int, count bigint"
    )
    cells = aggregate(partial_counts, ["lang", "bucket"], "sum(count) AS count")
    n_dense_cells = examples.select("lang").distinct().count() << hashing.bits
    if n_dense_cells > MAX_MODEL_CELLS and cells.count() > MAX_MODEL_CELLS:
        raise ValueError(
            f"the languages show too many n-grams; use under {hashing.bits} bits"
        )
    cells = cells.toArrow().sort_by([("lang", "ascending"), ("bucket", "ascending")])

    languages, cells_per_language = pc.value_counts(cells["lang"]).flatten()
    buckets = cells["bucket"].to_numpy()
    counts = cells["count"].to_numpy()
    offsets = lengths_to_offsets(cells_per_language)
    # Ignore out-of-vocabulary n-grams, which would favor the language with the least training text.
    in_vocabulary = np.zeros(2**hashing.bits, bool)
    in_vocabulary[buckets[buckets > 0]] = True
    matrix = LogProbabilities(in_vocabulary, [], [])
    for start, end in pairwise(offsets):
        ngram_counts = counts[start + 1 : end]
        total = ngram_counts.sum() + smoothing * max(in_vocabulary.sum(), 1)
        log_probs = np.log((ngram_counts + smoothing) / total).astype(np.float32)
        matrix.unseen.append(np.log(smoothing / total))
        matrix.seen.append((buckets[start + 1 : end], log_probs))
    doc_counts = counts[offsets[:-1]]
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(hashing, languages.to_pylist(), log_priors, matrix)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language as ``lang_pred`` and its probability as ``score``.

    Each row is scored independently on its full text, so duplicate rows get the same result and
    empty input gives empty output. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the language whose name sorts first.
    """
    hashing = model.hashing
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED])
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(log_priors):
            return labels.repeat(len(texts)), np.zeros(len(texts))
        log_likelihoods = np.zeros((len(log_priors), len(texts)))
        for language_indices in batched(
            range(len(log_priors)), _MAX_BUFFERED_LANGUAGES
        ):
            rows = [
                (log_likelihoods[i], broadcast_matrix.value.row(i))
                for i in language_indices
            ]
            for text_indices, starts, buckets in hashing.rows(texts.to_pylist()):
                for totals, weights in rows:
                    np.add.at(
                        totals,
                        text_indices,
                        np.add.reduceat(weights.take(buckets), starts),
                    )
        # Rescale because each character was counted once per n-gram length.
        logits = log_likelihoods / hashing.longest + log_priors[:, None]
        posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return (
            labels[np.where(has_letter, logits.argmax(axis=0), -1)],
            posterior * has_letter,
        )

    return with_computed_columns(docs, predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    predictions = identify_language(
        docs.selectExpr("struct(*) AS given", "text"), model
    )
    languages = [
        language for language in wanted or model.languages if language != UNDETERMINED
    ]
    is_confident_match = predictions["lang_pred"].isin(languages) & (
        predictions["score"] >= min_score
    )
    return predictions.filter(is_confident_match).select("given.*")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hashing: NgramHashing
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts by language and bucket. Bucket 0 holds the document count."""
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        partial(np.zeros, 2**hashing.bits, np.int64)
    )
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]), 64 * _WINDOW_CHARS
        ):
            chunk = batch[start:end]
            for language in pc.unique(chunk["lang"]).to_pylist():
                texts = (
                    chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
                )
                counts = counts_by_language[language]
                doc_count = counts[0] + len(texts)
                for rows in hashing.rows(texts):
                    np.add.at(counts, rows.buckets, 1)
                counts[0] = doc_count
                if len(counts_by_language) > _MAX_BUFFERED_LANGUAGES:
                    yield _counts_to_batch(*counts_by_language.popitem())
    yield from (_counts_to_batch(*entry) for entry in counts_by_language.items())


def _counts_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    languages = pa.repeat(language, len(buckets))
    return pa.record_batch(
        {"lang": languages, "bucket": buckets, "count": counts[buckets]}
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and replace every code point that is not a letter or mark with a space."""
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), _SPACE, np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)
