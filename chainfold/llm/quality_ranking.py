"""Document quality scoring learned from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features, and the probability that one document
is preferred to another is the logistic function of their difference in strength. Strengths are only
relative, so the filtering threshold is a quantile of the whole corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chainfold.llm.batches import with_computed_columns
from chainfold.llm.text_features import FEATURE_NAMES, extract_text_features
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup
from chainfold.storage.scratch import Scratch

MAX_PAIRS = 50_000

# Features are clipped to this many standard deviations from their mean.
_FEATURE_RANGE = 5.0
_MIN_STDDEV = 0.02

# The bin width and the strength limit together bound the size of the strength histogram.
_BIN_WIDTH = 2**-10
_STRENGTH_LIMIT = 64


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with per-feature standardisation parameters and weights."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Convert feature rows to clipped z-scores."""
        return np.clip(
            (features - self.means) / self.deviations, -_FEATURE_RANGE, _FEATURE_RANGE
        )

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Compute the Bradley-Terry strength of each text."""
        weighted_sum = (
            self.standardised(extract_text_features(texts)) * self.weights
        ).sum(axis=1)
        return np.clip(weighted_sum, -_STRENGTH_LIMIT, _STRENGTH_LIMIT)


def pairs_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build preference pairs in which the ``winner`` has ``quality`` 1 and the ``loser`` has 0.

    At most ``max_pairs`` documents per class are sampled by a hash of ``doc_id``, and each document
    of the larger class appears in up to eight pairs. Null, invalid and conflicting labels are
    ignored.
    """
    resolved_labels = _resolve_labels(labels)
    winners, losers = (
        resolved_labels.filter(f"quality = {quality}")
        .orderBy(expr("xxhash64(doc_id)"), "doc_id")
        .limit(max_pairs)
        .toArrow()["doc_id"]
        for quality in (1, 0)
    )
    n_pairs = min(
        max_pairs, 8 * max(len(winners), len(losers)), len(winners) * len(losers)
    )
    pair_indices = np.arange(n_pairs)
    return labels.sparkSession.createDataFrame(
        pa.table(
            {
                "winner": winners.take(pair_indices % len(winners)),
                "loser": losers.take(
                    np.random.default_rng(0).permutation(pair_indices) % len(losers)
                ),
            }
        )
    )


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker by minimising mean logistic loss on ``winner`` minus ``loser`` features.

    Training uses a hash-based sample of at most ``max_pairs`` distinct pairs, which bounds the data
    that is broadcast and collected. ``l2_penalty`` is the L2 regularisation strength. Pairs with a
    null or unknown ``doc_id`` are ignored, and all weights are 0 if no pairs remain. Rows that
    share an id are deduplicated by taking the smallest feature vector.
    """
    pairs = pairs.select("winner", "loser").dropna().distinct()
    pairs = pairs.orderBy(expr("xxhash64(winner, loser)"), "winner", "loser").limit(
        max_pairs
    )
    sampled_ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id")
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    features_df = with_computed_columns(
        texts_df, _extract_features, "features array<double>"
    )
    feature_table = aggregate(
        features_df, ["doc_id"], "min(features) AS features"
    ).toArrow()
    feature_table = feature_table.sort_by("doc_id")

    n_features = len(FEATURE_NAMES)
    row_indices = [
        pc.index_in(ids, feature_table["doc_id"]) for ids in pairs.toArrow().columns
    ]
    winners, losers = pa.table(row_indices, ["winner", "loser"]).drop_null().columns
    if not len(winners):
        return Ranker(np.zeros(n_features), np.ones(n_features), np.zeros(n_features))
    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, n_features)
    )
    feature_stats = features.mean(axis=0), np.maximum(features.std(axis=0), _MIN_STDDEV)
    features = Ranker(*feature_stats, np.zeros(n_features)).standardised(features)
    return Ranker(
        *feature_stats, _fit_newton(features[winners] - features[losers], l2_penalty)
    )


def rank_documents(
    docs: DataFrame,
    ranker: Ranker,
    scratch: Scratch,
    reject: float | DataFrame,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` between 0 and 1, and ``kept`` flag.

    The threshold is a quantile of all document strengths. ``reject`` is either the fraction of
    documents to reject or a DataFrame of labels, in which case the fraction that best matches the
    labels is used. The score is the logistic function of the strength, shifted so that the
    threshold maps to ``min_score``. Documents tied at the quantile, to about 0.001, are all kept.

    Strength depends only on the full text, with null treated as empty, so duplicate rows get the
    same result. Empty input returns no rows.
    """
    strengths_df = with_computed_columns(
        docs.select("doc_id", "text"),
        lambda texts: [ranker.strengths(texts)],
        "strength double",
    )
    strengths_df = scratch.stage(strengths_df.drop("text"))
    if isinstance(reject, DataFrame):
        histogram = _Histogram(
            lookup(strengths_df, _resolve_labels(reject), ["doc_id"])
        )
        reject = histogram.best_share()
    else:
        histogram = _Histogram(
            strengths_df.selectExpr("strength", "int(NULL) AS quality")
        )
    shift = histogram.quantile(reject) - log(min_score / (1 - min_score))
    scored_df = strengths_df.selectExpr(
        "*", f"1 / (1 + exp({shift!r}D - strength)) AS score"
    )
    return scored_df.selectExpr("*", f"score >= {min_score!r}D AS kept")


class _Histogram:
    """Strength histogram that stores the candidate thresholds between bins in ascending order."""

    def __init__(self, strengths_df: DataFrame):
        bins = aggregate(
            strengths_df,
            [f"floor(strength / {_BIN_WIDTH}D) AS bin"],
            "count(*) AS documents",
            "count_if(quality = 1) - count_if(quality = 0) AS regret",
        )
        edges, counts, error_deltas = (
            c.to_numpy() for c in bins.toArrow().sort_by("bin").columns
        )
        centres = (edges + 0.5) * _BIN_WIDTH if len(edges) else np.zeros(1)
        self._cuts = np.r_[
            centres[0] - 1, (centres[:-1] + centres[1:]) / 2, centres[-1] + 1
        ]
        self._shares = np.r_[0, np.cumsum(counts)] / max(counts.sum(), 1)
        self._errors = np.r_[0, np.cumsum(error_deltas)]
        self._labelled = error_deltas.any()

    def quantile(self, fraction: float) -> float:
        """Return the highest threshold with at most ``fraction`` of the documents below it."""
        if not 0 <= fraction <= 1:
            raise ValueError("the share to reject must be between 0 and 1")
        return float(self._cuts[np.searchsorted(self._shares, fraction, "right") - 1])

    def best_share(self) -> float:
        """Return the rejection fraction at the threshold that misclassifies the fewest labels.

        If several thresholds tie, use the one closest to the midpoint of their range.
        """
        if not self._labelled:
            return 0.0
        best_indices = np.flatnonzero(self._errors == self._errors.min())
        midpoint = self._cuts[best_indices[[0, -1]]].mean()
        return self._shares[
            best_indices[np.abs(self._cuts[best_indices] - midpoint).argmin()]
        ]


def _resolve_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    ranges_df = aggregate(
        valid_df, ["doc_id"], "min(quality) AS quality", "max(quality) AS best"
    )
    return ranges_df.filter("quality = best").drop("best")


def _extract_features(texts: pa.Array) -> list[list[np.ndarray]]:
    return [[*extract_text_features(texts)]]


def _fit_newton(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    n_pairs, n_features = feature_diffs.shape
    weights = np.zeros(n_features)
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = l2_penalty * weights - feature_diffs.T @ error_prob / n_pairs
        hessian = (
            (feature_diffs.T * (error_prob * (1 - error_prob)))
            @ feature_diffs
            / n_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
