"""Whiten embeddings using a covariance matrix derived from variances alone.

By the polarisation identity, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. In floating point this
would suffer catastrophic cancellation. Here entries are integers and Spark aggregates their squared
centred values exactly, so each covariance is rounded only once, regardless of partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainfold.llm.batches import to_list_array, with_computed_columns
from chainfold.operators.grouping import aggregate
from chainfold.storage.scratch import Scratch

_IS_VALID_EMBEDDING = "size(embedding) > 0 AND forall(embedding, entry -> abs(double(entry)) < double('inf'))"

# Approximate number of vector entries a task processes at a time.
_BLOCK_ENTRIES = 2**16

# Exact totals are shuffled as two decimals: the quotient and remainder of division by this base.
_LIMB_BASE = 10**25


@dataclass(frozen=True)
class Centroid:
    """The exact mean of ``count`` vectors, represented as ``floor + remainder / count``."""

    count: int
    floor: np.ndarray
    remainder: np.ndarray

    def above_floor(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract ``floor`` from the vectors, using Python ints if sums of squares could overflow."""
        if np.abs(vectors - self.floor.astype(float)).max() < 2**21:
            return vectors - self.floor
        return vectors.astype(object) - self.floor.astype(object)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from the vectors without losing precision when the mean is large."""
        return self.above_floor(vectors).astype(float) - self.remainder / self.count

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's exact squared distance from the mean, scaled by ``count**2``."""
        shifted = self.above_floor(vectors)
        remainder = self.remainder.astype(object)
        fits_int64 = int(np.abs(shifted).max()) * remainder.sum() < 2**63
        cross_terms = (shifted @ (self.remainder if fits_int64 else remainder)).astype(
            object
        )
        squared_norms = (shifted * shifted).sum(axis=1).astype(object)
        return (
            self.count**2 * squared_norms
            - 2 * self.count * cross_terms
            + remainder @ remainder
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The columns of ``axes`` are unit eigenvectors of the covariance, sorted by descending
    ``variances``. Embedding entries are quantized as ``floor(scale * entry)``. ``explained`` is each
    axis's explained variance ratio, and ``identity_error`` is the maximum absolute difference
    between the identity matrix and the measured covariance of the whitened training vectors.
    """

    scale: int
    centre: Centroid
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of integer vectors."""
        return self.centre.centred(vectors) @ self.axes / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame, components: int | None = None, scale: int = 256
) -> Whitening:
    """Fit a whitening model to the ``embedding`` column with the top ``components`` (default: all).

    Entries are multiplied by ``scale``, floored and clamped to the int64 range. Vectors are then
    deduplicated so that duplicates cannot bias the axes. Vectors that are null, empty, or contain a
    null or non-finite entry are excluded. Only vectors of the most common length are used, with
    ties going to the greater length.

    Zero-variance directions cannot be whitened and are dropped, so empty input or a single vector
    yields no components. Each axis is oriented so that its largest-magnitude entry is positive.
    Axes with equal variance form an arbitrary orthogonal basis of their subspace. Only totals per
    pair of dimensions are collected to the driver.
    """
    quantized = df.filter(_IS_VALID_EMBEDDING).selectExpr(
        f"{_quantize_expr(scale)} AS x"
    )
    with Scratch(df.sparkSession) as scratch:
        deduplicated = scratch.stage(quantized.distinct())
        length_counts = aggregate(deduplicated, ["size(x) AS width"], "count(*) AS n")
        count, n_dims = length_counts.selectExpr("max(struct(n, width))").first()[
            0
        ] or (0, 0)
        vectors = deduplicated.filter(f"size(x) = {n_dims}")

        sums = _sum_blocks_exactly(vectors, _column_sums)
        centroid = Centroid(
            count, (sums // count).astype(np.int64), (sums % count).astype(np.int64)
        )
        model = _compute_principal_axes(
            polarised_covariance(vectors, centroid), components, scale, centroid
        )
        return replace(model, identity_error=_identity_error(vectors, model))


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Keep rows with a valid ``embedding`` of the model's dimension and add two columns.

    ``whitened`` has one coordinate per component. ``deviation`` is the exact squared distance from
    the mean times the squared number of training vectors, or null if that exceeds 38 digits.
    Duplicate rows get the same result, empty input produces empty output, and no shuffle is needed.
    """
    n_dims, components = model.axes.shape

    def transform(column: pa.ListArray) -> tuple[pa.ListArray, list[Decimal | None]]:
        vectors = column.flatten().to_numpy().reshape(-1, n_dims)
        whitened = to_list_array(
            model.apply(vectors).ravel(), components * np.arange(len(vectors) + 1)
        )
        deviations = model.centre.deviations(vectors)
        return whitened, [
            Decimal(value) if value < 10**38 else None for value in deviations
        ]

    valid_df = df.filter(f"{_IS_VALID_EMBEDDING} AND size(embedding) = {n_dims}")
    schema = "whitened array<double>, deviation decimal(38,0)"
    return with_computed_columns(
        valid_df, transform, schema, _quantize_expr(model.scale)
    )


def polarised_covariance(vectors: DataFrame, centroid: Centroid) -> np.ndarray:
    """Compute the covariance of the integer arrays in ``x`` from the variances of pairwise sums."""

    def sum_squared_pair_sums(block: np.ndarray) -> np.ndarray:
        entries = np.ascontiguousarray(centroid.above_floor(block).T)
        pair_sums = (entries[i] + entries[i:] for i in range(len(entries)))
        return np.concatenate([(sums * sums).sum(axis=1) for sums in pair_sums])

    count = centroid.count
    remainder = centroid.remainder.astype(object)
    i, j = np.triu_indices(len(remainder))
    # Variances are scaled by count**2. The remainder term shifts the centre from floor to mean.
    pair_variances = (
        count * _sum_blocks_exactly(vectors, sum_squared_pair_sums)
        - (remainder[i] + remainder[j]) ** 2
    )
    variances = pair_variances[i == j] // 4
    upper_triangle = (pair_variances - variances[i] - variances[j]) / (2 * count**2)
    covariance = np.empty((len(remainder), len(remainder)))
    covariance[i, j] = covariance[j, i] = upper_triangle
    return covariance


def _quantize_expr(scale: int) -> str:
    return f"transform(embedding, entry -> floor({scale} * double(entry)))"


def _compute_principal_axes(
    covariance: np.ndarray, components: int | None, scale: int, centroid: Centroid
) -> Whitening:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    variances, axes = variances[top_indices], axes[:, top_indices]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T]
    return Whitening(
        scale, centroid, axes * signs, variances, variances / covariance.trace()
    )


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Whitened vectors are already centred, so their covariance is the mean of their outer products.
    """
    identity = np.identity(len(model.variances)).ravel()

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(identity)
        for whitened in map(model.apply, _blocks(batches)):
            totals += (whitened.T @ whitened).ravel()
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    partial_sums = vectors.mapInArrow(sum_outer_products, "place bigint, total double")
    totals = (
        aggregate(partial_sums, ["place"], "sum(total) AS total")
        .toArrow()
        .sort_by("place")
    )
    return float(
        np.abs(totals["total"].to_numpy() / model.centre.count - identity).max(
            initial=0
        )
    )


def _column_sums(block: np.ndarray) -> np.ndarray:
    """Sum each column, adding the high and low 32 bits separately to avoid overflow."""
    high, low = (half.sum(axis=0).astype(object) for half in np.divmod(block, 2**32))
    return high * 2**32 + low


def _sum_blocks_exactly(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the resulting arrays as Python ints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(block_fn(block).astype(object) for block in _blocks(batches))
        if np.ndim(totals):
            limbs = (
                pa.array(limb, pa.decimal128(38))
                for limb in (totals // _LIMB_BASE, totals % _LIMB_BASE)
            )
            yield pa.record_batch(
                [np.arange(len(totals)), *limbs], ["place", "high", "low"]
            )

    partial_sums = vectors.mapInArrow(
        sum_partition, "place bigint, high decimal(38,0), low decimal(38,0)"
    )
    totals = aggregate(
        partial_sums, ["place"], "sum(high) AS high", "sum(low) AS low"
    ).toArrow()
    highs, lows = totals.sort_by("place").drop_columns("place").to_pydict().values()
    return np.array(
        [int(high) * _LIMB_BASE + int(low) for high, low in zip(highs, lows)], object
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        vectors = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
        block_rows = max(_BLOCK_ENTRIES // vectors.shape[1], 1024)
        yield from (
            vectors[start : start + block_rows]
            for start in range(0, len(vectors), block_rows)
        )
