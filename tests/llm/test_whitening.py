"""Test whitening against a reference covariance of exactly centred vectors. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chainfold.llm.jobs import whitened_embeddings
from chainfold.llm.whitening import fit_whitening, polarised_covariance, whiten
from tests.builders import make_df, collect_sorted


def make_embeddings_df(spark, vectors, element_type: str = "double"):
    return make_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", enumerate(vectors)
    )


def whole(vector) -> tuple[int, ...]:
    return tuple(math.floor(256 * value) for value in vector)


def reference_moments(vectors) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, per-dimension sums and covariance of the distinct quantized vectors."""
    distinct = np.array(sorted({*map(whole, vectors)}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = n * distinct - sums
    return n, sums, (centred.T @ centred / n**3).astype(float)


def test_job_matches_reference_whitening(spark, sample):
    input_data = (
        pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    n, sums, covariance = reference_moments(input_data["embedding"])
    variances, eigenvectors = (
        array[..., :-5:-1] for array in np.linalg.eigh(covariance)
    )
    centred = n * np.array([*map(whole, input_data["embedding"])], object) - sums
    expected = (centred / n).astype(float) @ eigenvectors / np.sqrt(variances)

    result_df = whitened_embeddings(spark, sample)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in result_df.dtypes][:7] == expected_dtypes
    assert collect_sorted(result_df, "vec_id", "component", "n", "deviation") == [
        (vec_id, component, n, vector @ vector)
        for vec_id, vector in zip(input_data["vec_id"], centred)
        for component in (1, 2, 3, 4)
    ]
    whitened, explained, error = np.array(
        [row[4:7] for row in collect_sorted(result_df)]
    ).T.reshape(3, -1, 4)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert np.allclose(explained, variances / covariance.trace(), rtol=1e-12)
    assert len(np.unique(error)) == 1 and 0 <= error[0, 0] < 1e-12


@pytest.mark.parametrize(("offset", "spread"), [(0, 1), (2.0**44, 1), (0, 2.0**50)])
def test_covariance_is_exact_regardless_of_magnitude_and_partitioning(
    spark, offset, spread
):
    rng = np.random.default_rng(1)
    vectors = (
        offset + spread * rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    ).tolist()
    model = fit_whitening(make_embeddings_df(spark, vectors))
    quantized_df = make_df(
        spark, "x array<bigint>", [([*whole(v)],) for v in vectors]
    ).repartition(7)
    assert (
        polarised_covariance(quantized_df, model.centre)
        == reference_moments(vectors)[2]
    ).all()
    whitened = [
        vector
        for (vector,) in collect_sorted(
            whiten(make_embeddings_df(spark, vectors), model), "whitened"
        )
    ]
    assert np.cov(np.transpose(whitened), bias=True) == pytest.approx(
        np.identity(5), abs=1e-9
    )


def test_counts_duplicates_once_and_drops_invalid_vectors(spark):
    valid_vectors = [
        [0.0, 0.0],
        [-0.0, 0.001],
        [1.0, 0.0],
        [0.0, -2.0],
        *[[1.0, 0.001]] * 50,
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1.0],
        [1.0, 2.0, 3.0],
    ]
    conflicting_columns = (
        lit("mine").alias(name) for name in ("x", "entry", "given", "whitened", "a.`b")
    )
    df = make_embeddings_df(spark, valid_vectors + invalid_vectors, "float").select(
        "*", *conflicting_columns
    )
    model = fit_whitening(df.union(df))
    assert model.centre.count == 3 and model.explained.sum() == pytest.approx(1)
    result_df = whiten(df, model)
    assert (
        result_df.columns
        == "vec_id embedding x entry given a.`b whitened deviation".split()
    )
    deviations = [256**2 * factor for factor in (5, 5, 8, 17, *[8] * 50)]
    assert collect_sorted(result_df, "vec_id", "deviation") == [*enumerate(deviations)]


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[1.0, 2.0, 3.0]] * 2, 0),
        ([[n, 2.0 * n, 1.0] for n in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "one point", "a line", "equal variances"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    model = fit_whitening(make_embeddings_df(spark, vectors), components=4)
    assert len(model.variances) == components and model.identity_error < 1e-12
    sizes = collect_sorted(
        whiten(make_embeddings_df(spark, vectors), model), "size(whitened)"
    )
    assert sizes == [(components,)] * len(vectors)


def test_clamps_values_to_int64_range(spark):
    df = make_embeddings_df(spark, [[3e38], [-3e38], [1e30]], "float")
    model = fit_whitening(df)
    assert collect_sorted(whiten(df, model), "vec_id", "whitened[0]", "deviation") == [
        (vec_id, pytest.approx(sign), None) for vec_id, sign in enumerate((1, -1, 1))
    ]
