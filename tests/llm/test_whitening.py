from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from tests.support import collect_by_key, frame, collect_sorted_rows
from tiescope.llm import queries
from tiescope.llm.spectrum import (
    characteristic_polynomial,
    isolate_root,
    leading_eigenpairs,
)
from tiescope.llm.whitening import Whitening, fit_whitening, quantize, whiten

VECTORS_SCHEMA = "id BIGINT, vector ARRAY<BIGINT>"


def faddeev_leverrier_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence in exact integer arithmetic."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    coefficients, power = [1], identity * 0
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * identity)
        coefficients.append(-power.trace() // step)
    return coefficients


def create_vectors_df(spark, vectors):
    return frame(spark, list(enumerate(vectors)), VECTORS_SCHEMA)


@pytest.mark.parametrize("density", [1, 0.25])
def test_characteristic_polynomial_is_exact(spark, density):
    rng = np.random.default_rng(1)
    samples = (
        rng.integers(-(10**15), 10**15, (9, 12)) * (rng.random((9, 12)) < density)
    ).astype(object)
    assert characteristic_polynomial(
        spark, samples.T @ samples
    ) == faddeev_leverrier_polynomial(samples.T @ samples)


def test_characteristic_polynomial_with_repeated_and_zero_blocks(spark):
    matrix = np.kron(
        np.diag([1, 0, 1]), [[5, 2, 0], [2, 10**15, 1], [0, 1, 3]]
    ).astype(object)
    assert characteristic_polynomial(spark, matrix) == faddeev_leverrier_polynomial(
        matrix
    )


def test_high_dimensional_fit_matches_numpy_eigendecomposition(spark):
    vectors = np.random.default_rng(3).integers(-100, 100, (400, 128))
    model = fit_whitening(create_vectors_df(spark, vectors.tolist()))
    eigenvalues, eigenvectors = (
        array[..., :-17:-1] for array in np.linalg.eigh(np.cov(vectors.T, bias=True))
    )
    assert (
        model.variances == pytest.approx(eigenvalues, rel=1e-13)
        and model.identity_error < 1e-13
    )
    assert np.abs(model.axes @ eigenvectors) == pytest.approx(np.eye(16), abs=1e-11)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.sampled_from([1, 2, 3, 64, 10**20, 10**20 + 1, 10**45]),
        min_size=1,
        max_size=7,
    )
)
def test_roots_are_isolated_with_their_multiplicity(roots):
    roots.sort(reverse=True)
    polynomial = faddeev_leverrier_polynomial(np.diag(np.array(roots, object)))
    for index, root in enumerate(roots):
        estimate, num_larger, multiplicity = isolate_root(polynomial, index)
        assert 0 < estimate - root < Fraction(root, 10**37) and (
            num_larger,
            multiplicity,
        ) == (roots.index(root), roots.count(root))


def test_eigenvalues_equal_in_double_precision_get_distinct_eigenvectors(spark):
    rotation = np.array([[2, 2, 1], [2, -1, -2], [1, -2, 2]], object)
    scatter = rotation.T @ np.diag(np.array([10**24 + 1, 10**24, 1], object)) @ rotation
    eigenvalues, eigenvectors = leading_eigenpairs(spark, scatter, 5)
    assert eigenvalues == pytest.approx([9e24, 9e24, 9], rel=1e-15)
    assert np.abs(eigenvectors) == pytest.approx(
        np.abs(rotation).astype(float) / 3, abs=1e-15
    )


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(0)
    valid_vectors = (
        (rng.normal(size=(150, 20)) @ rng.normal(size=(20, 20)))
        .astype(np.float32)
        .tolist()
    )
    valid_vectors += [valid_vectors[0]] * 70
    invalid_vectors = [
        None,
        *(
            [value, *valid_vectors[1][1:]]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    embeddings_df = frame(
        spark,
        list(enumerate(valid_vectors + invalid_vectors)),
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
    )
    embeddings_df.withColumn("n", lit("clash")).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    quantized = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    deduplicated = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = (
        array[..., :-17:-1]
        for array in np.linalg.eigh(np.cov(deduplicated.T, bias=True))
    )
    expected = (
        (quantized - 1_000_000 - (deduplicated - 1_000_000).mean(axis=0))
        @ eigenvectors
        / np.sqrt(eigenvalues)
    )
    whitened = actual["whitened"].to_numpy().reshape(len(valid_vectors), 16)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )
    assert actual["component"].tolist() == [*range(1, 17)] * len(valid_vectors) and set(
        actual["n"]
    ) == {150}
    assert (
        actual["deviation"][::16].tolist()
        == np.square(150 * quantized - deduplicated.sum(axis=0)).sum(axis=1).tolist()
    )
    assert actual["explained"][:16].tolist() == pytest.approx(
        eigenvalues / deduplicated.var(axis=0).sum()
    )
    assert (
        actual["identity_error"].nunique() == 1 and actual["identity_error"][0] < 1e-13
    )


def test_handles_equal_variances_and_zero_variance_dimensions(spark):
    cube = [[10**18 + x, y, z, 7, 7] for x in (-1, 1) for y in (-1, 1) for z in (-1, 1)]
    model = fit_whitening(create_vectors_df(spark, cube))
    assert (
        model.variances.tolist() == [1, 1, 1]
        and model.explained.tolist() == [1 / 3] * 3
    )
    assert model.identity_error < 1e-14
    assert set(
        collect_by_key(
            whiten(create_vectors_df(spark, cube), model).select("id", "deviation")
        ).values()
    ) == {3 * 64}


def test_handles_dimensions_with_very_different_scales(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-1000, 1000, (40, 3)) * [10**15, 10**7, 1]
        + rng.integers(0, 999, (40, 3))
    ).tolist()
    model = fit_whitening(create_vectors_df(spark, vectors).repartition(4))
    assert (
        model.sums == tuple(map(sum, zip(*vectors)))
        and len(model.axes) == 3
        and model.identity_error < 1e-12
    )
    assert (
        whiten(create_vectors_df(spark, vectors), model)
        .where("deviation IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("n", "spread"),
    [(7, 100), (10**8, 100), (10**12, 10**4), (10**6, 10**12), (10**12, 10**9)],
)
def test_deviations_are_exact_or_null_on_overflow_for_any_sample_size(spark, n, spread):
    rng = np.random.default_rng(4)
    vectors = (10**6 + rng.integers(-spread, spread, (20, 8))).tolist()
    sums = tuple(
        n * 10**6 + offset for offset in rng.integers(-3 * n, 3 * n, 8).tolist()
    )
    whitened_df = whiten(
        create_vectors_df(spark, vectors),
        Whitening(n, sums, np.eye(8), np.ones(8), 8.0),
    )
    exact_deviations = [
        sum((n * entry - total) ** 2 for entry, total in zip(vector, sums))
        for vector in vectors
    ]
    expected = [
        tuple(value if value < limit else None for limit in (2**63, 10**38))
        for value in exact_deviations
    ]
    assert collect_by_key(
        whitened_df.select("id", "deviation", "wide_deviation")
    ) == dict(enumerate(expected))


def test_invalid_vectors_return_null(spark):
    invalid_vectors = [
        None,
        [],
        [1, None],
        [1, 2, 3],
        *([i, None, 3] for i in range(9)),
    ]
    vectors_df = create_vectors_df(
        spark, [[0, 0], [3, 4], [3, 4], *invalid_vectors]
    ).withColumn("whitened", lit("clash"))
    actual = collect_by_key(
        whiten(vectors_df, fit_whitening(vectors_df)).select(
            "id", F.round(get("whitened", 0), 9), "deviation"
        )
    )
    assert actual == {0: (-1, 25), 1: (1, 25), 2: (1, 25)} | dict.fromkeys(
        range(3, 3 + len(invalid_vectors)), (None, None)
    )
    floats_df = frame(spark, [([-0.01, 0.5],), ([1e30, 0.0],)], "vector ARRAY<DOUBLE>")
    assert collect_sorted_rows(floats_df.select(quantize("vector", 64, 100))) == [
        ([99, 132],),
        (None,),
    ]


@pytest.mark.parametrize("vectors", [[], [[1, 2]] * 3], ids=["no rows", "one vector"])
def test_too_few_distinct_vectors_yield_no_components(spark, vectors):
    vectors_df = create_vectors_df(spark, vectors)
    assert collect_sorted_rows(
        whiten(vectors_df, fit_whitening(vectors_df)).select("whitened", "deviation")
    ) == [([], 0)] * len(vectors)
