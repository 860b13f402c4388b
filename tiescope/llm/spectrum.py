"""Leading eigenpairs of an integer scatter matrix, computed from its exact characteristic polynomial.

1. Each task reduces the matrix to Hessenberg form modulo a subset of the primes and computes the
   polynomial from that form (Cohen, 1993). The Chinese remainder theorem recovers the integer coefficients.
2. All roots are real, so Descartes' rule of signs gives the exact number of roots above any point.
   Each task isolates a subset of the roots by bisection in exact arithmetic.
3. Inverse iteration in high-precision decimals finds the null space of ``scatter - root * I`` for each root.

Rank and eigenvalue multiplicities are therefore exact rather than tolerance-based. The cost scales with
the fourth power of the dimension and the logarithm of the entries, not with the number of vectors.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Root precision in bits. Far exceeds float64 so that closely spaced roots still yield distinct eigenvectors.
_ROOT_BITS = 128
_WORKING_DIGITS = 50
_INVERSE_ITERATIONS = 2
# Integer arithmetic in float64 is exact below this limit. Primes are chosen so that dot products stay under it.
_MAX_EXACT_FLOAT_INT = 1 << 53


class IsolatedRoot(NamedTuple):
    """A tight upper bound on a root (``value``), the number of ``larger`` roots, and its multiplicity (``repeats``)."""

    value: Fraction
    larger: int
    repeats: int


def leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues in descending order, and their unit eigenvectors as rows.

    ``scatter`` must be a positive semi-definite matrix of Python integers. Each eigenvector's
    largest-magnitude entry is positive, and the eigenvectors of a repeated eigenvalue are orthogonal.
    """
    polynomial = characteristic_polynomial(spark, scatter)
    while polynomial[-1] == 0:
        polynomial.pop()
    compute_eigenpairs = partial(
        _compute_eigenpairs, scatter=scatter, polynomial=polynomial
    )
    root_indices = _parallel_range(spark, min(count, len(polynomial) - 1))
    pairs = sorted(
        root_indices.mapInArrow(
            compute_eigenpairs, "id BIGINT, value DOUBLE, vector ARRAY<DOUBLE>"
        ).collect()
    )
    vectors = np.array([pair.vector for pair in pairs]).reshape(
        len(pairs), len(scatter)
    )
    return np.array([pair.value for pair in pairs]), vectors


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(t * I - scatter)``, highest degree first, for a positive semi-definite matrix."""
    # The absolute coefficients sum to det(I + scatter), which is bounded by the product of its diagonal entries.
    bound = 2 * math.prod(1 + entry for entry in scatter.diagonal())
    primes = _select_prime_moduli(
        bound, math.isqrt(_MAX_EXACT_FLOAT_INT // (len(scatter) + 1))
    )
    compute_residues = partial(
        _compute_polynomial_residues, scatter=scatter, primes=primes
    )
    coefficients, modulus = np.zeros(len(scatter) + 1, object), 1
    for prime, residues in (
        _parallel_range(spark, len(primes))
        .mapInArrow(compute_residues, "p BIGINT, r ARRAY<BIGINT>")
        .collect()
    ):
        coefficients += modulus * (
            (np.array(residues, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def isolate_root(polynomial: list[int], root_index: int) -> IsolatedRoot:
    """Isolate the root at ``root_index`` (0 is the largest) of a monic polynomial with only real, positive roots."""
    low = Fraction(0)
    high = Fraction(1 << polynomial[1].bit_length())
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while (high - low) * (1 << _ROOT_BITS) > low:
        mid = (low + high) / 2
        if roots_above_low - roots_above_high > 1:
            signs = [term > 0 for term in _taylor_terms(polynomial, mid) if term]
            roots_above_mid = sum(
                sign != next_sign for sign, next_sign in pairwise(signs)
            )
        else:
            roots_above_mid = roots_above_high + (
                next(_taylor_terms(polynomial, mid)) * (-1) ** roots_above_high < 0
            )
        if roots_above_mid > root_index:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return IsolatedRoot(
        2 * high - low, roots_above_high, roots_above_low - roots_above_high
    )


def _parallel_range(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(
        0, count, 1, max(min(count, spark.sparkContext.defaultParallelism), 1)
    )


def _select_prime_moduli(bound: int, limit: int) -> list[int]:
    """Select primes below ``limit``, largest first, until their product exceeds ``bound``."""
    divisors = np.arange(3, math.isqrt(limit) + 1, 2, np.uint32)
    primes = []
    product = 1
    candidate = (limit - 2) | 1
    while product <= bound:
        if pow(2, candidate - 1, candidate) == 1 and (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def _compute_polynomial_residues(
    batches: Iterator[pa.RecordBatch], scatter: np.ndarray, primes: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_primes = [primes[index] for index in batch["id"].to_pylist()]
        hessenberg_forms = (
            _reduce_to_hessenberg((scatter % prime).astype(float), prime)
            for prime in batch_primes
        )
        yield pa.record_batch(
            {
                "p": batch_primes,
                "r": [
                    _hessenberg_polynomial(form, prime)
                    for form, prime in zip(hessenberg_forms, batch_primes)
                ],
            }
        )


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce the matrix to upper Hessenberg form modulo ``prime``, using Hessenberg's direct method.

    Each basis vector is the residual of the previous one's image after eliminating all earlier basis
    vectors, or an unused unit vector if the residual is zero. ``inverse`` maps a vector into that basis.
    """
    hessenberg, basis, inverse = np.zeros((3, *matrix.shape))
    residual = np.zeros(len(matrix), np.int64)
    unused_pivots = np.ones(len(matrix), bool)
    for step in range(len(matrix)):
        pivot = (residual if residual.any() else unused_pivots).argmax()
        if residual[pivot]:
            hessenberg[step, step - 1] = residual[pivot]
            basis[step] = residual * pow(int(residual[pivot]), -1, prime) % prime
        inverse[step] = _matmul_mod(-basis[:step, pivot], inverse[:step], prime)
        basis[step, pivot], inverse[step, pivot], unused_pivots[pivot] = 1, 1, False
        image = _matmul_mod(matrix, basis[step], prime)
        hessenberg[: step + 1, step] = coordinates = _matmul_mod(
            inverse[: step + 1], image, prime
        )
        residual = (image - _matmul_mod(coordinates, basis[: step + 1], prime)) % prime
    return hessenberg.astype(np.int64)


def _hessenberg_polynomial(hessenberg: np.ndarray, prime: int) -> np.ndarray:
    """Compute a Hessenberg matrix's characteristic polynomial modulo ``prime`` by recurrence over its leading blocks."""
    block_polynomials = np.zeros((len(hessenberg) + 1, len(hessenberg) + 1))
    subdiagonal_products = np.zeros(0, np.int64)
    block_polynomials[0, -1] = 1
    for k in range(len(hessenberg)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weighted_sum = _matmul_mod(
            subdiagonal_products * hessenberg[: k + 1, k] % prime,
            block_polynomials[: k + 1],
            prime,
        )
        block_polynomials[k + 1] = (
            np.roll(block_polynomials[k], -1).astype(np.int64) - weighted_sum
        ) % prime
    return block_polynomials[-1].astype(np.int64)


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Multiply matrices modulo ``prime``. The product is exact in float64, so only the final result is reduced."""
    return (left.astype(float, copy=False) @ right.astype(float, copy=False)).astype(
        np.int64
    ) % prime


def _taylor_terms(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield the Taylor coefficients at ``point``, up to positive factors. Its denominator must be a power of two."""
    numerator = point.numerator
    denominator_bits = point.denominator.bit_length() - 1
    terms = [
        coefficient << denominator_bits * i for i, coefficient in enumerate(polynomial)
    ]
    while terms:
        for i in range(1, len(terms)):
            terms[i] += terms[i - 1] * numerator
        yield terms.pop()


def _compute_eigenpairs(
    batches: Iterator[pa.RecordBatch], scatter: np.ndarray, polynomial: list[int]
) -> Iterator[pa.RecordBatch]:
    for root_index in (index for batch in batches for index in batch["id"].to_pylist()):
        root = isolate_root(polynomial, root_index)
        vector = _null_space(scatter, root, root_index - root.larger + 1)[-1]
        vector *= np.sign(vector[np.abs(vector).argmax()])
        yield pa.record_batch(
            {"id": [root_index], "value": [float(root.value)], "vector": [vector]}
        )


def _null_space(scatter: np.ndarray, root: IsolatedRoot, count: int) -> np.ndarray:
    """Return the first ``count`` orthonormal null vectors of ``scatter - root * I``. Deterministic across tasks."""
    with decimal.localcontext(
        prec=_WORKING_DIGITS + math.ceil(math.log10(scatter.trace() // root.value + 1))
    ):
        shifted = scatter * Decimal(1)
        shifted[np.diag_indices(len(scatter))] -= (
            Decimal(root.value.numerator) / root.value.denominator
        )
        permutation = _lu_factorise(shifted)
        initial_vectors = np.random.default_rng(root.larger).integers(
            -(1 << 62), 1 << 62, (count, len(scatter))
        )
        basis = initial_vectors.astype(object) * Decimal(1)
        for i, vector in enumerate(basis):
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = _lu_solve(shifted, vector[permutation])
                for prev_vector in basis[:i]:
                    vector -= prev_vector * prev_vector.dot(vector)
                vector /= vector.dot(vector).sqrt()
        return basis.astype(float)


def _lu_factorise(matrix: np.ndarray) -> np.ndarray:
    """Compute the LU decomposition in place with partial pivoting, and return the row permutation."""
    permutation = np.arange(len(matrix))
    for row in range(len(matrix) - 1):
        swap = [row, row + np.abs(matrix[row:, row]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )
    return permutation


def _lu_solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(1, len(vector)):
        vector[row] -= factors[row, :row].dot(vector[:row])
    for row in reversed(range(len(vector))):
        vector[row] /= factors[row, row]
        vector[:row] -= factors[:row, row] * vector[row]
    return vector
