"""PCA whitening of embeddings: project onto the leading principal components and scale to unit variance.

Vectors are quantized to integers first, so their scatter matrix is exact and independent of
summation order. Its eigenpairs come from :mod:`tiescope.llm.spectrum`. Fitting shuffles the
vectors once to deduplicate them, and each task emits one partial sum per pair of dimensions.
Applying the fitted model requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, forall, transform, when

from tiescope.llm.spectrum import leading_eigenpairs
from tiescope.plans.scratch import store

# Quantized values stay below this magnitude so that their differences fit in 64 bits.
_GRID_LIMIT = float(1 << 61)
# Double-precision dot products are exact for digits of this many bits over this many rows.
_DIGIT_BITS, _EXACT_ROWS = 20, 1 << 13
# Partial sums are split at this base into high and low decimals, since a single decimal could overflow.
_DECIMAL_SPLIT_BASE = 10**24
_DECIMAL_LIMIT = 10**38
_OUTPUT_COLUMN_TYPES = {
    "whitened": "ARRAY<DOUBLE>",
    "deviation": "BIGINT",
    "wide_deviation": "DECIMAL(38, 0)",
}
# For an absent value, array_contains returns null if and only if the array contains a null.
_HAS_NO_NULL = "array_contains(array_remove(x, 0), 0) IS NOT NULL"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted to ``n`` distinct vectors with per-dimension totals ``sums``.

    ``axes`` has one unit row per component, in descending order of ``variances``. ``identity_error`` is the
    maximum absolute difference between the measured covariance of the whitened vectors and the identity matrix.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of an integer matrix."""
        return self._centred(vectors) @ (self.axes.T / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's squared distance from the mean times ``n`` squared, as Python integers.

        The square is expanded around the integer part of the mean to keep per-row sums small.
        """
        offsets = vectors - np.array([total // self.n for total in self.sums], np.int64)
        remainders = [total % self.n for total in self.sums]
        max_offset = int(np.abs(offsets).max(initial=0))
        if len(remainders) * max_offset * max(max_offset, self.n) >= 1 << 63:
            offsets = offsets.astype(object)
        squared_norms = np.square(offsets).sum(axis=1)
        cross_terms = offsets @ np.array(remainders, offsets.dtype)
        return (
            self.n**2 * squared_norms.astype(object)
            - 2 * self.n * cross_terms.astype(object)
            + sum(r**2 for r in remainders)
        )

    def _centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first, so that a large common offset causes no precision loss."""
        mean_floor = np.array([total // self.n for total in self.sums], np.int64)
        return (vectors - mean_floor) - np.array(
            [total % self.n / self.n for total in self.sums]
        )


def quantize(vector_col: Column | str, scale: float, zero_point: int = 0) -> Column:
    """Quantize each element to the bigint ``floor(scale * element) + zero_point``.

    Returns null if the vector is null, or if any element is null, non-finite, or beyond 2^61 after scaling.
    """
    is_valid = forall(
        vector_col, lambda x: F.abs(x.cast("double") * scale) < _GRID_LIMIT
    )
    return when(
        is_valid,
        transform(vector_col, lambda x: floor(x.cast("double") * scale) + zero_point),
    )


def fit_whitening(
    df: DataFrame, components: int = 16, vector_col: Column | str = "vector"
) -> Whitening:
    """Fit a model to the distinct integer vectors, such as those from ``quantize``, using population covariance.

    Null vectors, empty vectors and vectors containing a null are skipped. If lengths differ, only the most
    common length is fitted, with ties broken by the shortest. Zero-variance directions are dropped, so there
    may be fewer components than requested, and none for fewer than two distinct vectors. Components with
    equal variance form an orthonormal basis of their eigenspace. No other column is read.
    """
    vectors = (
        df.select(vector_col).toDF("x").selectExpr("CAST(x AS ARRAY<BIGINT>) AS x")
    )
    distinct = store(
        vectors.distinct(),
        dimensions=f"mode(if({_HAS_NO_NULL}, nullif(size(x), 0), NULL), true)",
    )
    dimensions = distinct.metrics["dimensions"] or 0
    moments = _compute_moments(distinct.frame, dimensions)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, axes = leading_eigenpairs(df.sparkSession, scatter, components)
    build_model = partial(
        Whitening,
        n,
        tuple(sums),
        axes,
        eigenvalues / float(n * n),
        scatter.trace() / (n * n or 1),
    )
    model = build_model(
        _identity_error(distinct.frame, build_model()) if len(eigenvalues) else 0.0
    )
    distinct.discard()
    return model


def whiten(
    df: DataFrame, model: Whitening, vector_col: Column | str = "vector"
) -> DataFrame:
    """Add ``whitened``, with one double per component, and ``deviation``, an exact outlier score.

    ``deviation`` is the squared distance from the mean times ``model.n`` squared, or null if that
    overflows 64 bits, as happens with tens of millions of vectors. ``wide_deviation`` is the same
    value as a decimal, null only beyond 38 digits. All three are null if the vector is null or empty,
    contains a null, or does not match the model's length. Rows are transformed independently, so duplicates
    are preserved and empty input gives empty output. Existing columns with these names are replaced.
    """

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        valid_mask, matrix = _to_matrix(vectors, len(model.sums))
        list_offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(model.axes)
        deviations = model.deviations(matrix)
        fields = [
            pa.ListArray.from_arrays(list_offsets, model.project(matrix).ravel()),
            pa.array(deviations, pa.int64(), mask=deviations >= 1 << 63),
            pa.array(
                deviations, pa.decimal128(38, 0), mask=deviations >= _DECIMAL_LIMIT
            ),
        ]
        indices = pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
        return pa.StructArray.from_arrays(
            [field.take(indices) for field in fields], list(_OUTPUT_COLUMN_TYPES)
        )

    transformed = arrow_udf(
        whiten_batch, ", ".join(map(" ".join, _OUTPUT_COLUMN_TYPES.items()))
    )(vector_col)
    return df.withColumns({name: transformed[name] for name in _OUTPUT_COLUMN_TYPES})


def _to_matrix(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the non-empty, null-free vectors of length ``dimensions``, and those vectors as matrix rows."""
    valid_mask = (
        pc.list_value_length(vectors).fill_null(0).to_numpy() == dimensions
    ) & (dimensions > 0)
    shape = valid_mask.sum(), dimensions
    values = vectors.filter(valid_mask).flatten()
    has_no_nulls = (
        values.is_valid().to_numpy(zero_copy_only=False).reshape(shape).all(axis=1)
    )
    valid_mask[valid_mask] = has_no_nulls
    return (
        valid_mask,
        values.fill_null(0)
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(shape)[has_no_nulls],
    )


def _compute_moments(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the vectors' outer products exactly. A 1 is prepended to each, so row 0 holds their count and sums."""
    schema = "i BIGINT, j BIGINT, high DECIMAL(38, 0), low DECIMAL(38, 0)"
    partial_sums = vectors.mapInArrow(
        partial(_sum_outer_products, dimensions=dimensions), schema
    )
    moments = np.zeros((dimensions + 1, dimensions + 1), object)
    for i, j, high, low in partial_sums.groupBy("i", "j").sum("high", "low").collect():
        moments[i, j] = moments[j, i] = int(high) * _DECIMAL_SPLIT_BASE + int(low)
    return moments


def _sum_outer_products(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((dimensions + 1, dimensions + 1), object)
    for batch in batches:
        matrix = _to_matrix(batch["x"], dimensions)[1]
        for start in range(0, len(matrix), _EXACT_ROWS):
            moments += _exact_gram_matrix(matrix[start : start + _EXACT_ROWS])
    i, j = np.triu_indices(dimensions + 1)
    high = moments[i, j] // _DECIMAL_SPLIT_BASE
    low = moments[i, j] % _DECIMAL_SPLIT_BASE
    decimal_parts = (
        pa.array(part.tolist(), pa.decimal128(38, 0)) for part in (high, low)
    )
    yield pa.record_batch([i, j, *decimal_parts], ["i", "j", "high", "low"])


def _exact_gram_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compute the exact Gram matrix: subtract the column minima, multiply digit by digit, then restore the origin."""
    column_mins = matrix.min(axis=0)
    offsets = np.insert((matrix - column_mins).view(np.uint64), 0, 1, axis=1)
    shifts = range(0, int(offsets.max()).bit_length(), _DIGIT_BITS)
    digits = {
        shift: (offsets >> shift & (1 << _DIGIT_BITS) - 1).astype(float)
        for shift in shifts
    }
    gram = sum(
        (digits[a].T @ digits[b]).astype(np.int64).astype(object) << a + b
        for a, b in product(shifts, shifts)
    )
    origin = np.insert(column_mins, 0, 0).astype(object)
    return (
        gram
        + np.outer(origin, gram[0])
        + np.outer(gram[0] + len(matrix) * origin, origin)
    )


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = np.insert(
                model.project(_to_matrix(batch["x"], len(model.sums))[1]), 0, 1, axis=1
            )
            products = (whitened.T @ whitened).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    cell_sums = (
        vectors.mapInArrow(sum_products, "cell BIGINT, product DOUBLE")
        .groupBy("cell")
        .sum("product")
    )
    means = np.array(
        [total / model.n for _, total in sorted(cell_sums.collect())]
    ).reshape(len(model.axes) + 1, -1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
