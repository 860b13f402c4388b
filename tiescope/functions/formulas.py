"""Column expressions for the graph metrics. Arguments are column names or SQL expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_WEIGHT = 1.0

# P-values are compared at this precision so that floating-point summation order cannot change the outcome.
ALPHA_DECIMALS = 9


def clean_weight(weight: str) -> Column:
    """Replace a null weight with the default, and a negative, infinite or NaN weight with 0."""
    return expr(
        f"CASE WHEN {weight} IS NULL THEN {DEFAULT_WEIGHT}D"
        f" WHEN {weight} > 0 AND {weight} < double('inf') THEN {weight} ELSE 0D END"
    )


def unit_scale(total: float | None) -> str:
    """Return SQL for the power of two that scales ``total`` to about 1. The scaling is exact and keeps products in range."""
    return f"pow(2D, {min(-math.frexp(total or 1)[1], 1023)})"


def share(weight: str, strength: str) -> Column:
    """Return the weight as a fraction of the source vertex's strength, or 0 if the strength is 0."""
    return expr(f"if({strength} > 0, ({weight}) / ({strength}), 0D)")


def disparity_p_value(weight: str, strength: str, degree: str) -> Column:
    """Return the probability that an edge gets at least ``weight`` in a random split of ``strength`` over ``degree`` edges.

    This is the disparity filter's p-value (Serrano, Boguñá and Vespignani, 2009): smaller means
    more significant. It is 1 for a source vertex with degree 1 or zero strength.
    """
    return expr(
        f"if({degree} > 1 AND {strength} > 0, pow(1 - ({weight}) / ({strength}), {degree} - 1), 1D)"
    )


def round_p_value(alpha: str, decimals: int = ALPHA_DECIMALS) -> Column:
    """Round a p-value half up. Avoids Spark's ``round``, which allocates a decimal object for every row."""
    return expr(f"floor({alpha} * 1e{decimals} + 0.5) / 1e{decimals}")


def entropy_term(weight: str) -> str:
    """Return SQL for one weight's term in ``entropy_from_sums``, scaled to prevent overflow."""
    return f"if({weight} > 0, ({weight}) * (log10({weight}) / 512), 0D)"


def entropy_from_sums(weight_sum: str, term_sum: str, positive_count: str) -> Column:
    """Compute base-10 entropy from the sum of weights, the sum of entropy terms and the count of positive weights.

    ``-Σ p·log p`` equals ``log s - Σ w·log w / s``, which needs no second pass to normalize the weights and
    can be updated incrementally. The result is clamped to its theoretical bounds.
    """
    unclamped = f"log10({weight_sum}) - ({term_sum}) / ({weight_sum}) * 512"
    return expr(
        f"if({positive_count} > 1, greatest(0D, least(log10({positive_count}), {unclamped})), 0D)"
    )


def entropy(weight: str) -> Column:
    """Aggregate function: return the base-10 entropy of the group's positive weights, or 0 if there are none."""
    return entropy_from_sums(
        f"sum(greatest({weight}, 0))",
        f"sum({entropy_term(weight)})",
        f"count_if({weight} > 0)",
    )


def normalized_entropy(entropy_value: str, num_outcomes: str) -> Column:
    """Divide entropy by its maximum for ``num_outcomes`` outcomes. Returns 1 for a single outcome."""
    return expr(
        f"if({num_outcomes} = 1, 1D, ({entropy_value}) / log10({num_outcomes}))"
    )


def clustering(triangles: str, degree: str) -> Column:
    """Return the local clustering coefficient (the fraction of neighbor pairs that are adjacent), or 1 for degree 1."""
    return expr(
        f"if({degree} = 1, 1D, try_divide(2D * ({triangles}), ({degree}) * ({degree} - 1D)))"
    )


def neighborhood_overlap(
    common_count: str, src_degree: str, dst_degree: str, linked: str = "true"
) -> Column:
    """Return the Jaccard index of two vertices' neighbor sets, excluding each other, or null if both are empty."""
    return expr(
        f"try_divide(double({common_count}), {src_degree} + {dst_degree} - if({linked}, 2, 0) - ({common_count}))"
    )


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return expr(f"date_sub(date({timestamp}), weekday(date({timestamp})))")
