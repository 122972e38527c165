"""Column expressions for ratios, bucketing and the normal distribution."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300

_SERIES_LIMIT = 2.0
_EXPANSION_TERMS = 120


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def share_where(condition: Column | str) -> Column:
    """Return an aggregate expression for the fraction of a group's rows that match a condition."""
    return safe_divide(F.count_if(condition), F.count("*"))


def share_within(count_col: str, *partition_cols: str) -> Column:
    """Divide a count by its window partition's total. Intended for report tables with few rows per group."""
    return safe_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def capped_label(count_col: str, cap: int) -> Column:
    """Format a count as a string, grouping values of `cap` or more into one bucket such as `5+`."""
    return F.when(F.col(count_col) >= cap, f"{cap}+").otherwise(
        F.col(count_col).cast("string")
    )


def flush_to_zero(probability: Column) -> Column:
    """Return zero for probabilities too small to compute reliably."""
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def normal_tail(z: str) -> Column:
    """Return the standard normal upper-tail probability P(Z > z) for a non-negative column.

    Uses the power series of the integral near zero, and Laplace's continued fraction for the Mills
    ratio elsewhere (Abramowitz and Stegun, 26.2.11 and 26.2.14). Both are evaluated backward from the
    last term. The relative error stays near 1e-13 for probabilities down to 1e-300.
    """
    terms = f"sequence({_EXPANSION_TERMS}, 1)"
    density = f"exp(-{z} * {z} / 2) / sqrt(2 * pi())"
    series = f"aggregate({terms}, 1D, (rest, k) -> 1 + rest * {z} * {z} / (2 * k + 1))"
    fraction = f"aggregate({terms}, double({z}), (rest, k) -> {z} + k / rest)"
    return F.expr(
        f"if({z} < {_SERIES_LIMIT}D, 0.5D - {density} * {z} * {series}, {density} / {fraction})"
    )
