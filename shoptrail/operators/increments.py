"""Split a log into increments by a numeric column, such as its arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_split_boundaries(
    df: DataFrame, split_col: str, num_increments: int
) -> list[float]:
    """Return the ``split_col`` values that split ``df`` into ``num_increments`` increments of similar size."""
    if num_increments <= 1:
        return []
    quantiles = [i / num_increments for i in range(1, num_increments)]
    return df.agg(
        F.percentile_approx(split_col, quantiles, 100 * num_increments)
    ).first()[0] or [0] * len(quantiles)


def increment_index(value: Column, boundaries: list[float]) -> Column:
    """Return the zero-based index of the increment that contains ``value``."""
    return F.size(F.filter(F.lit(boundaries), lambda boundary: value > boundary))


def split_at_boundaries(
    df: DataFrame, split_col: str, boundaries: list[float]
) -> list[DataFrame]:
    """Split ``df`` with filters that can be pushed down. Each row with a non-null ``split_col`` is in one increment."""
    above_boundary = [
        F.lit(True),
        *(F.col(split_col) > boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_boundary)
    ]
