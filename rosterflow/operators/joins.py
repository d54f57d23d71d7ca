"""Join helpers: NULL-safe key matching and lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Conjunction of ``left.k <=> right.k``; Spark plans it as a hash equi-join."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def attach_lookup(big: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join a per-key lookup (an aggregate) onto a larger frame.

    Spark broadcasts the lookup where its measured bytes allow, and otherwise splits skewed
    partitions of the larger side.
    """
    return big.join(lookup, keys, how)
