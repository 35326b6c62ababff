"""Repeatable random draws as column expressions.

`rand(seed)` depends on how rows are partitioned. These draws hash the seed,
a purpose name and the row's key instead, so a row gets the same value on
every run, after any repartitioning and on task retries, while different
purposes stay independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by (seed, purpose, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_53)


def uniform_int(seed: int, purpose: str, low: Column | int, high: Column | int, *keys: Column | str) -> Column:
    """A uniform whole number in [low, high], both inclusive."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    span = (hi - lo + 1).cast("double")
    return (lo + F.floor(uniform(seed, purpose, *keys) * span)).cast("long")


def weighted_choice(u: Column, labels: list[str], weights: list[float]) -> Column:
    """Pick a label by comparing a uniform draw with cumulative weights; never NULL."""
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    for label, weight in zip(labels[:-1], weights[:-1]):
        cumulative += weight / total
        expr = F.when(u < cumulative, F.lit(label)) if expr is None else expr.when(u < cumulative, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
