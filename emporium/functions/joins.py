"""Equi joins that take hot keys off the shuffle in one pass over the big side.

A key holding a large share of one side's rows (the gift-wrap add-on on a
tenth of all order lines, the platform's own store on an eighth of orders)
makes one shuffle partition as large as that share. At most 1 / `hot_share`
keys can hold more than `hot_share` of the rows, so the small side's rows for
them have a proven bound and are broadcast. The other rows join by shuffle; rows
with hot keys pass through that shuffle on spread-out keys that match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SPREAD = 1024


def hot_keys(big: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """Keys of `big` holding more than `hot_share` of its rows; fewer than 1 / hot_share of them."""
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    rows = counts.where(F.col("_n") > hot_share * big.count()).orderBy(F.col("_n").desc(), key).collect()
    return [r[key] for r in rows]


def skew_join(
    big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot: list | None = None, hot_share: float = HOT_SHARE
) -> DataFrame:
    """`big.join(small, key, how)` for inner or left joins with at most one row of `small` for each key.

    `hot` may be given, for example found on the base table's key column,
    which is cheaper than evaluating `big` for it; otherwise it is found on `big`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join supports inner and left joins, not {how!r}")
    hot = hot_keys(big, key, hot_share) if hot is None else hot
    if not hot:
        return big.join(small, key, how)
    columns = [c for c in small.columns if c != key]
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))

    def marked(prefix: str) -> list:
        return [F.col(c).alias(prefix + c) for c in columns] + [F.lit(True).alias(f"{prefix}found")]

    by_broadcast = small.where(is_hot).select(key, *marked("_hot_"))
    by_shuffle = small.where(~is_hot).select(key, F.lit(0).alias("_spread"), *marked("_cold_"))
    spread = F.when(is_hot, (F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)) + 1).cast("int")).otherwise(0)
    joined = big.join(F.broadcast(by_broadcast), key, "left").withColumn("_spread", spread).join(by_shuffle, [key, "_spread"], "left")
    if how == "inner":
        joined = joined.where(F.coalesce("_hot_found", "_cold_found"))
    values = [F.when(is_hot, F.col(f"_hot_{c}")).otherwise(F.col(f"_cold_{c}")).alias(c) for c in columns]
    return joined.select(key, *(c for c in big.columns if c != key), *values)
