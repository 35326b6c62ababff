"""Repeatable sampling, labelling and key assignment.

Every draw hashes (seed, purpose, key), so a row's outcome does not depend
on partitioning, reruns or task retries. Exact-size samples rank rows by
their draw; per-group samples use a row-number filter with a literal bound,
which Spark applies as a partial limit in each task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.draws import uniform, uniform_int, weighted_choice
from emporium.functions.ranking import positions
from emporium.operators.pricing import returnable_orders
from emporium.session import stored
from emporium.sources.tables import Tables


def sample_exact(df: DataFrame, key: str, fraction: float = 0.10, cap: int | None = 8000, seed: int = 42) -> DataFrame:
    """Exactly min(floor(n * fraction), cap) rows, drawn uniformly without replacement.

    The sample is the k rows with the smallest draws. Draws are uniform on
    [0, 1), so a threshold a little above k / n keeps at least k rows with
    overwhelming probability; rows are filtered by it in every task, and only
    the survivors (about k) are given global positions to cut exactly k. Should
    fewer than k survive, all rows are.
    """
    # Stored once: counting, filtering and ranking then read the same rows.
    drawn = stored(df.withColumn("_draw", uniform(seed, "sample_exact", key)), "sample-draws")
    n = drawn.count()
    k = int(n * Decimal(str(fraction))) if fraction < 1 else n
    if cap is not None:
        k = min(k, cap)
    if 0 < k < n:
        threshold = min(1.0, (k + 10 * k**0.5 + 100) / n)
        survivors = drawn.where(F.col("_draw") < threshold)
        if threshold < 1.0 and survivors.count() >= k:
            drawn = survivors
    ranked = positions(drawn, [F.col("_draw").asc(), F.col(key).asc()], "_pos")
    return ranked.where(F.col("_pos") < k).drop("_draw", "_pos")


def sample_returnable_orders(db: Tables, fraction: float = 0.10, cap: int = 8000, seed: int = 42) -> DataFrame:
    return sample_exact(returnable_orders(db), "order_id", fraction, cap, seed)


def sample_per_group(df: DataFrame, group: str, key: str, k: int | Column = 5, seed: int = 42, most: int | None = None) -> DataFrame:
    """Up to k rows per group without replacement; NULL groups form no group.

    `k` may be a column that is the same for all rows of a group. `most` then
    gives its upper bound, which limits the rows in each task before they are
    shuffled.
    """
    bound = k if most is None else most
    order = Window.partitionBy(group).orderBy(uniform(seed, "sample_per_group", key), F.col(key))
    return (
        df.where(F.col(group).isNotNull())
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= bound)
        .where(F.col("_rank") <= k)
        .drop("_rank")
    )


def sample_lines_per_product(db: Tables, k: int = 5, seed: int = 42) -> DataFrame:
    lines = db.lines("product_id", "order_item_id", "order_id", "quantity", "line_total")
    return sample_per_group(lines, "product_id", "order_item_id", k, seed)


FULFILMENT_LABELS = ["courier", "post", "locker"]
FULFILMENT_WEIGHTS = [0.50, 0.35, 0.15]


def add_weighted_label(
    df: DataFrame, key: str, labels: list[str], weights: list[float], seed: int, column: str
) -> DataFrame:
    """Add `column`, a label drawn with the given weights from (seed, column, key); never NULL."""
    return df.withColumn(column, weighted_choice(uniform(seed, column, key), labels, weights))


def add_random_timestamp(df: DataFrame, key: str, start: str, end, seed: int, column: str) -> DataFrame:
    """Add `column`, a whole-second time uniform between the `start` column and `end`, both inclusive.

    `end` is a column name or a number of seconds after `start`.
    """
    span = F.lit(end) if isinstance(end, int) else F.timestamp_diff("SECOND", F.col(start), F.col(end))
    seconds = uniform_int(seed, column, F.lit(0), span, key)
    return df.withColumn(column, F.timestamp_add("SECOND", seconds, F.col(start)))


def weighted_label(
    db: Tables,
    labels: list[str] | None = None,
    weights: list[float] | None = None,
    seed: int = 42,
    column: str = "fulfilment_channel",
) -> DataFrame:
    """A repeatable random label per distinct order, drawn with the given weights."""
    orders = db.raw("shop_orders").select("order_id").distinct()
    return add_weighted_label(orders, "order_id", labels or FULFILMENT_LABELS, weights or FULFILMENT_WEIGHTS, seed, column)


def random_timestamp(db: Tables, window_days: int = 7, seed: int = 42) -> DataFrame:
    """A repeatable inspection time per return, uniform in whole seconds over [request, request + window]."""
    returns = db["return_requests"].select("return_id", "return_request_date")
    return add_random_timestamp(returns, "return_id", "return_request_date", window_days * 86400, seed, "inspection_datetime")


def assign_keys(df: DataFrame, order: list, name: str, start: int = 1) -> DataFrame:
    """Dense surrogate keys start, start + 1, ... in a total order, without a single-task window."""
    return positions(df, order, "_pos").withColumn(name, (F.col("_pos") + start).cast("bigint")).drop("_pos")


def assign_surrogate_keys(db: Tables) -> DataFrame:
    customers = db["customers"].select("customer_id", "signup_date").dropDuplicates(["customer_id"])
    keyed = assign_keys(
        customers, [F.col("signup_date").asc_nulls_last(), F.col("customer_id").asc()], "customer_sk"
    )
    return keyed.select("customer_id", "customer_sk")


def assign_skewed_keys(
    df: DataFrame,
    key: str,
    parents: DataFrame,
    parent_key: str,
    seed: int = 42,
    tiers: tuple[float, float] = (0.2, 0.5),
    odds: tuple[float, float] = (0.2, 0.5),
    column: str | None = None,
) -> DataFrame:
    """Attach a parent key to each row, drawn from weighted tiers of the parents sorted by key.

    With probability odds[0] the parent comes from the first tiers[0] share of
    parents, with odds[1] from the next tiers[1] share, otherwise from all
    parents, uniformly within the chosen set. Parents are indexed by position
    and joined on the drawn position, an equi join whose keys spread evenly
    over each tier.
    """
    distinct_parents = parents.select(parent_key).distinct()
    n = distinct_parents.count()
    first = max(1, int(n * tiers[0]))
    second = max(1, int(n * tiers[1]))
    indexed = positions(distinct_parents, [F.col(parent_key).asc()], "_position")
    tier = uniform(seed, f"{parent_key}_tier", key)
    low = F.when(tier < odds[0], F.lit(0)).when(tier < odds[0] + odds[1], F.lit(first)).otherwise(F.lit(0))
    size = F.when(tier < odds[0], F.lit(first)).when(tier < odds[0] + odds[1], F.lit(second)).otherwise(F.lit(n))
    pick = low + F.floor(uniform(seed, f"{parent_key}_pick", key) * size).cast("long")
    drawn = df.withColumn("_position", F.least(pick, F.lit(n - 1)))
    return drawn.join(indexed.withColumnRenamed(parent_key, column or parent_key), "_position").drop("_position")


def skewed_key_assignment(db: Tables, seed: int = 42) -> DataFrame:
    """Stand-in customers for orders: 20% from the first fifth of customers, 50% from the next half, 30% from all."""
    orders = db.raw("shop_orders").select("order_id").distinct()
    assigned = assign_skewed_keys(orders, "order_id", db["customers"], "customer_id", seed, column="assigned_customer_id")
    return assigned.select("order_id", "assigned_customer_id")
