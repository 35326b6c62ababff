"""What promotions brought their stores: profit while they ran against the equally long time before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.reports import live_lines_with_products
from emporium.sources.tables import Tables

MONEY = "decimal(38,2)"


def order_margins(db: Tables) -> DataFrame:
    """Every live order with its `margin`: lines less cost, less promotion discounts."""
    earned = live_lines_with_products(db, "unit_cost").groupBy("order_id").agg(
        F.sum(F.col("line_total") - F.col("quantity") * F.col("unit_cost")).alias("earned")
    )
    given = db.applied_promotions("order_id", "discount_amount_applied").groupBy("order_id").agg(F.sum("discount_amount_applied").alias("given"))
    none = F.lit(0).cast("decimal(28,2)")
    orders = db.live_orders("order_id", "store_id", "order_datetime").join(earned, "order_id", "left").join(given, "order_id", "left")
    return orders.select("order_id", "store_id", "order_datetime", (F.coalesce("earned", none) - F.coalesce("given", none)).alias("margin"))


def promotion_incremental_margin(db: Tables) -> DataFrame:
    """Orders and margin of each promotion's store during the promotion and before it, and the difference.

    Promotions begin and end at midnight, so they meet the store's days instead
    of its orders. An order placed exactly at midnight is kept apart from its
    day, since the last midnight of a promotion still belongs to it.
    """
    day = F.to_date("order_datetime")
    at_midnight = F.col("order_datetime") == day.cast("timestamp_ntz")
    days = order_margins(db).groupBy("store_id", day.alias("day"), at_midnight.alias("at_midnight")).agg(
        F.count("*").alias("orders"), F.sum("margin").alias("margin")
    )
    length = F.date_diff("end_date", "start_date")
    promotions = db.raw("promotions").where(length > 0).select("promo_id", "store_id", "start_date", "end_date", F.date_sub("start_date", length).alias("before"))
    meets = (
        (days["store_id"] == promotions["store_id"]) & (F.col("day") >= F.col("before"))
        & ((F.col("day") < F.col("end_date")) | ((F.col("day") == F.col("end_date")) & F.col("at_midnight")))
    )
    during = F.col("day") >= F.col("start_date")
    earlier = F.col("day") < F.col("start_date")
    sums = promotions.join(days, meets, "left").groupBy("promo_id").agg(
        F.coalesce(F.sum(F.when(during, F.col("orders"))), F.lit(0)).alias("window_orders"),
        F.coalesce(F.sum(F.when(earlier, F.col("orders"))), F.lit(0)).alias("baseline_orders"),
        F.coalesce(F.sum(F.when(during, F.col("margin"))), F.lit(0)).cast(MONEY).alias("window_margin"),
        F.coalesce(F.sum(F.when(earlier, F.col("margin"))), F.lit(0)).cast(MONEY).alias("baseline_margin"),
    )
    first, last = db.raw("shop_orders").agg(F.min("order_datetime"), F.max("order_datetime")).first()
    covered = (F.col("before").cast("timestamp_ntz") >= F.lit(first).cast("timestamp_ntz")) & (F.col("end_date").cast("timestamp_ntz") <= F.lit(last).cast("timestamp_ntz"))
    gain = (F.col("window_margin") - F.col("baseline_margin")).cast(MONEY)
    return promotions.join(sums, "promo_id").select(
        "promo_id", "store_id", "window_orders", "baseline_orders", "window_margin", "baseline_margin", F.when(covered, gain).alias("incremental_margin")
    )
