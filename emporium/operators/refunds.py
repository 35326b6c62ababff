"""Money sent back to customers: how fast, how much, and for what.

Payouts are read from `refund_payouts`, one row per sum sent back. They are
reduced to one row per return or payment before they meet other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.schema import COUNTED_RETURN_STATUSES, FAILED
from emporium.sources.tables import Tables

DAY = 86_400_000_000  # microseconds


def whole_days(start: str, end: str) -> Column:
    """Days of 24 hours from `start` to `end`, rounded down."""
    passed = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return ((passed - F.pmod(passed, F.lit(DAY))) / DAY).cast("int")


def nearest_ranks(counts: DataFrame, group: str, value: str, count: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of each group from how often each value occurs.

    A group takes one row for each different value, however many rows it has.
    """
    rising = Window.partitionBy(group).orderBy(value)
    reached = counts.withColumns({"_below": F.sum(count).over(rising), "_all": F.sum(count).over(Window.partitionBy(group))})
    ranks = [F.min(F.when(F.col("_below") * 100 >= F.col("_all") * p, F.col(value))).alias(name) for name, p in percents.items()]
    return reached.groupBy(group).agg(F.sum(count).alias("rows"), *ranks, F.max(value).alias("largest"))


def refund_latency_by_store(db: Tables) -> DataFrame:
    """Days from return request to its last payout per store, and the number of returns still to be paid."""
    paid = db.raw("refund_payouts").where("return_id is not null").groupBy("return_id").agg(F.max("payout_datetime").alias("paid_at"))
    owed = F.col("return_status").isin(*COUNTED_RETURN_STATUSES) & (F.col("refund_total") > 0)
    returns = db.distinct("return_requests").select("return_id", "order_id", "return_request_date", owed.alias("owed"))
    returns = returns.join(paid, "return_id", "left").where("paid_at is not null or owed")
    days = returns.join(db.orders("order_id", "store_id"), "order_id").select("store_id", whole_days("return_request_date", "paid_at").alias("days"))
    counts = days.groupBy("store_id", "days").agg(F.count("*").alias("returns"))
    latency = nearest_ranks(counts.where("days is not null"), "store_id", "days", "returns", {"p50_days": 50, "p90_days": 90})
    unpaid = counts.where("days is null").select("store_id", F.col("returns").alias("unpaid_returns"))
    none = F.lit(0).cast("bigint")
    return latency.join(unpaid, "store_id", "full").select(
        "store_id", F.coalesce("rows", none).alias("paid_returns"), "p50_days", "p90_days", F.col("largest").alias("max_days"),
        F.coalesce("unpaid_returns", none).alias("unpaid_returns"),
    )


def payment_refund_mismatches(db: Tables) -> DataFrame:
    """Payments whose status doesn't fit the sum sent back for them."""
    sent = db.distinct("refund_payouts", "payment_id", "payout_amount", by="payment_id").groupBy("payment_id").agg(F.sum("payout_amount").alias("sent"))
    refunded = F.coalesce("sent", F.lit(0)).cast("decimal(38,2)")
    rows = db.distinct("payments").join(sent, "payment_id", "left").withColumn("refunded_amount", refunded)
    status, back, paid = F.col("payment_status"), F.col("refunded_amount"), F.col("amount_paid")
    agrees = (
        (status.isin("succeeded", FAILED) & (back == 0)) | ((status == "partial_refund") & (back > 0) & (back < paid)) | ((status == "refunded") & (back == paid))
    )
    kept = (paid - back).cast("decimal(38,2)")
    return rows.where(~F.coalesce(agrees, F.lit(False))).select("payment_id", "order_id", "payment_status", "amount_paid", "refunded_amount", kept.alias("kept_amount"))


def over_returned_lines(db: Tables) -> DataFrame:
    """Order lines of which more units came back than were bought, over all counted returns."""
    counted = db.distinct("return_requests").where(F.col("return_status").isin(*COUNTED_RETURN_STATUSES)).select("return_id")
    items = db.distinct("return_items", "return_id", "order_item_id", "return_quantity", "refund_amount", by="return_id").join(counted, "return_id", "left_semi")
    # One row for each return and line first, so the number of returns needs no distinct count.
    by_return = items.groupBy("return_id", "order_item_id").agg(F.sum("return_quantity").alias("units"), F.sum("refund_amount").alias("refunds"))
    by_line = by_return.groupBy("order_item_id").agg(
        F.sum("units").alias("returned_units"), F.count("*").alias("returns"), F.sum("refunds").cast("decimal(38,2)").alias("item_refunds")
    )
    lines = db.lines("order_item_id", "order_id", "quantity", by="order_item_id")
    return lines.join(by_line, "order_item_id").where("returned_units > quantity").select(
        "order_item_id", "order_id", "quantity", "returned_units", "returns", "item_refunds"
    )
