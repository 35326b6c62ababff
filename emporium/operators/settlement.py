"""What the platform owes its merchants: customer money collected less money refunded, month by month.

The whole history is one running sum per store. In daily use `close_month`
adds one month to stored statements: it reads that month's payments and
payouts and the balances of the month before, nothing older.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.schema import FAILED
from emporium.session import exists
from emporium.sources.tables import Tables

MONEY = "decimal(38,2)"
COLUMNS = ["store_id", "statement_month", "opening_balance", "collected", "refunded", "closing_balance"]


def month_start(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def monthly_cash(db: Tables, month: date | None = None) -> DataFrame:
    """`collected` and `refunded` per store and month, of all months or one; months without either are left out."""

    def within(df: DataFrame, time: str) -> DataFrame:
        if month is None:
            return df
        following = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        return df.where((F.col(time) >= F.lit(month).cast("timestamp_ntz")) & (F.col(time) < F.lit(following).cast("timestamp_ntz")))

    payments = db.distinct("payments")
    collected = within(payments.where(F.col("payment_status") != FAILED), "payment_datetime").select(
        "order_id", month_start("payment_datetime").alias("statement_month"), F.col("amount_paid").alias("collected"), F.lit(0).cast("decimal(18,2)").alias("refunded")
    )
    payouts = within(db.raw("refund_payouts"), "payout_datetime").select("payout_id", "payment_id", "payout_datetime", "payout_amount").distinct()
    refunded = payouts.join(payments.select("payment_id", "order_id"), "payment_id").select(
        "order_id", month_start("payout_datetime").alias("statement_month"), F.lit(0).cast("decimal(18,2)").alias("collected"), F.col("payout_amount").alias("refunded")
    )
    # Summed by order first, so each order meets its store once a month.
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("collected", "refunded")]
    by_order = collected.unionByName(refunded).groupBy("order_id", "statement_month").agg(*sums)
    return by_order.join(db.orders("order_id", "store_id"), "order_id").groupBy("store_id", "statement_month").agg(*sums)


def store_settlement_statement(db: Tables) -> DataFrame:
    """Monthly statement of every store with the balance carried forward."""
    change = F.col("collected") - F.col("refunded")
    closing = F.sum(change).over(Window.partitionBy("store_id").orderBy("statement_month")).cast(MONEY)
    rows = monthly_cash(db).withColumn("closing_balance", closing)
    return rows.withColumn("opening_balance", (F.col("closing_balance") - change).cast(MONEY)).select(COLUMNS)


def close_month(db: Tables, folder: str, month: date) -> DataFrame:
    """Write and return the statement of `month` (its first day), after the month before has been closed.

    The stored month keeps a row for every store that ever had one, so the next
    month needs no other. Closing a month again replaces it.
    """
    spark = db.spark
    before = f"{folder}/{date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)}"
    cash = monthly_cash(db, month)
    none = F.lit(0).cast(MONEY)
    if exists(spark, f"{before}/_SUCCESS"):
        balances = spark.read.parquet(before).select("store_id", F.col("closing_balance").alias("carried"))
        cash = cash.join(balances, "store_id", "full")
    else:
        cash = cash.withColumn("carried", none)
    opening = F.coalesce("carried", none)
    closing = (opening + F.coalesce("collected", none) - F.coalesce("refunded", none)).cast(MONEY)
    rows = cash.select("store_id", "statement_month", opening.alias("opening_balance"), "collected", "refunded", closing.alias("closing_balance"))
    rows.write.mode("overwrite").parquet(f"{folder}/{month}")
    return month_statement(spark, folder, month)


def month_statement(spark: SparkSession, folder: str, month: date) -> DataFrame:
    """The stored statement of one month: stores that collected or refunded anything in it."""
    return spark.read.parquet(f"{folder}/{month}").where("statement_month is not null")
