"""Merging customer accounts that share an email, with everything that names them.

The merged tables are published as one version (see `emporium.plans.snapshots`),
so no reader sees an order or return whose account was merged away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.joins import skew_join
from emporium.operators.graph import normalized_email
from emporium.plans.snapshots import publish, read_version
from emporium.session import job_dir, stored
from emporium.sources.tables import Tables

OWNED = ("shop_orders", "return_requests")
WENT_TO = "customer_accounts"


def account_map(customers: DataFrame) -> DataFrame:
    """`customer_id`, its normalised `email` and `kept_id`, the smallest account with that email.

    Accounts without an email, or with an empty one, stay on their own.
    """
    emails = customers.select("customer_id", normalized_email("email").alias("email"))
    lowest = emails.where("email != ''").groupBy("email").agg(F.min("customer_id").alias("lowest"))
    return skew_join(emails, lowest, "email", "left").select("customer_id", "email", F.coalesce("lowest", "customer_id").alias("kept_id"))


def merge_accounts(db: Tables, folder: str) -> int:
    """Publish customers, orders and returns with merged accounts, and where each account went; return the version."""
    accounts = stored(account_map(db.raw("customers")), "account-map")
    kept = accounts.where("customer_id = kept_id").select("customer_id", F.col("email").alias("_email"))
    customers = db.raw("customers")
    merged = {"customers": customers.join(kept, "customer_id").withColumn("email", F.col("_email")).select(customers.columns), WENT_TO: accounts}
    moved = accounts.where("customer_id != kept_id").select("customer_id", "kept_id")
    for name in OWNED:
        rows = db.raw(name)
        merged[name] = rows.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(rows.columns)
    return publish(db.spark, folder, merged)


def merged_accounts(spark: SparkSession, folder: str, number: int | None = None) -> DataFrame:
    """Each kept account with the number of accounts it stands for, and of orders and returns that name it."""
    db = read_version(spark, folder, number)
    accounts = db[WENT_TO].groupBy(F.col("kept_id").alias("customer_id")).agg(F.count("*").alias("accounts"))
    found = db["customers"].select("customer_id", "email").join(accounts, "customer_id")
    for name, count in (("shop_orders", "orders"), ("return_requests", "returns")):
        rows = db.distinct(name, "customer_id", by="order_id" if name == "shop_orders" else None)
        found = found.join(rows.groupBy("customer_id").agg(F.count("*").alias(count)), "customer_id", "left")
    return found.na.fill(0, ["orders", "returns"])


def merge_customer_accounts(spark: SparkSession, path: str) -> DataFrame:
    folder = job_dir(spark, "merge_customer_accounts")
    return merged_accounts(spark, folder, merge_accounts(Tables(spark, path), folder))
