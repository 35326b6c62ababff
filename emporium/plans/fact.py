"""Build the wide order-line fact table, written partitioned by order month.

One row per distinct line of an existing order, with order, product,
category, store and customer attributes. Lines arrive hash-partitioned by
`order_id`, so the order join needs no further shuffle; the category table
has a fixed 40 rows and is broadcast. Products and stores grow with the
data; their hot keys (the add-on product, the platform's own store) join by
broadcast of a few rows and the rest by shuffle, and adaptive execution
broadcasts whole dimensions when they are measured small. The write overwrites only the months present in the
data, so rebuilding a month replaces that month alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.joins import skew_join
from emporium.session import job_dir
from emporium.sources.tables import Tables

FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_month",
    "order_datetime",
    "order_status",
    "store_id",
    "store_name",
    "customer_id",
    "email",
    "product_id",
    "category_id",
    "category_name",
    "quantity",
    "line_total",
    "unit_cost",
    "line_cost",
]


def order_line_facts(db: Tables) -> DataFrame:
    orders = db.orders("order_id", "order_datetime", "order_status", "store_id", "customer_id").withColumn(
        "order_month", F.trunc(F.to_date("order_datetime"), "month")
    )
    lines = db.lines("order_item_id", "order_id", "product_id", "quantity", "line_total")
    products = db["products"].select("product_id", "category_id", "unit_cost")
    categories = F.broadcast(db["categories"].select("category_id", "category_name").dropDuplicates(["category_id"]))
    stores = db["stores"].select("store_id", "store_name")
    customers = db["customers"].select("customer_id", "email")
    with_products = skew_join(
        lines.join(orders, "order_id"), products, "product_id", "left", hot=db.hot_keys("order_items", "product_id")
    )
    with_stores = skew_join(
        with_products.join(categories, "category_id", "left"),
        stores,
        "store_id",
        "left",
        hot=db.hot_keys("shop_orders", "store_id"),
    )
    return (
        with_stores.join(customers, "customer_id", "left")
        .withColumn("line_cost", (F.col("quantity") * F.col("unit_cost")).cast("decimal(38,2)"))
        .select(*FACT_COLUMNS)
    )


def write_facts(facts: DataFrame, target: str) -> None:
    """Write facts partitioned by month, replacing only the months being written.

    Rows are brought together by month first, so there are few small files;
    adaptive execution splits a busy month over as many tasks as its size asks for.
    """
    by_month = facts.sparkSession.sql("SELECT /*+ REBALANCE(order_month) */ * FROM {facts}", facts=facts)
    (
        by_month.sortWithinPartitions("order_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(target)
    )


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*FACT_COLUMNS)


def order_line_fact_build(spark: SparkSession, path: str) -> DataFrame:
    target = job_dir(spark, "order_line_facts")
    write_facts(order_line_facts(Tables(spark, path)), target)
    return read_facts(spark, target)
