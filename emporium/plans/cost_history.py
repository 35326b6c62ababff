"""Every version of a product's price and cost with its dates, so that new costs leave past margins alone.

A delivery is a catalogue as of a date. It is stored under that date, so one
that comes again replaces itself and one that comes late takes its place in
time; the history is then written anew from what the deliveries say. Catalogues
are small beside orders, which never take part in that.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.reports import live_lines
from emporium.plans.snapshots import publish, read_version
from emporium.sources.tables import Tables

MONEY = "decimal(38,2)"
TERMS = ("unit_price", "unit_cost")


def versions_of(catalogues: DataFrame) -> DataFrame:
    """`product_id`, `valid_from`, `valid_to` and terms of each version, from catalogues with their `as_of` date.

    A version ends when price or cost differ in a later catalogue; a product
    that is missing from one keeps its version.
    """
    in_time = Window.partitionBy("product_id").orderBy("as_of")
    same = [F.lag(c).over(in_time).eqNullSafe(F.col(c)) for c in TERMS]
    starts = catalogues.withColumn("same", same[0] & same[1] & (F.row_number().over(in_time) > 1)).where("not same")
    return starts.select("product_id", F.col("as_of").alias("valid_from"), F.lead("as_of").over(in_time).alias("valid_to"), *TERMS)


def take_catalogue(spark: SparkSession, folder: str, products: DataFrame, as_of: date) -> DataFrame:
    """Take in the catalogue of `as_of` and return the history that all deliveries so far make."""
    products.select("product_id", *TERMS).distinct().write.mode("overwrite").parquet(f"{folder}/catalogues/as_of={as_of}")
    publish(spark, f"{folder}/history", {"product_terms": versions_of(spark.read.parquet(f"{folder}/catalogues"))})
    return product_terms(spark, folder)


def product_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_version(spark, f"{folder}/history")["product_terms"]


def margins_by_version(db: Tables, terms: DataFrame) -> DataFrame:
    """Each version with the revenue, cost and margin of the live orders placed while it held.

    The first version also takes earlier orders. Lines are summed by product and
    day first, so a product on very many lines is a few hundred rows in the join.
    """
    days = live_lines(db).groupBy("product_id", F.to_date("order_datetime").alias("day")).agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )
    first = F.row_number().over(Window.partitionBy("product_id").orderBy("valid_from")) == 1
    held = terms.withColumn("first", first)
    within = (
        (held["product_id"] == days["product_id"]) & (F.col("first") | (F.col("day") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    )
    keys = [held[c] for c in ("product_id", "valid_from", "valid_to", *TERMS)]
    none = F.lit(0).cast(MONEY)
    sums = held.join(days, within, "left").groupBy(*keys).agg(
        F.coalesce(F.sum("revenue").cast(MONEY), none).alias("revenue"), F.coalesce(F.sum(F.col("units") * F.col("unit_cost")).cast(MONEY), none).alias("cost")
    )
    return sums.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY))
