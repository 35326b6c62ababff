"""What analysts need to write their own SQL: the tables by their business names, and a description of each column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.schema import LOAD_ORDER, TABLES
from emporium.sources.tables import Tables


def column_counts(df: DataFrame) -> DataFrame:
    """`position` (from 1), `null_count` and exact `distinct_count` of every column, in one scan.

    Values are counted within each task before they are shuffled, so columns
    with few values cost next to nothing and a frequent value is no hot spot.
    """
    values = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])).alias("place", "value"))
    by_value = values.groupBy("place", "value").agg(F.count("*").alias("rows"))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
    counts = by_value.groupBy("place").agg(nulls.alias("null_count"), F.count("value").alias("distinct_count"))
    # A table without rows still has its columns.
    every = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("place"))
    none = F.lit(0).cast("bigint")
    return every.join(counts, "place", "left").select(
        (F.col("place") + 1).alias("position"), F.coalesce("null_count", none).alias("null_count"), F.coalesce("distinct_count", none).alias("distinct_count")
    )


def sql_table_catalog(db: Tables) -> DataFrame:
    """Register the tables' SQL names with the session and describe every column behind them."""
    db.register_views()
    described = []
    for name in LOAD_ORDER:
        label = TABLES[name].label
        view = db.spark.table(label)
        names = F.array(*[F.lit(c) for c in view.columns])
        types = F.array(*[F.lit(f.dataType.simpleString()) for f in view.schema])
        described.append(
            column_counts(view).select(
                F.lit(label).alias("table_name"), F.element_at(names, F.col("position")).alias("column_name"), "position",
                F.element_at(types, F.col("position")).alias("data_type"), "null_count", "distinct_count",
            )
        )
    return reduce(DataFrame.unionByName, described)
