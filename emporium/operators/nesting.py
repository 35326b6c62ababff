"""Flatten nested order records into the order, line, promotion and payment tables.

A nested record carries an order header with arrays of its lines, its
applied promotions and its payments. Flattening is a projection plus
`inline` of each array, so it runs record by record in every task with no
shuffle. Applied promotions take their order's time as `applied_datetime`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.schema import TABLES

HEADER_COLUMNS = TABLES["shop_orders"].column_names


def nested_order_schema() -> T.StructType:
    """The nested record: header columns, then `lines`, `promotions` and `payments` arrays."""

    def array_of(table: str, drop: tuple[str, ...] = ()) -> T.ArrayType:
        fields = [f for f in TABLES[table].struct.fields if f.name not in drop]
        return T.ArrayType(T.StructType(fields))

    return T.StructType(
        list(TABLES["shop_orders"].struct.fields)
        + [
            T.StructField("lines", array_of("order_items")),
            T.StructField("promotions", array_of("order_promotions", ("applied_datetime",))),
            T.StructField("payments", array_of("payments")),
        ]
    )


def normalize_orders(nested: DataFrame) -> dict[str, DataFrame]:
    """Split nested order records into flat `orders`, `order_items`, `order_promotions` and `payments`."""
    orders = nested.select(*HEADER_COLUMNS)
    lines = nested.select(F.inline_outer("lines")).where(F.col("order_item_id").isNotNull())
    promotions = (
        nested.select("order_datetime", F.inline_outer("promotions"))
        .where(F.col("order_promo_id").isNotNull())
        .select(*[c for c in TABLES["order_promotions"].column_names if c != "applied_datetime"],
                F.col("order_datetime").alias("applied_datetime"))
    )
    payments = nested.select(F.inline_outer("payments")).where(F.col("payment_id").isNotNull())
    return {
        "orders": orders,
        "order_items": lines.select(*TABLES["order_items"].column_names),
        "order_promotions": promotions,
        "payments": payments.select(*TABLES["payments"].column_names),
    }


AMOUNT_COLUMNS = {
    "orders": "order_total",
    "order_items": "line_total",
    "order_promotions": "discount_amount_applied",
    "payments": "amount_paid",
}


def write_flat_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each flat table under `target` and return its row count and amount sum."""
    spark = next(iter(tables.values())).sparkSession
    summaries = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        summaries.append(
            spark.read.parquet(f"{target}/{name}").agg(
                F.lit(name).alias("table_name"),
                F.count("*").cast("bigint").alias("row_count"),
                F.coalesce(F.sum(AMOUNT_COLUMNS[name]), F.lit(0)).cast("decimal(38,2)").alias("amount_sum"),
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
