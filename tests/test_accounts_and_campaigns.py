"""Account merging, promotion margins, flattening of nested orders, and samples with a size for each group."""

import os
import tempfile
import unicodedata
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporium.operators import reference_sql
from emporium.operators.nesting import normalize_orders
from emporium.operators.sampling import sample_per_group
from emporium.plans import queries
from emporium.plans.accounts import merge_accounts, merged_accounts
from emporium.plans.snapshots import read_version
from emporium.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promotion_incremental_margin(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(queries.promotion_incremental_margin(spark, path), duck(path), reference_sql("promotion_incremental_margin"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_accounts(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = {n: pq.read_table(os.path.join(path, f"{n}.parquet")).to_pylist() for n in ("customers", "shop_orders", "return_requests")}
    email = {r["customer_id"]: None if r["email"] is None else unicodedata.normalize("NFC", r["email"].strip()).lower() for r in rows["customers"]}
    lowest = {}
    for c in sorted(email):
        lowest.setdefault(email[c] or ("alone", c), c)
    kept = {c: lowest[email[c] or ("alone", c)] for c in email}
    named = [Counter(kept.get(c, c) for _, c in {(next(iter(r.values())), r["customer_id"]) for r in rows[n]}) for n in ("shop_orders", "return_requests")]
    expected = [(c, email[c], n, named[0][c], named[1][c]) for c, n in Counter(kept.values()).items()]
    folder = tempfile.mkdtemp(prefix="emporium-accounts-")
    got = merged_accounts(spark, folder, merge_accounts(Tables(spark, path), folder))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    # Merging what was written changes nothing in it.
    once = read_version(spark, folder)
    twice = read_version(spark, folder, merge_accounts(once, folder))
    for name in rows:
        assert twice[name].exceptAll(once[name]).isEmpty() and once[name].count() == twice[name].count()


def test_flat_tables_of_nested_orders(spark):
    """Made-up orders: one with two lines and a promotion, one with nothing in it."""
    at = datetime(2025, 5, 1, 9)
    order = "order_id long, store_id long, customer_id long, order_datetime timestamp_ntz, order_status string, shipping_fee decimal(18,2), "
    order += "tax_amount decimal(18,2), order_subtotal decimal(18,2), discount_total decimal(18,2), order_total decimal(18,2), "
    lines = "array<struct<order_item_id: long, order_id: long, product_id: long, quantity: int, unit_price_at_purchase: decimal(18,2), line_subtotal: decimal(18,2), line_discount: decimal(18,2), line_total: decimal(18,2)>>"
    promotions = "array<struct<order_promo_id: long, order_id: long, promo_id: long, discount_amount_applied: decimal(18,2)>>"
    payments = "array<struct<payment_id: long, order_id: long, payment_datetime: timestamp_ntz, payment_method: string, payment_status: string, amount_paid: decimal(18,2), currency: string>>"
    nested = spark.sql("SELECT 1 AS n UNION ALL SELECT 2").selectExpr("n", "n = 1 AS full").select(
        F.col("n").cast("long").alias("order_id"), F.lit(7).cast("long").alias("store_id"), F.lit(8).cast("long").alias("customer_id"),
        F.lit(at).cast("timestamp_ntz").alias("order_datetime"), F.lit("paid").alias("order_status"),
        *[F.lit(1).cast("decimal(18,2)").alias(c) for c in ("shipping_fee", "tax_amount", "order_subtotal", "discount_total", "order_total")],
        F.when(F.col("full"), F.from_json(F.lit('[{"order_item_id":10,"order_id":1,"product_id":3,"quantity":2},{"order_item_id":11,"order_id":1,"product_id":4,"quantity":1}]'), lines)).alias("lines"),
        F.when(F.col("full"), F.from_json(F.lit('[{"order_promo_id":20,"order_id":1,"promo_id":5,"discount_amount_applied":1.5}]'), promotions)).alias("promotions"),
        F.from_json(F.lit("[]"), payments).alias("payments"),
    )
    flat = normalize_orders(nested)
    assert {name: df.count() for name, df in flat.items()} == {"orders": 2, "order_items": 2, "order_promotions": 1, "payments": 0}
    assert sorted((r.order_item_id, r.order_id, r.quantity) for r in flat["order_items"].collect()) == [(10, 1, 2), (11, 1, 1)]
    assert flat["order_promotions"].first().applied_datetime == at


def test_sample_size_from_a_column(spark):
    rows = spark.range(100).select("id", (F.col("id") % 4).alias("store"), (F.col("id") % 4 * 2).alias("wanted"))
    got = sample_per_group(rows, "store", "id", F.col("wanted"), most=5)
    assert Counter(r.store for r in got.collect()) == {1: 2, 2: 4, 3: 5}
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()
