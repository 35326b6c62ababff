"""The pricing and refund rules rebuild the example shop's amounts; tables round-trip through Parquet."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.operators import pricing
from emporium.schema import TABLES
from emporium.sources.tables import Tables, conform, write_tables
from tests.worked_example import D, tables


def test_lines_price_from_quantity_and_price(spark):
    shop = tables(spark)
    raw = shop["order_items"].select("order_item_id", "order_id", "product_id", "quantity", "unit_price_at_purchase")
    priced = pricing.price_order_lines(raw).select(*TABLES["order_items"].column_names)
    assert sorted(priced.collect()) == sorted(shop["order_items"].collect())


def test_order_totals_rebuild_from_lines_tax_and_discounts(spark):
    shop = tables(spark)
    headers = shop["shop_orders"].select(
        "order_id", "store_id", "customer_id", "order_datetime", "order_status", "shipping_fee",
        F.lit(Decimal("0.10")).cast("decimal(5,4)").alias("tax_rate"),
    )
    rebuilt = pricing.compute_order_totals(headers, shop["order_items"], shop["order_promotions"])
    assert sorted(rebuilt.select(*TABLES["shop_orders"].column_names).collect()) == sorted(shop["shop_orders"].collect())


def test_payments_settle_and_returns_refund(spark):
    shop = tables(spark)
    attempts = shop["payments"].drop("amount_paid")
    settled = pricing.settle_payments(shop["shop_orders"], attempts).select(*TABLES["payments"].column_names)
    assert sorted(settled.collect()) == sorted(shop["payments"].collect())
    returned = shop["return_items"].drop("refund_amount")
    priced = pricing.price_return_items(returned, shop["order_items"])
    assert sorted(r.refund_amount for r in priced.collect()) == [D(10), D(20), D(50)]
    headers = pricing.refund_totals(shop["return_requests"], priced, settled)
    assert {r.return_id: r.refund_total for r in headers.collect()} == {1: D(21), 2: D(50)}


def test_promotion_windows_cut_at_horizon(spark):
    rows = [(1, "2024-01-01", 30), (2, "2024-12-20", 90)]
    df = spark.createDataFrame(rows, "promo_id long, start_date string, duration_days int").withColumn(
        "start_date", F.to_date("start_date")
    )
    got = {r.promo_id: (str(r.end_date), r.promo_status) for r in pricing.promotion_windows(df, "2025-01-31", "2025-01-15").collect()}
    assert got == {1: ("2024-01-31", "expired"), 2: ("2025-01-31", "active")}


def test_write_and_read_back_is_lossless(spark):
    shop = tables(spark)
    folder = tempfile.mkdtemp(prefix="emporium-io-")
    write_tables({name: shop[name] for name in TABLES}, folder)
    back = Tables(spark, folder)
    for name in TABLES:
        assert sorted(back[name].collect()) == sorted(shop[name].collect()), name


def test_conform_parses_text_and_fills_defaults(spark):
    raw = spark.createDataFrame(
        [("7", "3", "2024-01-05 10:00:00", "paid", "12.50", "12.50")],
        "order_id string, store_id string, order_datetime string, order_status string, order_subtotal string, order_total string",
    )
    row = conform(raw, "shop_orders").first()
    assert row.order_id == 7 and row.shipping_fee == D(0) and row.tax_amount == D(0) and row.discount_total == D(0)
    assert str(row.order_datetime) == "2024-01-05 10:00:00" and row.customer_id is None
