"""Reports, checks and rules on the hand-worked example shop, including row order and boundaries."""

import pytest
from pyspark.sql import functions as F

from emporium.functions.money import exact_quotient
from emporium.operators import pricing, quality, reports
from tests.worked_example import D, jan, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def shop(spark):
    return tables(spark)


def test_store_margin(shop):
    got = rows(reports.store_margin(shop, min_orders=1))
    assert [r[1:] for r in got] == [
        ("Beta", 1, D(50), D(20), D(30), D(30), D(60)),
        ("Alpha", 2, D(70), D(34), D(36), D(18), D("51.43")),
    ]
    assert rows(reports.store_margin(shop)) == []


def test_segment_order_value(shop):
    assert rows(reports.segment_order_value(shop)) == [
        ("One-Time", 1, 1, D(55), D(1), D(100)),
        ("Occasional", 1, 2, D(27), D(1), D(50)),
    ]


def test_promotion_discount_ratio(shop):
    assert rows(reports.promotion_discount_ratio(shop)) == [
        (2, "F15", "fixed", 1, D(15), D(40), D("37.5")),
        (1, "P25", "percent", 1, D(10), D(40), D(25)),
        (3, "SHIP", "free_shipping", 1, D(5), D(50), D(10)),
    ]


def test_stacking_risk(shop):
    assert rows(reports.stacking_risk(shop)) == [(1, D(25), D("62.5"))]


def test_stacking_risk_without_qualifying_orders(spark):
    shop = tables(spark, {"order_promotions": []})
    assert rows(reports.stacking_risk(shop)) == [(0, None, None)]


def test_product_return_rates(shop):
    assert rows(reports.product_return_rates(shop, min_units=1)) == [
        (2, "Kite", 1, 1, D(100), D(6), D(20), D(-14)),
        (1, "Atlas", 5, 1, D(20), D(30), D(10), D(20)),
        (3, "Tome", 1, 0, D(0), D(30), D(0), D(30)),
    ]
    assert rows(reports.product_return_rates(shop)) == []


def test_category_net_margin(shop):
    assert [r[1:] for r in rows(reports.category_net_margin(shop))] == [
        ("Toys", D(20), D(14), D("12.5"), D(20), D("-26.5"), D("-132.5"), "At Risk"),
        ("Books", D(100), D(40), D("17.5"), D(10), D("32.5"), D("32.5"), "Healthy"),
    ]


def test_promoted_order_value(shop):
    assert sorted(rows(reports.promoted_order_value(shop))) == [(0, 1, D(33)), (1, 2, D(38))]


def test_checks_are_clean_except_capped_refund(shop):
    suite = {(r.check_name, r.item): r.value for r in quality.validation_suite(shop).collect()}
    assert suite[("refund_total_mismatches", None)] == 1
    assert all(v == 0 for (name, item), v in suite.items() if item is None and name != "refund_total_mismatches")
    assert suite[("table_row_counts", "Orders")] == 4


def test_eligible_promotions_respect_midnight_end(shop):
    assert sorted(rows(pricing.eligible_promotions(shop))) == [(1, 1), (1, 2), (2, 1), (3, 3), (4, 1), (4, 2)]


def test_capped_discounts_are_scaled_and_rounded(shop):
    got = {r.order_promo_id: (r.expected_discount, r.matches) for r in pricing.applied_discount_recompute(shop).collect()}
    assert got[4] == (D("1.57"), True) and got[5] == (D("9.43"), True)
    assert all(m for _, m in got.values())


def test_returnable_orders(shop):
    assert sorted(r.order_id for r in pricing.returnable_orders(shop).collect()) == [1, 3]


def test_order_totals_match(shop):
    assert rows(pricing.order_total_mismatches(shop)) == []


def test_segment_bounds(spark):
    orders = [
        (i, 1, c, jan(1 + i % 28), "delivered", D(0), D(0), D(1), D(0), D(1))
        for i, c in enumerate([1] + [2] * 2 + [3] * 5 + [4] * 6, start=1)
    ]
    shop = tables(spark, {"shop_orders": orders})
    got = {r.customer_id: (r.live_orders, r.customer_segment) for r in reports.customer_segments(shop).collect()}
    assert got == {1: (1, "One-Time"), 2: (2, "Occasional"), 3: (5, "Occasional"), 4: (6, "Repeat")}


def test_refund_tolerance_and_missing_items(spark):
    returns = [
        (1, 1, 1, jan(14), "refunded", "damaged", D("10.01")),
        (2, 1, 1, jan(14), "refunded", "damaged", D("20.02")),
        (3, 3, 2, jan(25), "approved", "late", D(5)),
    ]
    items = [(1, 1, 1, 1, D(10), None), (2, 2, 2, 1, D(20), None)]
    shop = tables(spark, {"return_requests": returns, "return_items": items})
    assert rows(quality.refund_total_mismatches(shop)) == [(2,)]
    headers = {r.return_id: r.expected_refund_total for r in pricing.refund_header_recompute(shop).collect()}
    assert headers[3] == D(0)


def test_refunds_are_tested_per_return(spark):
    returns = [
        (1, 1, 1, jan(14), "refunded", "damaged", D(15)),
        (2, 1, 1, jan(15), "refunded", "damaged", D(15)),
    ]
    shop = tables(spark, {"return_requests": returns})
    assert rows(quality.refunds_exceeding_amount_paid(shop)) == [(0,)]


def test_duplicate_emails_count_surplus_rows_and_nulls(spark):
    customers = [
        (i, "A", "B", email, jan(1).date(), None, None, 0)
        for i, email in enumerate(["x@example.test"] * 3 + [None, "y@example.test"], start=1)
    ]
    shop = tables(spark, {"customers": customers})
    assert rows(quality.duplicate_customer_emails(shop)) == [(3,)]


def test_exact_quotient_rounds_half_away_from_zero(spark):
    df = spark.range(1).select(
        exact_quotient(F.lit(23), F.lit(4000), factor=100).alias("a"),
        exact_quotient(F.lit(-23), F.lit(4000), factor=100).alias("b"),
        exact_quotient(F.lit(1), F.lit(0)).alias("c"),
        exact_quotient(F.lit("0.005").cast("decimal(10,3)"), F.lit(1), scale=3).alias("d"),
    )
    assert rows(df) == [(D("0.58"), D("-0.58"), None, D("0.01"))]


def test_unknown_promotion_type_quotes_null(spark):
    from tests.worked_example import ROWS

    # A made-up promotion type that no rule covers.
    promotions = ROWS["promotions"] + [(4, 1, "BOGO", "buy_one_get_one", D(1), D(0), jan(1).date(), jan(31).date(), "expired")]
    shop = tables(spark, {"promotions": promotions})
    quotes = {r.promo_id: r.quoted_discount for r in pricing.promotion_discount_quotes(shop).where(F.col("order_id") == 1).collect()}
    assert quotes == {1: D(10), 2: D(15), 4: None}
