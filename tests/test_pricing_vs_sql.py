"""Pricing, promotion, payment and refund rules against their reference SQL in DuckDB."""

import os

import pytest

from emporium.operators import reference_sql
from emporium.plans import queries
from tests.compare import assert_same, duck
from tests.conftest import data_root

RULES = [
    "sellable_products",
    "line_amount_mismatches",
    "promotion_status_as_of",
    "eligible_promotions",
    "promotion_discount_quotes",
    "applied_discount_recompute",
    "order_total_mismatches",
    "payment_amount_mismatches",
    "returnable_orders",
    "refund_item_mismatches",
    "refund_header_recompute",
    "cancelled_order_payments",
    "promotion_eligibility_gaps",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", RULES)
def test_rule_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name))
