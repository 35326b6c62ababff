"""Each report against its reference SQL in DuckDB, on the regular and the odd tables."""

import os

import pytest

from emporium.operators import reference_sql
from emporium.plans import queries
from tests.compare import assert_same, duck
from tests.conftest import data_root

REPORTS = [
    ("promotion_discount_ratio", True),
    ("promoted_order_value", False),
    ("customer_segments", False),
    ("order_promotion_usage", False),
    ("product_sales", False),
    ("refunds_by_product", False),
    ("refunds_by_category", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", REPORTS)
def test_report_matches_sql(spark, name, ordered, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name), ordered=ordered)
