"""Physical plans: no cartesian products, no row-at-a-time Python, nothing unbounded in one task.

Broadcasts are disabled so the plans are those a large input would get.
"""

import os

import pytest
from emporium.plans import queries
from tests.conftest import data_root

# Jobs that run actions or write while being built are checked by their own tests.
WRITING = {"ingest_raw_tables", "report_run", "constraint_quarantine", "order_line_fact_build", "merge_customer_accounts"}
ITERATIVE = {"store_customer_rank", "customer_identity_resolution"}
VECTORISED_PYTHON = {"customer_email_dedup"}
# Single-partition inputs with a size bound: one row per basket size.
BOUNDED_SINGLE = {"basket_size_distribution"}


def test_scans_prune_columns_and_push_filters(spark):
    df = queries.store_margin(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    orders_scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "order_status" in l][0]
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,cancelled))" in orders_scan
    assert "order_subtotal" not in orders_scan
