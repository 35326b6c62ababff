"""Writing jobs (loading, reports, facts) and keyed queries against their reference SQL."""

import os

import pytest

from emporium import operators, plans
from emporium.plans import queries
from tests.compare import assert_same, duck
from tests.conftest import data_root

JOBS = [
    (plans, "ingest_raw_tables"),
    (plans, "order_line_fact_build"),
    (operators, "assign_surrogate_keys"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("package,name", JOBS)
def test_job_matches_sql(spark, package, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(queries, name)(spark, path), duck(path), package.reference_sql(name))


def test_report_run_writes_each_report_in_order(spark, sf01):
    from emporium.plans.report_run import REPORTS, run_reports
    from emporium.session import job_dir
    from emporium.sources.tables import Tables

    target = job_dir(spark, "reports-test")
    first = {r.report_name: r.row_count for r in run_reports(spark, sf01, target).collect()}
    again = {r.report_name: r.row_count for r in run_reports(spark, sf01, target).collect()}
    assert first == again and set(first) == set(REPORTS)
    written = spark.read.parquet(f"{target}/store_margin").collect()
    expected = REPORTS["store_margin"](Tables(spark, sf01)).collect()
    assert written == expected


def test_ingest_cascades_and_quarantines(spark):
    import tempfile

    from pyspark.sql import functions as F

    from emporium.plans.loading import curated, ingest_tables, quarantined
    from emporium.sources.tables import write_tables
    from tests.worked_example import D, ROWS, jan, tables

    # Made-up defects: store 3 has no name, and order 5 belongs to it, so order 5 and its line cascade out.
    stores = [ROWS["stores"][0], ROWS["stores"][1], (3, None, "Basic", jan(1).date(), None, None, "active")]
    orders = ROWS["shop_orders"] + [(5, 3, 1, jan(6), "paid", D(0), D(0), D(5), D(0), D(5))]
    lines = ROWS["order_items"] + [(6, 5, 1, 1, D(5), D(5), D(0), D(5))]
    shop = tables(spark, {"stores": stores, "shop_orders": orders, "order_items": lines})
    source = tempfile.mkdtemp(prefix="emporium-ingest-src-")
    write_tables({name: shop[name] for name in ROWS}, source)
    target = tempfile.mkdtemp(prefix="emporium-ingest-out-")
    summary = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in ingest_tables(spark, source, target).collect()}
    assert summary["stores"] == (3, 2, 1)
    assert summary["shop_orders"] == (5, 4, 1)
    assert summary["order_items"] == (6, 5, 1)
    assert [r.broken_rules for r in quarantined(spark, target, "stores").collect()] == [["not_null:store_name"]]
    assert quarantined(spark, target, "shop_orders").first().broken_rules == ["foreign_key:store_id"]
    assert curated(spark, target, "categories").count() == 2 and quarantined(spark, target, "categories").count() == 0
    again = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in ingest_tables(spark, source, target).collect()}
    assert again == summary
    assert curated(spark, target, "order_items").where(F.col("order_id") == 5).count() == 0


def test_rewriting_a_month_of_facts_replaces_only_that_month(spark, sf01):
    import tempfile

    from pyspark.sql import functions as F

    from emporium.plans.fact import order_line_facts, read_facts, write_facts
    from emporium.sources.tables import Tables

    target = tempfile.mkdtemp(prefix="emporium-facts-")
    facts = order_line_facts(Tables(spark, sf01))
    write_facts(facts, target)
    before = {r.order_month: r.n for r in read_facts(spark, target).groupBy("order_month").agg(F.count("*").alias("n")).collect()}
    month = sorted(before)[3]
    # Rebuild one month from half of its lines: only that month may change.
    half = facts.where((F.col("order_month") == F.lit(month)) & (F.col("order_item_id") % 2 == 0))
    write_facts(half, target)
    after = {r.order_month: r.n for r in read_facts(spark, target).groupBy("order_month").agg(F.count("*").alias("n")).collect()}
    assert after[month] == half.count() < before[month]
    assert {m: n for m, n in after.items() if m != month} == {m: n for m, n in before.items() if m != month}
