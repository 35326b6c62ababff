"""Curated tables after repeated, stopped and empty merges, and SQL over the tables."""

import os
from decimal import Decimal

import pytest

from emporium.functions.components import connected_components
from emporium.operators import models
from emporium.plans import merging
from emporium.schema import TABLES
from emporium.session import job_dir
from emporium.sources.tables import Tables
from tests.conftest import data_root
from tests.worked_example import tables


@pytest.mark.parametrize("name,key", [("shop_orders", "order_id"), ("order_items", "order_item_id")])
def test_stopped_merge_loses_no_key(spark, monkeypatch, name, key):
    rows = Tables(spark, os.path.join(data_root(), "odd")).raw(name)
    schema, target = TABLES[name].struct, job_dir(spark, "merge-test")
    merging.merge_new_keys(spark, rows.where(f"{key} % 3 = 0"), target, key, schema)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(merging, "commit_part", stop)
        with pytest.raises(KeyboardInterrupt):
            merging.merge_new_keys(spark, rows, target, key, schema)
    before = merging.read_curated(spark, target, schema)
    assert before.where(f"{key} % 3 != 0").count() == 0
    merging.merge_new_keys(spark, rows, target, key, schema)
    assert merging.merge_new_keys(spark, rows, target, key, schema) == 0
    after = merging.read_curated(spark, target, schema)
    assert after.exceptAll(rows.distinct()).count() == 0 and after.count() == rows.distinct().count()


def test_tables_answer_sql(spark):
    db = Tables(spark, os.path.join(data_root(), "sf0.001"))
    db.register_views()
    got = spark.sql("SELECT count(*) FROM shop_orders JOIN stores USING (store_id)").first()[0]
    assert got == db.raw("shop_orders").join(db.raw("stores"), "store_id").count()


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 1000).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(links.union(spark.createDataFrame([(5000, 4000), (7, 7)], "src long, dst long")))
    assert {(r.component, r.n) for r in found.groupBy("component").agg({"*": "count"}).toDF("component", "n").collect()} == {(1, 1000), (4000, 2)}


def test_latest_order_counts_as_customer_behaviour(spark):
    shop = tables(spark)
    latest = models.latest_order_time(shop)
    ordering = shop.live_orders("customer_id").where("customer_id IS NOT NULL").distinct().count()
    assert models.kmeans_customer_segments(shop, k=2).count() == ordering, latest


def test_zero_list_price_gives_features(spark):
    free = [(*r[:4], Decimal(0), *r[5:]) for r in map(tuple, tables(spark).raw("products").collect())]
    assert models._line_examples(tables(spark, {"products": free})).where("price_ratio = 1").count() > 0
