"""Sampling, labelling, approximate aggregates and PageRank, checked against exact brute-force results."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.operators import graph, pricing, sampling
from emporium.sources.tables import Tables
from tests.conftest import data_root
from tests.worked_example import ROWS
from tests.worked_example import tables as example


@pytest.fixture(scope="module")
def big(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.1"))


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def test_sample_returnable_orders_exact_size_and_repeatable(spark, odd):
    returnable = {r.order_id for r in pricing.returnable_orders(odd).collect()}
    first = sampling.sample_returnable_orders(odd).collect()
    assert len(first) == min(int(len(returnable) * 0.10), 8000)
    assert {r.order_id for r in first} <= returnable
    assert len({r.order_id for r in first}) == len(first)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sampling.sample_returnable_orders(Tables(spark, odd.path)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(first) == sorted(again)


def test_sample_exact_uncapped_takes_the_exact_share(spark, odd):
    orders = odd.orders().select("order_id")
    picked = sampling.sample_exact(orders, "order_id", fraction=0.5, cap=None)
    assert picked.count() == orders.count() // 2
    # 100 * 0.29 is 28.999... in binary floating point.
    assert sampling.sample_exact(spark.range(100), "id", fraction=0.29).count() == 29


def test_sample_lines_per_product(odd):
    got = sampling.sample_lines_per_product(odd).collect()
    sizes = {r.product_id: r.n for r in odd.lines().where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    per = {}
    for r in got:
        per.setdefault(r.product_id, set()).add(r.order_item_id)
    assert set(per) == set(sizes)
    assert all(len(per[p]) == min(5, sizes[p]) for p in sizes)
    assert len(got) == sum(len(v) for v in per.values())


def test_weighted_label_shares(big):
    counts = {r.fulfilment_channel: r["count"] for r in sampling.weighted_label(big).groupBy("fulfilment_channel").count().collect()}
    total = sum(counts.values())
    assert total == big.orders().count() and total >= 10_000
    for label, weight in zip(sampling.FULFILMENT_LABELS, sampling.FULFILMENT_WEIGHTS):
        assert abs(counts[label] / total - weight) < 0.01


def test_random_timestamp_bounds_and_spread(big):
    df = sampling.random_timestamp(big).select(
        F.timestamp_diff("SECOND", "return_request_date", "inspection_datetime").alias("s")
    )
    stats = df.agg(F.min("s"), F.max("s"), F.count("*")).first()
    assert stats[0] >= 0 and stats[1] <= 7 * 86400
    slices = {r.d: r["count"] for r in df.groupBy(F.least(F.floor(F.col("s") / 86400), F.lit(6)).alias("d")).count().collect()}
    assert len(slices) == 7
    assert all(abs(v / stats[2] - 1 / 7) < 0.03 for v in slices.values())


def test_skewed_key_assignment_tiers(big):
    customers = sorted(r.customer_id for r in big["customers"].select("customer_id").distinct().collect())
    n = len(customers)
    loyal = set(customers[: int(n * 0.2)])
    regular = set(customers[int(n * 0.2) : int(n * 0.2) + int(n * 0.5)])
    got = sampling.skewed_key_assignment(big).collect()
    assert len(got) == big.orders().count()
    ids = [r.assigned_customer_id for r in got]
    assert set(ids) <= set(customers)
    assert abs(sum(i in loyal for i in ids) / len(ids) - 0.26) < 0.01
    assert abs(sum(i in regular for i in ids) / len(ids) - 0.65) < 0.01


def test_pagerank_matches_power_iteration(odd):
    edges = duckdb.sql(
        f"SELECT DISTINCT customer_id, store_id FROM (SELECT DISTINCT * FROM read_parquet('{odd.path}/shop_orders.parquet')) "
        "WHERE order_status <> 'cancelled' AND customer_id IS NOT NULL"
    ).fetchall()
    nodes = sorted({("c", c) for c, _ in edges} | {("s", s) for _, s in edges})
    index = {v: i for i, v in enumerate(nodes)}
    src = np.array([index[("c", c)] for c, s in edges] + [index[("s", s)] for c, s in edges])
    dst = np.array([index[("s", s)] for c, s in edges] + [index[("c", c)] for c, s in edges])
    n = len(nodes)
    deg = np.bincount(src, minlength=n).astype(float)
    rank = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = 0.15 / n + 0.85 * np.bincount(dst, weights=rank[src] / deg[src], minlength=n)
        done = np.abs(new - rank).max() < 1e-17
        rank = new
        if done:
            break
    got = graph.store_customer_rank(odd).collect()
    assert len(got) == len({s for _, s in edges})
    for r in got:
        expected = rank[index[("s", r.store_id)]]
        assert math.isclose(r.pagerank, expected, rel_tol=1e-9)
        assert r.customers == int(deg[index[("s", r.store_id)]])


def test_rank_works_on_numbers_and_keeps_store_ids(spark, monkeypatch):
    seen = []

    def equal_ranks(edges):
        seen.extend(kind for _, kind in edges.dtypes)
        return edges.select(F.col("src").alias("node"), F.lit(1.0).alias("rank")).distinct()

    monkeypatch.setattr(graph, "pagerank", equal_ranks)
    order = ROWS["shop_orders"][0]
    stores = [7, -7, 2**62 + 5, 2**63 - 1]
    shop = example(spark, {"shop_orders": [(i, store, 7, *order[3:]) for i, store in enumerate(stores)]})
    assert sorted((r.store_id, r.customers) for r in graph.store_customer_rank(shop).collect()) == [(s, 1) for s in sorted(stores)]
    assert seen == ["bigint", "bigint"]
