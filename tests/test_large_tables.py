"""Large tables are dealt over tasks by their rows, with the same results."""

from emporium.operators import quality
from emporium.operators.reports import allocate_discounts, category_net_margin
from emporium.sources import tables
from tests.worked_example import ROWS
from tests.worked_example import tables as example


def test_large_tables_get_partitions_by_their_rows(spark, monkeypatch):
    wanted = [{tuple(r) for r in job(example(spark)).collect()} for job in (allocate_discounts, category_net_margin)]
    monkeypatch.setattr(tables, "MANY_ROWS", 1)
    monkeypatch.setattr(tables, "ROWS_EACH", 1)
    shop = example(spark)
    partitions = max(shop["order_items"].count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert shop.lines("order_id").rdd.getNumPartitions() == partitions
    assert [{tuple(r) for r in job(shop).collect()} for job in (allocate_discounts, category_net_margin)] == wanted


def test_keys_of_large_tables_are_dealt_by_their_number(spark, monkeypatch):
    checks = (quality.tag_constraint_violations, quality.foreign_key_violations, quality.orphan_orderitems_orders)

    def results(shop):
        return [sorted(map(str, check(shop).collect())) for check in checks]

    # A copy of a line, another price for it and a line without an order, all made up for the test.
    first, *others = ROWS["order_items"]
    lines = [first, first, (*first[:-1], first[-1] + 1), (99, 99, *first[2:]), *others]
    shop = example(spark, {"order_items": lines})
    wanted = results(shop)
    assert any("unique:order_item_id" in row for row in wanted[0]) and any("foreign_key:order_id" in row for row in wanted[0])
    monkeypatch.setattr(tables, "MANY_ROWS", 1)
    monkeypatch.setattr(quality, "KEYS_EACH", 1)
    rows = {name: shop.rows(name) for name in ("order_items", "shop_orders", "products")}
    found = quality.suspect_keys(shop["order_items"], "order_items", {name: shop[name] for name in rows}, rows)
    assert found.rdd.getNumPartitions() >= sum(rows.values())
    assert results(shop) == wanted
