"""The main reports against plain calculations over the stored rows, in exact fractions."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from emporium.operators import reports
from emporium.sources.tables import Tables
from tests.compare import normalized
from tests.conftest import data_root

COUNTED = {"approved", "received", "refunded"}


def rounded(value, places=2):
    if value is None:
        return None
    exact = Context(prec=80)
    return exact.divide(Decimal(value.numerator), Decimal(value.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP, exact)


def part(a, b, factor=1):
    return Fraction(a) * factor / Fraction(b) if b else None


class Shop:
    """Stored rows, each once, by their table's first column."""

    def __init__(self, path):
        for name in ("stores", "products", "categories", "shop_orders", "order_items", "order_promotions", "return_requests", "return_items"):
            rows = pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()
            setattr(self, name, {next(iter(r.values())): SimpleNamespace(**r) for r in rows})
        self.live = {k: o for k, o in self.shop_orders.items() if o.order_status != "cancelled"}
        self.sold = [(x, self.live[x.order_id], self.products[x.product_id]) for x in self.order_items.values() if x.order_id in self.live and x.product_id in self.products]
        self.returned = [
            (x, self.products.get(self.order_items[x.order_item_id].product_id)) for x in self.return_items.values()
            if x.order_item_id in self.order_items and x.return_id in self.return_requests and self.return_requests[x.return_id].return_status in COUNTED
        ]
        self.applied = defaultdict(list)
        for x in self.order_promotions.values():
            self.applied[x.order_id].append(x.discount_amount_applied)


def store_margin(shop, min_orders=20, limit=20):
    of = defaultdict(lambda: [set(), 0, 0])
    for line, order, product in shop.sold:
        if order.store_id in shop.stores:
            total = of[order.store_id]
            total[0].add(order.order_id)
            total[1] += line.line_total
            total[2] += line.quantity * product.unit_cost
    rows = [
        (s, shop.stores[s].store_name, len(ids), r, c, r - c, rounded(part(r - c, len(ids))), rounded(part(r - c, r, 100)))
        for s, (ids, r, c) in of.items() if len(ids) >= min_orders and r - c > 0
    ]
    return sorted(rows, key=lambda x: (-x[6], x[0]))[:limit]


def product_return_rates(shop, min_units=30, limit=20):
    sales, back = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for line, _, product in shop.sold:
        sales[product.product_id][0] += line.quantity
        sales[product.product_id][1] += line.line_total - line.quantity * product.unit_cost
    for line, product in shop.returned:
        if product:
            back[product.product_id][0] += line.return_quantity
            back[product.product_id][1] += line.refund_amount
    rows = [
        (p, shop.products[p].product_name, units, back[p][0], rounded(part(back[p][0], units, 100)), margin, back[p][1], margin - back[p][1])
        for p, (units, margin) in sales.items() if units >= min_units
    ]
    return sorted(rows, key=lambda x: (-x[4], x[0]))[:limit]


def by_order_and_category(shop):
    sums = defaultdict(lambda: [0, 0])
    for line, order, product in shop.sold:
        if product.category_id in shop.categories:
            sums[order.order_id, product.category_id][0] += line.line_total
            sums[order.order_id, product.category_id][1] += line.quantity * product.unit_cost
    whole = defaultdict(int)
    for (order, _), (revenue, _) in sums.items():
        whole[order] += revenue
    for (order, category), (revenue, cost) in sums.items():
        discount = sum(shop.applied[order])
        yield order, category, revenue, cost, discount, part(Fraction(discount) * Fraction(revenue), whole[order])


def allocate_discounts(shop):
    return [(*row[:5], rounded(row[5], 6)) for row in by_order_and_category(shop)]


def category_net_margin(shop):
    sums, refunds = defaultdict(lambda: [0, 0, 0]), defaultdict(int)
    for _, category, revenue, cost, _, allocated in by_order_and_category(shop):
        for i, x in enumerate((revenue, cost, allocated or 0)):
            sums[category][i] += Fraction(x)
    for line, product in shop.returned:
        if product:
            refunds[product.category_id] += Fraction(line.refund_amount)
    rows = []
    for category, (revenue, cost, allocated) in sums.items():
        net = revenue - cost - allocated - refunds[category]
        share = part(net, revenue, 100)
        money = [rounded(Fraction(x)) for x in (revenue, cost, allocated, refunds[category], net)]
        rows.append((category, shop.categories[category].category_name, *money, rounded(share), "At Risk" if share is not None and share < 30 else "Healthy"))
    return sorted(rows, key=lambda x: (x[7] is not None, x[7] or 0, x[0]))


def segment_order_value(shop):
    own = defaultdict(list)
    for order in shop.live.values():
        if order.customer_id is not None:
            own[order.customer_id].append(order)
    segments = defaultdict(list)
    for orders in own.values():
        segments["One-Time" if len(orders) == 1 else "Occasional" if len(orders) <= 5 else "Repeat"].append(orders)
    for name in ("One-Time", "Occasional", "Repeat"):
        if name in segments:
            orders = [o for group in segments[name] for o in group]
            used = [len(shop.applied[o.order_id]) for o in orders]
            means = [part(sum(o.order_total for o in orders), len(orders)), part(sum(used), len(orders)), part(sum(u > 0 for u in used), len(orders), 100)]
            yield (name, len(segments[name]), len(orders), *map(rounded, means))


def stacking_risk(shop, threshold="0.30"):
    risky = [(sum(shop.applied[k]), o.order_subtotal) for k, o in shop.live.items() if len(shop.applied[k]) > 1 and sum(shop.applied[k]) > Decimal(threshold) * o.order_subtotal]
    shares = [part(d, s, 100) for d, s in risky if s]
    return [(len(risky), rounded(part(sum(d for d, _ in risky), len(risky))), rounded(part(sum(shares), len(shares))))]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request):
    path = os.path.join(data_root(), request.param)
    return path, Shop(path)


@pytest.mark.parametrize("report", [store_margin, product_return_rates, category_net_margin, segment_order_value, stacking_risk])
def test_report_in_order(spark, shop, report):
    path, rows = shop
    expected = normalized(report(rows))
    assert expected and normalized(getattr(reports, report.__name__)(Tables(spark, path)).collect()) == expected


@pytest.mark.parametrize("report,changed", [(store_margin, {"min_orders": 3, "limit": 500}), (product_return_rates, {"min_units": 2, "limit": 900}), (stacking_risk, {"threshold": "0.10"})])
def test_report_with_wider_limits(spark, shop, report, changed):
    """Far more rows, with ties among them."""
    path, rows = shop
    assert normalized(getattr(reports, report.__name__)(Tables(spark, path), **changed).collect()) == normalized(report(rows, **changed))


def test_allocated_discounts(spark, shop):
    path, rows = shop
    assert sorted(normalized(reports.allocate_discounts(Tables(spark, path)).collect()), key=str) == sorted(normalized(allocate_discounts(rows)), key=str)
