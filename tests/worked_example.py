"""A small shop, made up for the tests, whose report results were worked out by hand.

Three stores, three customers, two categories, three products and three
promotions in January 2024; four orders (one cancelled), two returns.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from emporium.schema import TABLES
from emporium.sources.tables import Tables


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def jan(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


ROWS = {
    "stores": [
        (1, "Alpha", "Basic", date(2023, 1, 1), "Leeds", "United Kingdom", "active"),
        (2, "Beta", "Pro", date(2023, 1, 1), "York", "UK", "active"),
        (3, "Gamma", "Growth", date(2023, 1, 1), None, None, "closed"),
    ],
    "customers": [
        (1, "Ann", "Lee", "ann@example.test", date(2023, 5, 1), "Leeds", "UK", 1),
        (2, "Bo", "Kim", "bo@example.test", date(2023, 5, 2), "York", "UK", 0),
        (3, "Cy", "Fox", "cy@example.test", date(2023, 5, 3), None, None, 0),
    ],
    "categories": [(1, "Books", None), (2, "Toys", "Games and toys")],
    "products": [
        (1, 1, 1, "Atlas", D(10), D(4), 1, date(2023, 6, 1)),
        (2, 1, 2, "Kite", D(20), D(14), 1, date(2023, 6, 1)),
        (3, 2, 1, "Tome", D(50), D(20), 1, date(2023, 6, 1)),
    ],
    "promotions": [
        (1, 1, "P25", "percent", D(25), D(0), date(2024, 1, 1), date(2024, 1, 31), "expired"),
        (2, 1, "F15", "fixed", D(15), D(10), date(2024, 1, 1), date(2024, 1, 15), "expired"),
        (3, 2, "SHIP", "free_shipping", D(0), D(50), date(2024, 1, 1), date(2024, 1, 31), "expired"),
    ],
    "shop_orders": [
        (1, 1, 1, jan(10, 12), "delivered", D(2), D(4), D(40), D(25), D(21)),
        (2, 1, 1, jan(15, 9), "shipped", D(0), D(3), D(30), D(0), D(33)),
        (3, 2, 2, jan(20, 10), "delivered", D(5), D(5), D(50), D(5), D(55)),
        (4, 1, 3, jan(5, 8), "cancelled", D(1), D(1), D(10), D(11), D(1)),
    ],
    "order_items": [
        (1, 1, 1, 2, D(10), D(20), D(0), D(20)),
        (2, 1, 2, 1, D(20), D(20), D(0), D(20)),
        (3, 2, 1, 3, D(10), D(30), D(0), D(30)),
        (4, 3, 3, 1, D(50), D(50), D(0), D(50)),
        (5, 4, 1, 1, D(10), D(10), D(0), D(10)),
    ],
    "payments": [
        (1, 1, jan(10, 13), "card", "succeeded", D(21), "GBP"),
        (2, 2, jan(15, 10), "wallet", "succeeded", D(33), "GBP"),
        (3, 3, jan(20, 11), "card", "succeeded", D(55), "GBP"),
        (4, 4, jan(5, 9), "card", "failed", D(0), "GBP"),
    ],
    "order_promotions": [
        (1, 1, 1, D(10), jan(10, 12)),
        (2, 1, 2, D(15), jan(10, 12)),
        (3, 3, 3, D(5), jan(20, 10)),
        (4, 4, 1, D("1.57"), jan(5, 8)),
        (5, 4, 2, D("9.43"), jan(5, 8)),
    ],
    "return_requests": [
        (1, 1, 1, jan(14), "refunded", "damaged", D(21)),
        (2, 3, 2, jan(25), "requested", "late", D(50)),
    ],
    "return_items": [
        (1, 1, 1, 1, D(10), None),
        (2, 1, 2, 1, D(20), "Torn"),
        (3, 2, 4, 1, D(50), None),
    ],
}


def tables(spark, rows: dict | None = None) -> Tables:
    """The example shop as a `Tables`, optionally with some tables' rows replaced."""
    merged = {**ROWS, **(rows or {})}
    frames = {name: spark.createDataFrame(merged[name], TABLES[name].struct) for name in TABLES}
    return Tables(spark, "<in-memory>", frames)
