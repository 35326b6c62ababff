"""Declared schema of the eleven commerce tables, as data.

Every rule the loaders and checks enforce lives here: column types, required
columns, primary and unique keys, foreign keys, range rules on money and
quantities, and the label each table carries in row-count reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
KEY = T.LongType()


@dataclass(frozen=True)
class Table:
    name: str
    label: str
    columns: tuple[tuple[str, T.DataType], ...]
    optional: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign: tuple[tuple[str, str], ...] = ()
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    # True when stored rows sharing the first column may repeat as exact copies.
    repeats: bool = False
    struct: T.StructType = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "struct",
            T.StructType([T.StructField(n, t, True) for n, t in self.columns]),
        )

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [n for n in self.column_names if n not in self.optional]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [(self.key,), *self.unique]


TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "stores",
            "Stores",
            (
                ("store_id", KEY),
                ("store_name", T.StringType()),
                ("plan_type", T.StringType()),
                ("signup_date", T.DateType()),
                ("store_city", T.StringType()),
                ("store_country", T.StringType()),
                ("store_status", T.StringType()),
            ),
            optional=("store_city", "store_country"),
        ),
        Table(
            "customers",
            "Customers",
            (
                ("customer_id", KEY),
                ("first_name", T.StringType()),
                ("last_name", T.StringType()),
                ("email", T.StringType()),
                ("signup_date", T.DateType()),
                ("customer_city", T.StringType()),
                ("customer_country", T.StringType()),
                ("marketing_opt_in", T.IntegerType()),
            ),
            optional=("customer_city", "customer_country"),
            unique=(("email",),),
        ),
        Table(
            "categories",
            "Categories",
            (
                ("category_id", KEY),
                ("category_name", T.StringType()),
                ("category_desc", T.StringType()),
            ),
            optional=("category_desc",),
            unique=(("category_name",),),
        ),
        Table(
            "products",
            "Products",
            (
                ("product_id", KEY),
                ("store_id", KEY),
                ("category_id", KEY),
                ("product_name", T.StringType()),
                ("unit_price", MONEY),
                ("unit_cost", MONEY),
                ("is_active", T.IntegerType()),
                ("created_date", T.DateType()),
            ),
            foreign=(("store_id", "stores"), ("category_id", "categories")),
            non_negative=("unit_price", "unit_cost"),
        ),
        Table(
            "promotions",
            "Promotions",
            (
                ("promo_id", KEY),
                ("store_id", KEY),
                ("promo_code", T.StringType()),
                ("promo_type", T.StringType()),
                ("promo_value", MONEY),
                ("min_spend", MONEY),
                ("start_date", T.DateType()),
                ("end_date", T.DateType()),
                ("promo_status", T.StringType()),
            ),
            unique=(("promo_code",),),
            foreign=(("store_id", "stores"),),
            non_negative=("promo_value", "min_spend"),
        ),
        Table(
            "shop_orders",
            "Orders",
            (
                ("order_id", KEY),
                ("store_id", KEY),
                ("customer_id", KEY),
                ("order_datetime", T.TimestampNTZType()),
                ("order_status", T.StringType()),
                ("shipping_fee", MONEY),
                ("tax_amount", MONEY),
                ("order_subtotal", MONEY),
                ("discount_total", MONEY),
                ("order_total", MONEY),
            ),
            foreign=(("store_id", "stores"), ("customer_id", "customers")),
            non_negative=(
                "shipping_fee",
                "tax_amount",
                "order_subtotal",
                "discount_total",
                "order_total",
            ),
            repeats=True,
        ),
        Table(
            "order_items",
            "OrderItems",
            (
                ("order_item_id", KEY),
                ("order_id", KEY),
                ("product_id", KEY),
                ("quantity", T.IntegerType()),
                ("unit_price_at_purchase", MONEY),
                ("line_subtotal", MONEY),
                ("line_discount", MONEY),
                ("line_total", MONEY),
            ),
            foreign=(("order_id", "shop_orders"), ("product_id", "products")),
            positive=("quantity",),
            non_negative=(
                "unit_price_at_purchase",
                "line_subtotal",
                "line_discount",
                "line_total",
            ),
            repeats=True,
        ),
        Table(
            "payments",
            "Payments",
            (
                ("payment_id", KEY),
                ("order_id", KEY),
                ("payment_datetime", T.TimestampNTZType()),
                ("payment_method", T.StringType()),
                ("payment_status", T.StringType()),
                ("amount_paid", MONEY),
                ("currency", T.StringType()),
            ),
            unique=(("order_id",),),
            foreign=(("order_id", "shop_orders"),),
            non_negative=("amount_paid",),
        ),
        Table(
            "order_promotions",
            "OrderPromotions",
            (
                ("order_promo_id", KEY),
                ("order_id", KEY),
                ("promo_id", KEY),
                ("discount_amount_applied", MONEY),
                ("applied_datetime", T.TimestampNTZType()),
            ),
            unique=(("order_id", "promo_id"),),
            foreign=(("order_id", "shop_orders"), ("promo_id", "promotions")),
            non_negative=("discount_amount_applied",),
            repeats=True,
        ),
        Table(
            "return_requests",
            "Returns",
            (
                ("return_id", KEY),
                ("order_id", KEY),
                ("customer_id", KEY),
                ("return_request_date", T.TimestampNTZType()),
                ("return_status", T.StringType()),
                ("return_reason_group", T.StringType()),
                ("refund_total", MONEY),
            ),
            foreign=(("order_id", "shop_orders"), ("customer_id", "customers")),
            non_negative=("refund_total",),
        ),
        Table(
            "return_items",
            "ReturnItems",
            (
                ("return_item_id", KEY),
                ("return_id", KEY),
                ("order_item_id", KEY),
                ("return_quantity", T.IntegerType()),
                ("refund_amount", MONEY),
                ("item_reason_detail", T.StringType()),
            ),
            optional=("item_reason_detail",),
            foreign=(("return_id", "return_requests"), ("order_item_id", "order_items")),
            positive=("return_quantity",),
            non_negative=("refund_amount",),
            repeats=True,
        ),
    )
}

# Kept by the payment provider, so no part of the shop's own schema and its checks.
REFUND_PAYOUTS = Table(
    "refund_payouts",
    "RefundPayouts",
    (
        ("payout_id", KEY),
        ("payment_id", KEY),
        ("return_id", KEY),
        ("payout_datetime", T.TimestampNTZType()),
        ("payout_amount", MONEY),
    ),
    optional=("return_id",),
    repeats=True,
)
READABLE = {**TABLES, REFUND_PAYOUTS.name: REFUND_PAYOUTS}

# Parents before children: the order in which tables load and settle.
LOAD_ORDER: tuple[str, ...] = (
    "stores",
    "customers",
    "categories",
    "products",
    "promotions",
    "shop_orders",
    "order_items",
    "payments",
    "order_promotions",
    "return_requests",
    "return_items",
)


def load_levels() -> list[list[str]]:
    """Tables grouped by depth in the foreign-key graph: each group's parents are all in earlier groups."""
    depth: dict[str, int] = {}
    for name in LOAD_ORDER:
        parents = [p for _, p in TABLES[name].foreign]
        depth[name] = 1 + max((depth[p] for p in parents), default=-1)
    return [[n for n in LOAD_ORDER if depth[n] == d] for d in range(max(depth.values()) + 1)]


# Order statuses; every status but this one makes an order live.
CANCELLED = "cancelled"
# Return statuses whose refunds count against margins.
COUNTED_RETURN_STATUSES = ("approved", "received", "refunded")
# Payment statuses that mean the money went through.
SETTLED_PAYMENT_STATUSES = ("succeeded", "partial_refund", "refunded")
FAILED = "failed"
