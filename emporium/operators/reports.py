"""Business reports over live orders: margins, segments, promotions and refunds.

Every report is a lazy DataFrame. Shared steps (customer segments, promotion
usage per order, product sales, refunds by grain, discount allocation) are
operators of their own, so each report is a short composition of them.

Plan notes. Order lines and applied promotions come de-duplicated and
hash-partitioned by `order_id` (see `Tables`), so joining them to orders does
not shuffle again. Product attributes that are constant per product (unit
cost) are applied after aggregating lines by product, which keeps the hot
products out of any join. Where a line must meet its product (store and
category reports), lines meet products first and are then shuffled once by
order, which serves de-duplication, the live-order join and per-order
aggregates and windows; adaptive execution splits the skewed product
partition of that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.joins import skew_join
from emporium.functions.money import exact_quotient, fixed, round_money
from emporium.schema import COUNTED_RETURN_STATUSES
from emporium.sources.tables import Tables

# Internal places for per-order shares that are summed before output rounding.
SHARE_PLACES = 12


def zero() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def segment_label(count: Column, bounds: tuple[int, int] = (1, 5)) -> Column:
    """One-Time at the lower bound, Occasional up to the upper bound, Repeat above."""
    low, high = bounds
    return (
        F.when(count == low, F.lit("One-Time"))
        .when(count.between(low + 1, high), F.lit("Occasional"))
        .otherwise(F.lit("Repeat"))
    )


def customer_segments(db: Tables, bounds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Label each ordering customer by their number of distinct live orders."""
    return (
        db.live_orders("customer_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("live_orders"))
        .select(
            "customer_id",
            "live_orders",
            segment_label(F.col("live_orders"), bounds).alias("customer_segment"),
        )
    )


def order_promotion_usage(db: Tables) -> DataFrame:
    """Per live order: promotions applied, a used-any flag and the total discount."""
    per_order = db.applied_promotions("order_id", "discount_amount_applied").groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.sum("discount_amount_applied").alias("d"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        db.live_orders("order_id", "customer_id", "order_subtotal", "order_total")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_subtotal",
            "order_total",
            n.alias("promos_used"),
            (n > 0).cast("int").alias("used_any_promo"),
            F.coalesce(F.col("d"), zero()).cast("decimal(38,2)").alias("total_discount"),
        )
    )


def live_lines(db: Tables) -> DataFrame:
    """Distinct lines of live orders, carrying the order's store and time."""
    orders = db.live_orders("order_id", "store_id", "customer_id", "order_datetime")
    return db.lines("order_id", "product_id", "quantity", "line_total").join(orders, "order_id")


def categories_of(db: Tables) -> DataFrame:
    """Category ids, broadcast: the category table has a fixed size that does not grow with the data."""
    return F.broadcast(db["categories"].select("category_id").dropDuplicates(["category_id"]))


def live_lines_with_products(db: Tables, *product_columns: str, categorised: bool = False) -> DataFrame:
    """Distinct lines of live orders whose product exists, with product columns and the order's store.

    Lines meet products before copies are dropped (copies stay identical after
    the join), so line-level rows cross the network twice: once by product
    and once by order, and that second shuffle serves the de-duplication, the
    join to live orders and any later aggregate or window by order. Products
    on more than 1% of lines join by broadcast instead of by shuffle.
    """
    products = db["products"].select("product_id", *product_columns)
    lines = db.raw("order_items").select("order_item_id", "order_id", "product_id", "quantity", "line_total")
    priced = skew_join(lines, products, "product_id", hot=db.hot_keys("order_items", "product_id"))
    if categorised:
        priced = priced.join(categories_of(db), "category_id")
    distinct_lines = db.dealt(priced, "order_items", "order_id").distinct()
    return distinct_lines.join(db.live_orders("order_id", "store_id"), "order_id")


def product_sales(db: Tables) -> DataFrame:
    """Units, revenue, cost and gross margin per existing product over live orders.

    Lines are summed per product before the product lookup, so a product on a
    tenth of all lines costs one partial aggregate, not a skewed join.
    """
    per_product = live_lines(db).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("line_total").alias("revenue"),
    )
    cost = F.col("units_sold") * F.col("unit_cost")
    return (
        per_product.join(db["products"].select("product_id", "unit_cost"), "product_id")
        .select(
            "product_id",
            "units_sold",
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
            cost.cast("decimal(38,2)").alias("cost"),
            (F.col("revenue") - cost).cast("decimal(38,2)").alias("gross_margin"),
        )
    )


def counted_return_lines(db: Tables) -> DataFrame:
    """Distinct returned lines whose return is counted, with the returned line's product."""
    counted = (
        db["return_requests"]
        .where(F.col("return_status").isin(*COUNTED_RETURN_STATUSES))
        .select("return_id")
    )
    # Both sides are de-duplicated by the returned line, which is also the join key.
    lines = db.lines("order_item_id", "product_id", by="order_item_id")
    return (
        db.distinct("return_items", "return_id", "order_item_id", "return_quantity", "refund_amount", by="order_item_id")
        .join(counted, "return_id", "left_semi")
        .join(lines, "order_item_id")
    )


def refunds_by(db: Tables, grain: str = "product") -> DataFrame:
    """Units returned and item refunds per product or per category, over counted returns."""
    rows = counted_return_lines(db)
    if grain == "product":
        key = "product_id"
    elif grain == "category":
        key = "category_id"
        products = db["products"].select("product_id", "category_id")
        rows = rows.join(products, "product_id").join(categories_of(db), "category_id")
    else:
        raise ValueError(f"grain must be 'product' or 'category', not {grain!r}")
    return rows.groupBy(key).agg(
        F.sum("return_quantity").cast("bigint").alias("units_returned"),
        F.sum("refund_amount").cast("decimal(38,2)").alias("refunds"),
    )


def refunds_by_product(db: Tables) -> DataFrame:
    return refunds_by(db, "product")


def refunds_by_category(db: Tables) -> DataFrame:
    return refunds_by(db, "category")


def _order_category_sales(db: Tables) -> DataFrame:
    """Revenue and cost per (live order, category) over lines with a known product and category."""
    return (
        live_lines_with_products(db, "category_id", "unit_cost", categorised=True)
        .groupBy("order_id", "category_id")
        .agg(
            F.sum("line_total").alias("category_revenue"),
            F.sum(F.col("quantity") * F.col("unit_cost")).alias("category_cost"),
        )
    )


def _allocation(db: Tables, places: int) -> DataFrame:
    discounts = db.applied_promotions("order_id", "discount_amount_applied").groupBy("order_id").agg(
        F.sum("discount_amount_applied").alias("d")
    )
    order_revenue = F.sum("category_revenue").over(Window.partitionBy("order_id"))
    discount = F.coalesce(F.col("d"), zero())
    return (
        _order_category_sales(db)
        .join(discounts, "order_id", "left")
        .select(
            "order_id",
            "category_id",
            F.col("category_revenue").cast("decimal(38,2)").alias("category_revenue"),
            F.col("category_cost").cast("decimal(38,2)").alias("category_cost"),
            discount.cast("decimal(38,2)").alias("order_discount"),
            exact_quotient(discount * F.col("category_revenue"), order_revenue, places=places, scale=4).alias(
                "allocated_discount"
            ),
        )
    )


def allocate_discounts(db: Tables) -> DataFrame:
    """Spread each live order's promotion discount over its categories by revenue share."""
    return _allocation(db, places=6)


def store_margin(db: Tables, min_orders: int = 20, limit: int = 20) -> DataFrame:
    """Top stores by gross margin per live order (stores sharing a name stay apart)."""
    per_order = live_lines_with_products(db, "unit_cost").groupBy("order_id", "store_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
    )
    per_store = per_order.groupBy("store_id").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")
    )
    return rank_store_margins(per_store, db, min_orders, limit)


def rank_store_margins(per_store: DataFrame, db: Tables, min_orders: int = 20, limit: int = 20) -> DataFrame:
    """The store margin report from each store's `orders`, `revenue` and `cost`."""
    per_store = (
        per_store.join(db["stores"].select("store_id", "store_name"), "store_id")
        .withColumn("margin", F.col("revenue") - F.col("cost"))
        .where((F.col("orders") >= min_orders) & (F.col("margin") > 0))
    )
    return (
        per_store.select(
            "store_id",
            "store_name",
            F.col("orders").cast("bigint").alias("orders"),
            round_money("revenue").alias("total_revenue"),
            round_money("cost").alias("total_cost"),
            round_money("margin").alias("total_gross_margin"),
            exact_quotient("margin", "orders").alias("gross_margin_per_order"),
            exact_quotient("margin", "revenue", factor=100).alias("margin_pct"),
        )
        .orderBy(F.col("gross_margin_per_order").desc(), F.col("store_id").asc())
        .limit(limit)
    )


def segment_order_value(db: Tables, bounds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Average order value and promotion use per customer segment."""
    segments = customer_segments(db, bounds).select("customer_id", "customer_segment")
    order_rank = (
        F.when(F.col("customer_segment") == "One-Time", 1)
        .when(F.col("customer_segment") == "Occasional", 2)
        .otherwise(3)
    )
    return (
        order_promotion_usage(db)
        .join(segments, "customer_id")
        .groupBy("customer_segment")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.count("*").alias("orders"),
            F.sum("order_total").alias("value"),
            F.sum("promos_used").alias("promos"),
            F.sum("used_any_promo").alias("promoted"),
        )
        .select(
            "customer_segment",
            F.col("customers").cast("bigint").alias("customers"),
            F.col("orders").cast("bigint").alias("orders"),
            exact_quotient("value", "orders").alias("avg_order_value"),
            exact_quotient("promos", "orders").alias("avg_promos_per_order"),
            exact_quotient("promoted", "orders", factor=100).alias("pct_orders_with_promo"),
        )
        .orderBy(order_rank)
    )


def promotion_discount_ratio(db: Tables, limit: int = 20) -> DataFrame:
    """Top promotions by their own discount over the subtotals of the live orders using them."""
    orders = db.live_orders("order_id", "order_subtotal")
    per_promo = (
        db.applied_promotions("order_id", "promo_id", "discount_amount_applied")
        .join(orders, "order_id")
        .groupBy("promo_id")
        .agg(
            F.countDistinct("order_id").alias("orders_using_promo"),
            F.sum("discount_amount_applied").alias("discount"),
            F.sum("order_subtotal").alias("subtotals"),
        )
    )
    promotions = db["promotions"].select("promo_id", "promo_code", "promo_type")
    return (
        per_promo.join(promotions, "promo_id")
        .select(
            "promo_id",
            "promo_code",
            "promo_type",
            F.col("orders_using_promo").cast("bigint").alias("orders_using_promo"),
            round_money("discount").alias("total_discount_given"),
            round_money("subtotals").alias("subtotal_on_orders"),
            exact_quotient("discount", "subtotals", factor=100).alias("discount_to_revenue_pct"),
        )
        .orderBy(F.col("discount_to_revenue_pct").desc_nulls_last(), F.col("promo_id").asc())
        .limit(limit)
    )


def stacking_risk(db: Tables, threshold: str = "0.30") -> DataFrame:
    """One-row summary of live orders stacking promotions for more than `threshold` of subtotal."""
    orders = db.live_orders("order_id", "order_subtotal")
    per_order = (
        db.applied_promotions("order_id", "discount_amount_applied")
        .groupBy("order_id")
        .agg(F.count("*").alias("promos_applied"), F.sum("discount_amount_applied").alias("total_discount"))
        .join(orders, "order_id")
        .where(
            (F.col("promos_applied") > 1)
            & (F.col("total_discount") > F.lit(threshold).cast("decimal(10,4)") * F.col("order_subtotal"))
        )
    )
    pct = exact_quotient("total_discount", "order_subtotal", places=SHARE_PLACES, factor=100)
    return per_order.agg(
        F.count("*").alias("n"),
        F.sum("total_discount").alias("discount"),
        F.sum(pct).alias("pct_sum"),
        F.count(pct).alias("pct_n"),
    ).select(
        F.col("n").cast("bigint").alias("high_risk_orders"),
        exact_quotient("discount", "n").alias("avg_discount_amount"),
        exact_quotient("pct_sum", "pct_n", scale=SHARE_PLACES).alias("avg_discount_pct"),
    )


def product_return_rates(db: Tables, min_units: int = 30, limit: int = 20) -> DataFrame:
    """Top products by share of units returned, with margin before and after item refunds."""
    return rank_return_rates(product_sales(db), refunds_by_product(db), db, min_units, limit)


def rank_return_rates(sales: DataFrame, returns: DataFrame, db: Tables, min_units: int = 30, limit: int = 20) -> DataFrame:
    """The return rate report from each product's sales and refunds."""
    sales = sales.where(F.col("units_sold") >= min_units)
    names = db["products"].select("product_id", "product_name")
    returned = F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    refunds = F.coalesce(F.col("refunds"), zero())
    return (
        sales.join(returns, "product_id", "left")
        .join(names, "product_id")
        .select(
            "product_id",
            "product_name",
            "units_sold",
            returned.alias("units_returned"),
            exact_quotient(returned, F.col("units_sold"), factor=100).alias("return_rate_pct"),
            round_money("gross_margin").alias("gross_margin_before_refunds"),
            round_money(refunds).alias("total_refunds"),
            round_money(F.col("gross_margin") - refunds).alias("net_margin_after_refunds"),
        )
        .orderBy(F.col("return_rate_pct").desc(), F.col("product_id").asc())
        .limit(limit)
    )


def category_net_margin(db: Tables, at_risk_pct: int = 30) -> DataFrame:
    """Per category: margin after cost, allocated promotion discounts and counted refunds."""
    per_category = (
        _allocation(db, places=SHARE_PLACES)
        .groupBy("category_id")
        .agg(
            F.sum("category_revenue").alias("revenue"),
            F.sum("category_cost").alias("cost"),
            F.sum("allocated_discount").alias("allocated"),
        )
    )
    return rank_category_margins(per_category, refunds_by_category(db), db, at_risk_pct)


def rank_category_margins(per_category: DataFrame, refunds: DataFrame, db: Tables, at_risk_pct: int = 30) -> DataFrame:
    """The category report from each category's `revenue`, `cost` and `allocated` discounts, and its refunds."""
    refunds = refunds.select("category_id", F.col("refunds").alias("r"))
    names = db["categories"].select("category_id", "category_name")
    # Sums of 12-place shares meet 2-place sums only in types with room to spare,
    # so no subtraction below falls back to six places.
    net = (
        fixed("revenue", SHARE_PLACES)
        - fixed("cost", SHARE_PLACES)
        - fixed(F.coalesce(F.col("allocated"), F.lit(0)), SHARE_PLACES)
        - fixed("refund", SHARE_PLACES)
    )
    base = (
        per_category.join(refunds, "category_id", "left")
        .join(names, "category_id")
        .withColumn("refund", F.coalesce(F.col("r"), zero()))
        .withColumn("net", net)
    )
    pct = exact_quotient("net", "revenue", factor=100, scale=SHARE_PLACES)
    # The label compares the unrounded percentage; a zero revenue leaves it NULL, hence Healthy.
    status = F.when(
        (F.col("revenue") != 0) & below_pct(F.col("net"), F.col("revenue"), at_risk_pct),
        F.lit("At Risk"),
    ).otherwise(F.lit("Healthy"))
    return (
        base.select(
            "category_id",
            "category_name",
            round_money("revenue").alias("gross_revenue"),
            round_money("cost").alias("total_cost"),
            round_money(F.coalesce(F.col("allocated"), F.lit(0))).alias("promo_discounts_allocated"),
            round_money("refund").alias("refunds"),
            round_money("net").alias("net_contribution_margin"),
            pct.alias("net_margin_pct"),
            status.alias("margin_status"),
        )
        .orderBy(F.col("net_margin_pct").asc_nulls_first(), F.col("category_id").asc())
    )


def below_pct(net: Column, revenue: Column, pct: int) -> Column:
    """100 * net / revenue < pct, decided exactly without dividing (revenue != 0)."""
    gap = fixed(net, SHARE_PLACES, 22) - fixed(revenue, 2, 18) * F.lit(pct / 100).cast("decimal(6,2)")
    return F.when(revenue > 0, gap < 0).otherwise(gap > 0)


def promoted_order_value(db: Tables) -> DataFrame:
    """Number and average value of live orders with and without a promotion."""
    return (
        order_promotion_usage(db)
        .groupBy("used_any_promo")
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("value"))
        .select(
            F.col("used_any_promo").cast("int").alias("used_any_promo"),
            F.col("orders").cast("bigint").alias("orders"),
            exact_quotient("value", "orders").alias("avg_order_value"),
        )
    )
