"""Order, promotion, payment and refund rules as table transformations.

Each rule of the shop (how a line is priced, which promotions an order may
take and what they take off, how discounts are capped, how totals, payments
and refunds are settled) is an operator that recomputes it from the tables,
and a companion check returns the stored rows that disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import clamp, exact_quotient
from emporium.schema import FAILED, SETTLED_PAYMENT_STATUSES
from emporium.sources.tables import Tables


def sellable_products(db: Tables, min_products: int = 5) -> DataFrame:
    """Active products, flagged where their store has at least `min_products` active products.

    Per-store counts are an aggregate joined back, so a store with a huge
    catalogue is counted by partial aggregation rather than held in one window.
    """
    active = db.raw("products").where(F.col("is_active") == 1).select("product_id", "store_id").distinct()
    per_store = active.groupBy(F.col("store_id").alias("s_id")).agg(
        F.countDistinct("product_id").alias("active_in_store")
    )
    return active.join(per_store, F.col("store_id").eqNullSafe(F.col("s_id"))).select(
        "product_id",
        "store_id",
        F.col("active_in_store").cast("bigint").alias("active_in_store"),
        (F.col("active_in_store") >= min_products).alias("store_sellable"),
    )


def line_price(quantity: Column, unit_price: Column) -> Column:
    """The pricing rule for a line: quantity times price paid, floored at zero, to the penny."""
    return clamp(quantity * unit_price)


def line_amount_mismatches(db: Tables) -> DataFrame:
    """Distinct lines whose subtotal, total or discount break the pricing rule."""
    expected = line_price(F.col("quantity"), F.col("unit_price_at_purchase"))
    # Filtered in the scan, so only the few wrong lines are shuffled to drop copies.
    return (
        db.raw("order_items")
        .select(
            "order_item_id",
            "quantity",
            "unit_price_at_purchase",
            "line_subtotal",
            "line_discount",
            "line_total",
            expected.alias("expected_line_total"),
        )
        .where(
            (F.col("line_subtotal") != F.col("expected_line_total"))
            | (F.col("line_total") != F.col("expected_line_total"))
            | (F.col("line_discount") != 0)
        )
        .distinct()
    )


def promotion_status_as_of(db: Tables, as_of: str = "2025-12-31") -> DataFrame:
    """Each promotion's status at `as_of`: active when it ends after that date."""
    return db.raw("promotions").select(
        "promo_id",
        "start_date",
        "end_date",
        F.when(F.col("end_date") > F.lit(as_of).cast("date"), F.lit("active"))
        .otherwise(F.lit("expired"))
        .alias("status_as_of"),
    )


def _month_buckets(promotions: DataFrame) -> DataFrame:
    """One row per promotion and calendar month its window touches."""
    months = F.sequence(
        F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH")
    )
    return promotions.where(F.col("start_date") <= F.col("end_date")).withColumn(
        "bucket_month", F.explode(months)
    )


def eligible_pairs(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Orders joined to every promotion of their store in window and with minimum spend met.

    The window bounds are midnights, both inclusive. The range condition is
    an interval join: promotions are bucketed by the months they touch and
    joined on (store_id, month), so each order meets only the few promotions
    live in its month instead of its store's whole history, and a busy store's
    orders spread over many join keys.
    """
    o = orders.withColumn("bucket_month", F.trunc(F.to_date("order_datetime"), "month"))
    p = _month_buckets(promotions).withColumnRenamed("store_id", "p_store_id")
    start = F.col("start_date").cast("timestamp_ntz")
    end = F.col("end_date").cast("timestamp_ntz")
    return o.join(
        p,
        (o["store_id"] == p["p_store_id"])
        & (o["bucket_month"] == p["bucket_month"])
        & (F.col("order_datetime") >= start)
        & (F.col("order_datetime") <= end)
        & (F.col("order_subtotal") >= F.col("min_spend")),
    ).drop("bucket_month", "p_store_id")


def eligible_promotions(db: Tables) -> DataFrame:
    orders = db.orders("order_id", "store_id", "order_datetime", "order_subtotal")
    promotions = db.raw("promotions").select("promo_id", "store_id", "start_date", "end_date", "min_spend")
    return eligible_pairs(orders, promotions).select("order_id", "promo_id")


def quote(promo_type: Column, promo_value: Column, subtotal: Column, shipping: Column) -> Column:
    """What a promotion takes off before any cap: a share, a fixed amount or the shipping fee."""
    raw = (
        F.when(promo_type == "percent", exact_quotient(subtotal * promo_value, F.lit(100), scale=4))
        .when(promo_type == "fixed", promo_value)
        .when(promo_type == "free_shipping", shipping)
    )
    return clamp(raw)


def promotion_discount_quotes(db: Tables) -> DataFrame:
    orders = db.orders("order_id", "store_id", "order_datetime", "order_subtotal", "shipping_fee")
    promotions = db.raw("promotions").select(
        "promo_id", "store_id", "start_date", "end_date", "min_spend", "promo_type", "promo_value"
    )
    pairs = eligible_pairs(orders, promotions)
    return pairs.select(
        "order_id",
        "promo_id",
        "promo_type",
        quote(F.col("promo_type"), F.col("promo_value"), F.col("order_subtotal"), F.col("shipping_fee")).alias(
            "quoted_discount"
        ),
    )


def cap_discounts(rows: DataFrame, raw: str = "raw", cap: str = "cap") -> DataFrame:
    """Scale an order's discounts down in proportion when their sum exceeds the cap.

    Each scaled amount is rounded on its own, so a capped sum may miss the cap
    by a cent. Rows must carry `order_id`; the result adds `expected_discount`.
    """
    total = F.sum(raw).over(Window.partitionBy("order_id"))
    scaled = exact_quotient(F.col(raw) * F.col(cap), total, scale=4)
    return rows.withColumn(
        "expected_discount", F.when(total > F.col(cap), scaled).otherwise(F.col(raw).cast("decimal(38,2)"))
    )


def applied_discount_recompute(db: Tables) -> DataFrame:
    """Each applied promotion's discount recomputed from its type, the order and the cap."""
    orders = db.orders("order_id", "order_subtotal", "shipping_fee")
    promotions = db.raw("promotions").select("promo_id", "promo_type", "promo_value")
    rows = (
        db.applied_promotions("order_promo_id", "order_id", "promo_id", "discount_amount_applied")
        .join(promotions, "promo_id")
        .join(orders, "order_id")
        .withColumn(
            "raw", quote(F.col("promo_type"), F.col("promo_value"), F.col("order_subtotal"), F.col("shipping_fee"))
        )
        .withColumn("cap", F.col("order_subtotal") + F.col("shipping_fee"))
    )
    return cap_discounts(rows).select(
        "order_promo_id",
        "order_id",
        "promo_id",
        "expected_discount",
        "discount_amount_applied",
        F.coalesce(F.col("expected_discount") == F.col("discount_amount_applied"), F.lit(False)).alias("matches"),
    )


def order_totals(db: Tables) -> DataFrame:
    """Per distinct order: subtotal from its lines, discount from its promotions, and the total."""
    zero = F.lit(0).cast("decimal(38,2)")
    lines = db.lines("order_id", "line_total").groupBy("order_id").agg(F.sum("line_total").alias("s"))
    promos = db.applied_promotions("order_id", "discount_amount_applied").groupBy("order_id").agg(
        F.sum("discount_amount_applied").alias("d")
    )
    subtotal = F.coalesce(F.col("s"), zero).cast("decimal(38,2)")
    discount = F.coalesce(F.col("d"), zero).cast("decimal(38,2)")
    total = F.greatest(subtotal + F.col("shipping_fee") + F.col("tax_amount") - discount, zero)
    return (
        db.orders("order_id", "order_subtotal", "discount_total", "order_total", "shipping_fee", "tax_amount")
        .join(lines, "order_id", "left")
        .join(promos, "order_id", "left")
        .select(
            "order_id",
            "order_subtotal",
            subtotal.alias("expected_subtotal"),
            "discount_total",
            discount.alias("expected_discount"),
            "order_total",
            total.cast("decimal(38,2)").alias("expected_total"),
        )
    )


def order_total_mismatches(db: Tables) -> DataFrame:
    return order_totals(db).where(
        (F.col("order_subtotal") != F.col("expected_subtotal"))
        | (F.col("discount_total") != F.col("expected_discount"))
        | (F.col("order_total") != F.col("expected_total"))
    )


def payment_amount_mismatches(db: Tables) -> DataFrame:
    """Payments that break the settlement rule: 0 when failed, else the order's whole total."""
    orders = db.orders("order_id", "order_total")
    expected = F.when(F.col("payment_status") == FAILED, F.lit(0).cast("decimal(18,2)")).otherwise(
        F.col("order_total")
    )
    return (
        db.raw("payments")
        .select("payment_id", "order_id", "payment_status", "amount_paid")
        .join(orders, "order_id")
        .select("payment_id", "order_id", "payment_status", "amount_paid", expected.alias("expected_amount"))
        .where(F.col("amount_paid") != F.col("expected_amount"))
    )


def returnable_orders(db: Tables) -> DataFrame:
    """Delivered orders with at least one payment that went through."""
    settled = db.raw("payments").where(F.col("payment_status").isin(*SETTLED_PAYMENT_STATUSES)).select("order_id")
    return (
        db.orders("order_id", "customer_id", "order_total", where=F.col("order_status") == "delivered")
        .join(settled, "order_id", "left_semi")
        .select("order_id", "customer_id", "order_total")
    )


def refund_item_mismatches(db: Tables) -> DataFrame:
    """Returned lines whose refund is not the returned quantity times the price paid."""
    lines = db.lines("order_item_id", "unit_price_at_purchase", by="order_item_id")
    return (
        db.distinct("return_items", "return_item_id", "order_item_id", "return_quantity", "refund_amount", by="order_item_id")
        .join(lines, "order_item_id")
        .select(
            "return_item_id",
            "order_item_id",
            "return_quantity",
            "refund_amount",
            line_price(F.col("return_quantity"), F.col("unit_price_at_purchase")).alias("expected_refund"),
        )
        .where(F.col("refund_amount") != F.col("expected_refund"))
    )


def refund_header_recompute(db: Tables) -> DataFrame:
    """Each return's header refund recomputed as its item refunds capped at what the order paid."""
    zero = F.lit(0).cast("decimal(38,2)")
    items = (
        db.distinct("return_items", "return_id", "return_item_id", "refund_amount", by="return_id")
        .groupBy("return_id")
        .agg(F.sum("refund_amount").alias("i"))
    )
    paid = db.raw("payments").groupBy("order_id").agg(F.sum("amount_paid").alias("p"))
    item_total = F.coalesce(F.col("i"), zero).cast("decimal(38,2)")
    amount_paid = F.coalesce(F.col("p"), zero).cast("decimal(38,2)")
    expected = F.least(item_total, amount_paid)
    return (
        db.raw("return_requests")
        .select("return_id", "order_id", "refund_total")
        .join(items, "return_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "return_id",
            item_total.alias("item_refund_total"),
            amount_paid.alias("amount_paid"),
            expected.alias("expected_refund_total"),
            "refund_total",
            (F.col("refund_total") == expected).alias("matches"),
        )
    )


# The rules as transformations that build amounts from their inputs -------------------------


def price_order_lines(lines: DataFrame) -> DataFrame:
    """Price lines from quantity and price paid: subtotal = total = clamp(quantity * price), no line discount."""
    subtotal = line_price(F.col("quantity"), F.col("unit_price_at_purchase")).cast("decimal(18,2)")
    return (
        lines.withColumn("line_subtotal", subtotal)
        .withColumn("line_discount", F.lit(0).cast("decimal(18,2)"))
        .withColumn("line_total", F.col("line_subtotal"))
    )


def promotion_windows(promotions: DataFrame, horizon: str, as_of: str) -> DataFrame:
    """End each promotion `duration_days` after its start, cut at `horizon`; active when it ends after `as_of`."""
    end = F.least(F.date_add("start_date", F.col("duration_days").cast("int")), F.lit(horizon).cast("date"))
    return (
        promotions.withColumn("end_date", end)
        .withColumn(
            "promo_status",
            F.when(F.col("end_date") > F.lit(as_of).cast("date"), F.lit("active")).otherwise(F.lit("expired")),
        )
        .drop("duration_days")
    )


def promotion_discounts(pairs: DataFrame) -> DataFrame:
    """Add `discount`, each eligible promotion's uncapped amount, to (order, promotion) pairs."""
    return pairs.withColumn(
        "discount",
        quote(F.col("promo_type"), F.col("promo_value"), F.col("order_subtotal"), F.col("shipping_fee")).cast(
            "decimal(18,2)"
        ),
    )


def compute_order_totals(orders: DataFrame, lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Fill an order's subtotal, tax, discount and total from its lines, `tax_rate` and applied discounts.

    Tax is charged on the subtotal before discounts; the total is
    clamp(subtotal + shipping + tax - discount).
    """
    zero = F.lit(0).cast("decimal(38,2)")
    subtotals = lines.groupBy("order_id").agg(F.sum("line_total").alias("_s"))
    applied = discounts.groupBy("order_id").agg(F.sum("discount_amount_applied").alias("_d"))
    subtotal = F.coalesce(F.col("_s"), zero)
    tax = clamp(subtotal * F.col("tax_rate"))
    discount = F.coalesce(F.col("_d"), zero)
    return (
        orders.join(subtotals, "order_id", "left")
        .join(applied, "order_id", "left")
        .withColumn("order_subtotal", subtotal.cast("decimal(18,2)"))
        .withColumn("tax_amount", tax.cast("decimal(18,2)"))
        .withColumn("discount_total", discount.cast("decimal(18,2)"))
        .withColumn(
            "order_total",
            clamp(F.col("order_subtotal") + F.col("shipping_fee") + F.col("tax_amount") - F.col("discount_total")).cast(
                "decimal(18,2)"
            ),
        )
        .drop("_s", "_d", "tax_rate")
    )


def settle_payments(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """One payment per attempt: nothing when it failed, otherwise the order's whole total."""
    totals = orders.select("order_id", "order_total")
    return attempts.join(totals, "order_id").withColumn(
        "amount_paid",
        F.when(F.col("payment_status") == FAILED, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("order_total")),
    ).drop("order_total")


def price_return_items(returned: DataFrame, order_items: DataFrame) -> DataFrame:
    """Refund each returned line at clamp(returned quantity * price paid), ignoring tax and promotions."""
    prices = order_items.select("order_item_id", "unit_price_at_purchase")
    return returned.join(prices, "order_item_id").withColumn(
        "refund_amount", line_price(F.col("return_quantity"), F.col("unit_price_at_purchase")).cast("decimal(18,2)")
    ).drop("unit_price_at_purchase")


def refund_totals(returns: DataFrame, return_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Set each return's `refund_total` to its item refunds capped at what the order paid; 0 without items."""
    zero = F.lit(0).cast("decimal(38,2)")
    items = return_items.groupBy("return_id").agg(F.sum("refund_amount").alias("_i"))
    paid = payments.groupBy("order_id").agg(F.sum("amount_paid").alias("_p"))
    capped = F.least(F.coalesce(F.col("_i"), zero), F.coalesce(F.col("_p"), zero))
    return (
        returns.drop("refund_total")
        .join(items, "return_id", "left")
        .join(paid, "order_id", "left")
        .withColumn("refund_total", capped.cast("decimal(18,2)"))
        .drop("_i", "_p")
    )


# Further rule checks ------------------------------------------------------------------------


def cancelled_order_payments(db: Tables) -> DataFrame:
    """Cancelled orders with a succeeded payment: money taken for orders that were never sent."""
    kept = (
        db.raw("payments")
        .where(F.col("payment_status") == "succeeded")
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.sum("amount_paid").alias("amount_paid"))
    )
    return (
        db.orders("order_id", "store_id", "customer_id", "order_total", where=F.col("order_status") == "cancelled")
        .join(kept, "order_id")
        .select(
            "order_id",
            "store_id",
            "customer_id",
            "order_total",
            F.col("payments").cast("bigint").alias("payments"),
            F.col("amount_paid").cast("decimal(38,2)").alias("amount_paid"),
        )
    )


def promotion_eligibility_gaps(db: Tables) -> DataFrame:
    """Applied promotions that were not eligible for their order, with the reasons.

    A promotion is eligible when it belongs to the order's store, the order
    falls inside its window (midnight bounds, inclusive) and the subtotal
    meets its minimum spend.
    """
    orders = db.orders("order_id", "store_id", "order_datetime", "order_subtotal")
    promotions = db.raw("promotions").select(
        "promo_id", F.col("store_id").alias("promo_store_id"), "start_date", "end_date", "min_spend"
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("store_id") != F.col("promo_store_id"), F.lit("other_store")),
            F.when(
                (F.col("order_datetime") < F.col("start_date").cast("timestamp_ntz"))
                | (F.col("order_datetime") > F.col("end_date").cast("timestamp_ntz")),
                F.lit("outside_window"),
            ),
            F.when(F.col("order_subtotal") < F.col("min_spend"), F.lit("below_min_spend")),
        )
    )
    return (
        db.applied_promotions("order_promo_id", "order_id", "promo_id")
        .join(orders, "order_id")
        .join(promotions, "promo_id")
        .select("order_promo_id", "order_id", "promo_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
