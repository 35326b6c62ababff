"""Store, customer, product and payment analytics over the commerce tables.

All of these are aggregations over live orders and their lines, payments,
promotions and returns. Two habits keep them scalable. First, aggregate
before joining to a dimension: sums per product or per (store, product) meet
the product table, not raw lines. Second, ranked "top k per group" results
use a row-number filter with a literal k, which Spark turns into a partial
per-task limit before the shuffle, so a hot store never sends all of its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import exact_quotient
from emporium.functions.ranking import positions
from emporium.operators.reports import customer_segments, live_lines
from emporium.schema import COUNTED_RETURN_STATUSES, FAILED
from emporium.session import stored
from emporium.sources.tables import Tables


def _zero(col: str, dtype: str = "decimal(38,2)") -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype)


def month_of(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def store_scorecard(db: Tables) -> DataFrame:
    """One row per store: live sales, cost, promotion discounts, counted refunds and net contribution."""
    orders = db.live_orders("store_id").groupBy("store_id").agg(F.count("*").alias("live_orders"))
    per_product = live_lines(db).groupBy("store_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
    )
    sales = (
        per_product.join(db["products"].select("product_id", "unit_cost"), "product_id", "left")
        .groupBy("store_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum(F.col("units") * F.col("unit_cost")).alias("cost"))
    )
    promos = (
        db.applied_promotions("order_id", "discount_amount_applied")
        .join(db.live_orders("order_id", "store_id"), "order_id")
        .groupBy("store_id")
        .agg(F.sum("discount_amount_applied").alias("promo_discounts"))
    )
    counted = db["return_requests"].where(F.col("return_status").isin(*COUNTED_RETURN_STATUSES)).select("return_id")
    refunds = (
        db.distinct("return_items", "return_id", "order_item_id", "refund_amount", by="order_item_id")
        .join(counted, "return_id", "left_semi")
        .join(db.lines("order_item_id", "order_id", by="order_item_id"), "order_item_id")
        .join(db.orders("order_id", "store_id"), "order_id")
        .groupBy("store_id")
        .agg(F.sum("refund_amount").alias("refunds"))
    )
    net = (
        _zero("revenue") - _zero("cost") - _zero("promo_discounts") - _zero("refunds")
    ).cast("decimal(38,2)")
    return (
        db["stores"]
        .select("store_id", "store_name")
        .join(orders, "store_id", "left")
        .join(sales, "store_id", "left")
        .join(promos, "store_id", "left")
        .join(refunds, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            _zero("live_orders", "bigint").alias("live_orders"),
            _zero("revenue").alias("revenue"),
            _zero("cost").alias("cost"),
            _zero("promo_discounts").alias("promo_discounts"),
            _zero("refunds").alias("refunds"),
            net.alias("net_contribution"),
        )
    )


def customer_360(db: Tables) -> DataFrame:
    """One row per customer account: live orders, spend, first and last order, promotions, returns, segment."""
    promoted = db.applied_promotions("order_id").distinct().withColumn("_p", F.lit(1))
    orders = (
        db.live_orders("order_id", "customer_id", "order_total", "order_datetime")
        .where(F.col("customer_id").isNotNull())
        .join(promoted, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("live_orders"),
            F.sum("order_total").alias("total_spend"),
            F.min("order_datetime").alias("first_order_at"),
            F.max("order_datetime").alias("last_order_at"),
            F.count("_p").alias("promo_orders"),
        )
    )
    returns = db["return_requests"].groupBy("customer_id").agg(F.count("*").alias("return_requests"))
    segments = customer_segments(db).select("customer_id", "customer_segment")
    return (
        db["customers"]
        .select("customer_id", "email")
        .join(orders, "customer_id", "left")
        .join(returns, "customer_id", "left")
        .join(segments, "customer_id", "left")
        .select(
            "customer_id",
            "email",
            _zero("live_orders", "bigint").alias("live_orders"),
            _zero("total_spend").alias("total_spend"),
            "first_order_at",
            "last_order_at",
            _zero("promo_orders", "bigint").alias("promo_orders"),
            _zero("return_requests", "bigint").alias("return_requests"),
            F.coalesce(F.col("customer_segment"), F.lit("None")).alias("customer_segment"),
        )
    )


def monthly_store_revenue(db: Tables) -> DataFrame:
    """Revenue per store and calendar month of live orders, with growth on the month before."""
    per_order = db.lines("order_id", "line_total").groupBy("order_id").agg(F.sum("line_total").alias("rev"))
    monthly = (
        db.live_orders("order_id", "store_id", "order_datetime")
        .select("order_id", "store_id", month_of("order_datetime").alias("order_month"))
        .join(per_order, "order_id", "left")
        .groupBy("store_id", "order_month")
        .agg(F.count("*").alias("orders"), F.sum(F.coalesce(F.col("rev"), F.lit(0))).alias("revenue"))
    )
    previous = monthly.select(
        F.col("store_id").alias("p_store"),
        F.add_months("order_month", 1).alias("p_month"),
        F.col("revenue").alias("prev"),
    )
    joined = monthly.join(
        previous,
        (F.col("store_id") == F.col("p_store")) & (F.col("order_month") == F.col("p_month")),
        "left",
    )
    return joined.select(
        "store_id",
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("prev").cast("decimal(38,2)").alias("prev_month_revenue"),
        exact_quotient(F.col("revenue") - F.col("prev"), F.col("prev"), factor=100).alias("mom_growth_pct"),
    )


def customer_cohort_retention(db: Tables) -> DataFrame:
    """Cohorts by month of first live order, and the share ordering in each later month."""
    active = (
        db.live_orders("customer_id", "order_datetime")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_of("order_datetime").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        exact_quotient("active_customers", "cohort_size", factor=100).alias("retention_pct"),
    )


def promotion_lift_by_store(db: Tables) -> DataFrame:
    """Per store: mean live order value with and without a promotion, and the relative lift."""
    promoted = db.applied_promotions("order_id").distinct().withColumn("_p", F.lit(True))
    per_store = (
        db.live_orders("order_id", "store_id", "order_total")
        .join(promoted, "order_id", "left")
        .groupBy("store_id")
        .agg(
            F.count_if(F.col("_p").isNotNull()).alias("np"),
            F.sum(F.when(F.col("_p").isNotNull(), F.col("order_total"))).alias("sp"),
            F.count_if(F.col("_p").isNull()).alias("nl"),
            F.sum(F.when(F.col("_p").isNull(), F.col("order_total"))).alias("sl"),
        )
    )
    # lift = (sp/np - sl/nl) / (sl/nl) = (sp*nl - sl*np) / (sl*np), computed exactly.
    num = F.col("sp") * F.col("nl") - F.col("sl") * F.col("np")
    den = F.col("sl") * F.col("np")
    lift = F.when((F.col("np") > 0) & (F.col("nl") > 0), exact_quotient(num, den, factor=100))
    return per_store.select(
        "store_id",
        F.col("np").cast("bigint").alias("promo_orders"),
        exact_quotient("sp", "np").alias("promo_aov"),
        F.col("nl").cast("bigint").alias("plain_orders"),
        exact_quotient("sl", "nl").alias("plain_aov"),
        lift.alias("lift_pct"),
    )


def refund_reconciliation_by_store(db: Tables, tolerance: str = "0.01") -> DataFrame:
    """Per store: return headers against item refunds, and how many returns disagree."""
    items = (
        db.distinct("return_items", "return_id", "refund_amount", by="return_id")
        .groupBy("return_id")
        .agg(F.sum("refund_amount").alias("items"))
    )
    per_return = (
        db["return_requests"]
        .select("return_id", "order_id", "refund_total")
        .dropDuplicates(["return_id"])
        .join(db.orders("order_id", "store_id"), "order_id")
        .join(items, "return_id", "left")
        .withColumn("items", _zero("items"))
    )
    off = F.abs(F.col("refund_total") - F.col("items")) > F.lit(tolerance).cast("decimal(10,2)")
    return (
        per_return.groupBy("store_id")
        .agg(
            F.count("*").alias("returns"),
            F.sum("refund_total").alias("header"),
            F.sum("items").alias("item"),
            F.count_if(off).alias("mismatched"),
        )
        .select(
            "store_id",
            F.col("returns").cast("bigint").alias("returns"),
            F.col("header").cast("decimal(38,2)").alias("header_refunds"),
            F.col("item").cast("decimal(38,2)").alias("item_refunds"),
            (F.col("header") - F.col("item")).cast("decimal(38,2)").alias("difference"),
            F.col("mismatched").cast("bigint").alias("mismatched_returns"),
        )
    )


def sales_rollup(db: Tables) -> DataFrame:
    """Live revenue and units by category and month, with both subtotals and a grand total.

    Lines are summed to (product, month) and then to (category, month) before
    the cube, so the four grouping levels expand a small table, not the lines.
    """
    per_product = (
        live_lines(db)
        .groupBy("product_id", month_of("order_datetime").alias("order_month"))
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    )
    per_category = (
        per_product.join(db["products"].select("product_id", "category_id"), "product_id", "left")
        .groupBy("category_id", "order_month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )
    gc = F.grouping("category_id")
    gm = F.grouping("order_month")
    level = (
        F.when((gc == 0) & (gm == 0), F.lit("category_month"))
        .when(gc == 0, F.lit("category"))
        .when(gm == 0, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return per_category.cube("category_id", "order_month").agg(
        level.alias("level"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
    ).select("level", "category_id", "order_month", "revenue", "units")


def top_products_per_store(db: Tables, k: int = 3) -> DataFrame:
    """The k best-selling products by live revenue within each store's orders."""
    per_product = live_lines(db).groupBy("store_id", "product_id").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )
    rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    )
    return (
        per_product.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(
            "store_id",
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
            F.col("units").cast("bigint").alias("units"),
        )
    )


def customer_rfm_scores(db: Tables, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for each customer with a live order.

    Scores come from each customer's position in three total orders; the
    positions are computed by range partitioning, never in a single task.
    """
    base = (
        db.live_orders("customer_id", "order_datetime", "order_total")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_datetime").alias("last"),
            F.count("*").alias("frequency"),
            F.sum("order_total").alias("monetary"),
        )
        .select(
            "customer_id",
            F.floor(
                F.timestamp_diff("SECOND", F.col("last"), F.lit(as_of).cast("timestamp_ntz")) / F.lit(86400)
            )
            .cast("int")
            .alias("recency_days"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("monetary").cast("decimal(38,2)").alias("monetary"),
        )
    )
    # Stored once: the count and the three orders read it again.
    base = stored(base, "customer-totals")
    total = base.count()
    r = positions(base, [F.col("recency_days").asc(), F.col("customer_id").asc()], "_pr")
    f = positions(base.select("customer_id", "frequency"), [F.col("frequency").desc(), F.col("customer_id").asc()], "_pf")
    m = positions(base.select("customer_id", "monetary"), [F.col("monetary").desc(), F.col("customer_id").asc()], "_pm")

    def score(pos: str) -> Column:
        return (F.lit(5) - F.floor(F.lit(5) * F.col(pos) / F.lit(max(total, 1)))).cast("int")

    return (
        r.join(f.select("customer_id", "_pf"), "customer_id")
        .join(m.select("customer_id", "_pm"), "customer_id")
        .select(
            "customer_id",
            "recency_days",
            "frequency",
            "monetary",
            score("_pr").alias("r_score"),
            score("_pf").alias("f_score"),
            score("_pm").alias("m_score"),
        )
    )


def basket_size_distribution(db: Tables) -> DataFrame:
    """How many live orders have each number of distinct lines, and their share."""
    per_order = db.lines("order_id").groupBy("order_id").agg(F.count("*").alias("n"))
    sizes = (
        db.live_orders("order_id")
        .join(per_order, "order_id", "left")
        .groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("lines"))
        .agg(F.count("*").alias("orders"))
    )
    # One row per basket size: a small table, so its grand total is a cheap window.
    total = F.sum("orders").over(Window.partitionBy(F.lit(0)))
    return sizes.select(
        "lines",
        F.col("orders").cast("bigint").alias("orders"),
        exact_quotient(F.col("orders"), total, factor=100).alias("share_pct"),
    )


def frequent_product_pairs(db: Tables, min_orders: int = 50) -> DataFrame:
    """Product pairs bought together in at least `min_orders` live orders, with support and confidence.

    A pair can only be frequent if both products are, so baskets are first cut
    to products in at least `min_orders` baskets (the a-priori rule) before
    pairs are formed inside each basket. Pair counts then aggregate partially
    before their shuffle.
    """
    baskets = (
        db.lines("order_id", "product_id")
        .where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(db.live_orders("order_id"), "order_id", "left_semi")
        .distinct()
    )
    n_baskets = baskets.select("order_id").distinct().count()
    item_counts = baskets.groupBy("product_id").agg(F.count("*").alias("orders_item"))
    frequent = item_counts.where(F.col("orders_item") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    ca = item_counts.select(F.col("product_id").alias("product_a"), F.col("orders_item").alias("orders_a"))
    cb = item_counts.select(F.col("product_id").alias("product_b"), F.col("orders_item").alias("orders_b"))
    together = F.col("orders_together").cast("double")
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("orders_together").cast("bigint").alias("orders_together"),
            F.col("orders_a").cast("bigint").alias("orders_a"),
            F.col("orders_b").cast("bigint").alias("orders_b"),
            (together / F.lit(float(max(n_baskets, 1)))).alias("support"),
            (together / F.col("orders_a")).alias("confidence_a_to_b"),
            (together / F.col("orders_b")).alias("confidence_b_to_a"),
        )
    )


def return_reason_by_category(db: Tables) -> DataFrame:
    """Returned lines, units and refunds by product category and return reason group."""
    returns = (
        db["return_requests"]
        .where(F.col("return_status") != "rejected")
        .select("return_id", "return_reason_group")
        .distinct()
    )
    return (
        db.distinct("return_items", "return_id", "order_item_id", "return_quantity", "refund_amount", by="order_item_id")
        .join(returns, "return_id")
        .join(db.lines("order_item_id", "product_id", by="order_item_id"), "order_item_id")
        .join(db["products"].select("product_id", "category_id"), "product_id", "left")
        .groupBy("category_id", "return_reason_group")
        .agg(
            F.count("*").cast("bigint").alias("return_lines"),
            F.sum("return_quantity").cast("bigint").alias("units_returned"),
            F.sum("refund_amount").cast("decimal(38,2)").alias("refunds"),
        )
    )


def payment_method_mix(db: Tables) -> DataFrame:
    """Payment attempts and amounts by store, method and status."""
    return (
        db.raw("payments")
        .select("order_id", "payment_method", "payment_status", "amount_paid")
        .join(db.orders("order_id", "store_id"), "order_id")
        .groupBy("store_id", "payment_method", "payment_status")
        .agg(
            F.count("*").cast("bigint").alias("payments"),
            F.sum("amount_paid").cast("decimal(38,2)").alias("amount"),
        )
    )


def repeat_purchase_interval(db: Tables) -> DataFrame:
    """For customers with several live orders: gaps between consecutive orders, median and mean in days."""
    orders = db.live_orders("order_id", "customer_id", "order_datetime").where(F.col("customer_id").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("order_datetime", "order_id")
    gaps = orders.select(
        "customer_id",
        (
            F.timestamp_diff("SECOND", F.lag("order_datetime").over(w), F.col("order_datetime")).cast("double")
            / F.lit(86400.0)
        ).alias("gap"),
    ).where(F.col("gap").isNotNull())
    # The exact median from ranks in a sorted window, which spills to disk, rather than
    # an aggregate that holds every gap of a customer in memory.
    by_gap = Window.partitionBy("customer_id").orderBy("gap")
    ranked = gaps.withColumn("_r", F.row_number().over(by_gap)).withColumn(
        "_n", F.count("*").over(Window.partitionBy("customer_id"))
    )
    middle = (F.col("_r") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_r") == F.floor(F.col("_n") / 2) + 1)
    return ranked.groupBy("customer_id").agg(
        F.count("*").cast("bigint").alias("gaps"),
        F.avg(F.when(middle, F.col("gap"))).alias("median_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
    )


def payment_latency_by_method(db: Tables) -> DataFrame:
    """Per payment method: seconds from order to payment at the median, 90th percentile and maximum.

    Percentiles are nearest-rank (`percentile_disc`), exact, and aggregate
    partially; their state is bounded by the distinct latencies, not the rows.
    """
    latency = F.timestamp_diff("SECOND", F.col("order_datetime"), F.col("payment_datetime"))
    return (
        db.raw("payments")
        .select("order_id", "payment_method", "payment_datetime")
        .join(db.orders("order_id", "order_datetime"), "order_id")
        .select("payment_method", latency.alias("latency"))
        .groupBy("payment_method")
        .agg(
            F.count("*").cast("bigint").alias("payments"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("p50_seconds"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("p90_seconds"),
            F.max("latency").cast("bigint").alias("max_seconds"),
        )
    )


def promotion_co_usage(db: Tables) -> DataFrame:
    """Promotion pairs applied together on the same live order, how often, and their discount."""
    per_order = (
        db.applied_promotions("order_id", "promo_id", "discount_amount_applied")
        .join(db.live_orders("order_id"), "order_id", "left_semi")
        .groupBy("order_id", "promo_id")
        .agg(F.sum("discount_amount_applied").alias("d"))
    )
    a = per_order.select("order_id", F.col("promo_id").alias("promo_a"), F.col("d").alias("da"))
    b = per_order.select("order_id", F.col("promo_id").alias("promo_b"), F.col("d").alias("db"))
    return (
        a.join(b, "order_id")
        .where(F.col("promo_a") < F.col("promo_b"))
        .groupBy("promo_a", "promo_b")
        .agg(
            F.count("*").cast("bigint").alias("orders"),
            F.sum(F.col("da") + F.col("db")).cast("decimal(38,2)").alias("discount"),
        )
    )


def late_return_requests(db: Tables, max_days: int = 45) -> DataFrame:
    """Return requests raised more than `max_days` whole days after their order."""
    days = F.floor(
        F.timestamp_diff("SECOND", F.col("order_datetime"), F.col("return_request_date")) / F.lit(86400)
    ).cast("int")
    return (
        db["return_requests"]
        .select("return_id", "order_id", "return_request_date", "return_status", "refund_total")
        .join(db.orders("order_id", "store_id", "order_datetime"), "order_id")
        .select("return_id", "order_id", "store_id", days.alias("days_after"), "return_status", "refund_total")
        .where(F.col("days_after") > max_days)
    )


def store_customer_concentration(db: Tables, k: int = 10) -> DataFrame:
    """Per store: share of live order value from its k biggest customers."""
    live = db.live_orders("store_id", "customer_id", "order_total")
    totals = live.groupBy("store_id").agg(
        F.sum("order_total").alias("order_value"), F.countDistinct("customer_id").alias("customers")
    )
    spend = live.where(F.col("customer_id").isNotNull()).groupBy("store_id", "customer_id").agg(
        F.sum("order_total").alias("spend")
    )
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("spend").desc(), F.col("customer_id")))
    top = (
        spend.withColumn("_r", rank)
        .where(F.col("_r") <= k)
        .groupBy("store_id")
        .agg(F.sum("spend").alias("top"))
    )
    return totals.join(top, "store_id", "left").select(
        "store_id",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("order_value").cast("decimal(38,2)").alias("order_value"),
        _zero("top").alias("top_customers_value"),
        exact_quotient(F.coalesce(F.col("top"), F.lit(0)), F.col("order_value"), factor=100).alias("top_share_pct"),
    )


def price_drift_by_product(db: Tables) -> DataFrame:
    """How far the prices paid sit from each product's current list price."""
    per_product = db.lines("product_id", "unit_price_at_purchase").groupBy("product_id").agg(
        F.count("*").alias("n"), F.sum("unit_price_at_purchase").alias("paid")
    )
    drift = exact_quotient(
        F.col("paid") - F.col("n") * F.col("unit_price"), F.col("n") * F.col("unit_price"), factor=100
    )
    return per_product.join(db["products"].select("product_id", "unit_price"), "product_id").select(
        "product_id",
        F.col("n").cast("bigint").alias("lines"),
        exact_quotient("paid", "n").alias("avg_paid_price"),
        "unit_price",
        drift.alias("drift_pct"),
    )


def payment_failures(db: Tables) -> DataFrame:
    """Daily payment attempts and failures per method over the stored payments (batch form)."""
    return (
        db.raw("payments")
        .distinct()
        .groupBy(F.to_date("payment_datetime").alias("payment_day"), "payment_method")
        .agg(F.count("*").alias("attempts"), F.count_if(F.col("payment_status") == FAILED).alias("failed"))
    )


def refund_cap_exposure(db: Tables) -> DataFrame:
    """Per store, returns whose item refunds exceed what the order paid, and the amount the cap withholds."""
    zero = F.lit(0).cast("decimal(38,2)")
    items = (
        db.distinct("return_items", "return_id", "return_item_id", "refund_amount", by="return_id")
        .groupBy("return_id")
        .agg(F.sum("refund_amount").alias("items"))
    )
    paid = db.raw("payments").groupBy("order_id").agg(F.sum("amount_paid").alias("paid"))
    capped = (
        db["return_requests"]
        .select("return_id", "order_id")
        .join(items, "return_id")
        .join(paid, "order_id", "left")
        .withColumn("paid", F.coalesce(F.col("paid"), zero))
        .where(F.col("items") > F.col("paid"))
        .join(db.orders("order_id", "store_id"), "order_id")
    )
    return capped.groupBy("store_id").agg(
        F.count("*").cast("bigint").alias("capped_returns"),
        F.sum("items").cast("decimal(38,2)").alias("item_refunds"),
        F.sum("paid").cast("decimal(38,2)").alias("amount_paid"),
        F.sum(F.col("items") - F.col("paid")).cast("decimal(38,2)").alias("withheld"),
    )
