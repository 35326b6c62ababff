"""Named jobs: each takes a session and a folder of the eleven tables.

These are the callable entry points of the library. Each opens the tables of
`path` lazily and returns the lazy result of one operator with its default
parameters; jobs that write (loading, streaming, merging) do so inside the
session's shared folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import analytics, campaigns, graph, models, pricing, quality, refunds, reports, sampling, settlement
from emporium.plans import accounts, fact, loading
from emporium.plans import report_run as report_run_plan
from emporium.sources import catalog
from emporium.sources.tables import Tables


def _on_tables(operator: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The operator with its default parameters as a job over a folder of tables."""

    @wraps(operator)
    def job(spark: SparkSession, path: str) -> DataFrame:
        return operator(Tables(spark, path))

    return job


store_margin = _on_tables(reports.store_margin)
segment_order_value = _on_tables(reports.segment_order_value)
promotion_discount_ratio = _on_tables(reports.promotion_discount_ratio)
stacking_risk = _on_tables(reports.stacking_risk)
product_return_rates = _on_tables(reports.product_return_rates)
category_net_margin = _on_tables(reports.category_net_margin)
promoted_order_value = _on_tables(reports.promoted_order_value)
customer_segments = _on_tables(reports.customer_segments)
order_promotion_usage = _on_tables(reports.order_promotion_usage)
product_sales = _on_tables(reports.product_sales)
refunds_by_product = _on_tables(reports.refunds_by_product)
refunds_by_category = _on_tables(reports.refunds_by_category)
allocate_discounts = _on_tables(reports.allocate_discounts)

# Data-quality checks -----------------------------------------------------------------------

table_row_counts = _on_tables(quality.table_row_counts)
orphan_products_stores = _on_tables(quality.orphan_products_stores)
orphan_orders_customers = _on_tables(quality.orphan_orders_customers)
orphan_orders_stores = _on_tables(quality.orphan_orders_stores)
orphan_orderitems_orders = _on_tables(quality.orphan_orderitems_orders)
orphan_orderitems_products = _on_tables(quality.orphan_orderitems_products)
orders_without_payment = _on_tables(quality.orders_without_payment)
duplicate_payment_order_ids = _on_tables(quality.duplicate_payment_order_ids)
refund_total_mismatches = _on_tables(quality.refund_total_mismatches)
refunds_exceeding_amount_paid = _on_tables(quality.refunds_exceeding_amount_paid)
duplicate_customer_emails = _on_tables(quality.duplicate_customer_emails)
validation_suite = _on_tables(quality.validation_suite)
not_null_violations = _on_tables(quality.not_null_violations)
check_violations = _on_tables(quality.check_violations)
unique_violations = _on_tables(quality.unique_violations)
foreign_key_violations = _on_tables(quality.foreign_key_violations)
constraint_quarantine = loading.constraint_quarantine
ingest_raw_tables = loading.ingest_raw_tables
report_run = report_run_plan.report_run


# Order, promotion, payment and refund rules ---------------------------------------------------

sellable_products = _on_tables(pricing.sellable_products)
line_amount_mismatches = _on_tables(pricing.line_amount_mismatches)
promotion_status_as_of = _on_tables(pricing.promotion_status_as_of)
eligible_promotions = _on_tables(pricing.eligible_promotions)
promotion_discount_quotes = _on_tables(pricing.promotion_discount_quotes)
applied_discount_recompute = _on_tables(pricing.applied_discount_recompute)
order_total_mismatches = _on_tables(pricing.order_total_mismatches)
payment_amount_mismatches = _on_tables(pricing.payment_amount_mismatches)
returnable_orders = _on_tables(pricing.returnable_orders)
refund_item_mismatches = _on_tables(pricing.refund_item_mismatches)
refund_header_recompute = _on_tables(pricing.refund_header_recompute)

# Analytics -----------------------------------------------------------------------------------

store_scorecard = _on_tables(analytics.store_scorecard)
customer_360 = _on_tables(analytics.customer_360)
monthly_store_revenue = _on_tables(analytics.monthly_store_revenue)
customer_cohort_retention = _on_tables(analytics.customer_cohort_retention)
promotion_lift_by_store = _on_tables(analytics.promotion_lift_by_store)
refund_reconciliation_by_store = _on_tables(analytics.refund_reconciliation_by_store)
sales_rollup = _on_tables(analytics.sales_rollup)
top_products_per_store = _on_tables(analytics.top_products_per_store)
customer_rfm_scores = _on_tables(analytics.customer_rfm_scores)
basket_size_distribution = _on_tables(analytics.basket_size_distribution)
frequent_product_pairs = _on_tables(analytics.frequent_product_pairs)
return_reason_by_category = _on_tables(analytics.return_reason_by_category)
payment_method_mix = _on_tables(analytics.payment_method_mix)
repeat_purchase_interval = _on_tables(analytics.repeat_purchase_interval)
payment_latency_by_method = _on_tables(analytics.payment_latency_by_method)
promotion_co_usage = _on_tables(analytics.promotion_co_usage)
late_return_requests = _on_tables(analytics.late_return_requests)
store_customer_concentration = _on_tables(analytics.store_customer_concentration)
price_drift_by_product = _on_tables(analytics.price_drift_by_product)

# Identity, graph and approximate aggregates ----------------------------------------------------

customer_email_dedup = _on_tables(graph.customer_email_dedup)
customer_identity_resolution = _on_tables(graph.customer_identity_resolution)
store_customer_rank = _on_tables(graph.store_customer_rank)

# Sampling and keys ----------------------------------------------------------------------------

sample_returnable_orders = _on_tables(sampling.sample_returnable_orders)
sample_lines_per_product = _on_tables(sampling.sample_lines_per_product)
weighted_label = _on_tables(sampling.weighted_label)
random_timestamp = _on_tables(sampling.random_timestamp)
skewed_key_assignment = _on_tables(sampling.skewed_key_assignment)
assign_surrogate_keys = _on_tables(sampling.assign_surrogate_keys)

# Streaming ------------------------------------------------------------------------------------

order_line_fact_build = fact.order_line_fact_build


# Models ---------------------------------------------------------------------------------------

kmeans_customer_segments = _on_tables(models.kmeans_customer_segments)
return_risk_model = _on_tables(models.return_risk_model)
customer_churn_model = _on_tables(models.customer_churn_model)
category_demand_forecast = _on_tables(models.category_demand_forecast)
customer_value_forecast = _on_tables(models.customer_value_forecast)

# Further checks of the shop's rules -----------------------------------------------------------

cancelled_order_payments = _on_tables(pricing.cancelled_order_payments)
promotion_eligibility_gaps = _on_tables(pricing.promotion_eligibility_gaps)
refund_cap_exposure = _on_tables(analytics.refund_cap_exposure)
promotion_incremental_margin = _on_tables(campaigns.promotion_incremental_margin)
merge_customer_accounts = accounts.merge_customer_accounts
refund_latency_by_store = _on_tables(refunds.refund_latency_by_store)
payment_refund_mismatches = _on_tables(refunds.payment_refund_mismatches)
over_returned_lines = _on_tables(refunds.over_returned_lines)
store_settlement_statement = _on_tables(settlement.store_settlement_statement)
sql_table_catalog = _on_tables(catalog.sql_table_catalog)
