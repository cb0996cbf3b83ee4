"""Every query with reference SQL agrees with it, row for row, on two exports.

``sf0.001`` is a small clean-ish export; ``odd`` is a small copy with extra
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import oracle
from storewright import jobs
from storewright.plans import gold_sql, ingest_sql, insights_sql, reports_sql, silver_sql

CASES = {
    "silver_customers": (jobs.silver_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    "silver_customers_null_safe": (jobs.silver_customers_null_safe, silver_sql.SILVER_CUSTOMERS_NULL_SAFE_SQL),
    "silver_orders": (jobs.silver_orders, silver_sql.SILVER_ORDERS_SQL),
    "silver_order_items": (jobs.silver_order_items, silver_sql.SILVER_ORDER_ITEMS_SQL),
    "silver_product_suppliers": (jobs.silver_product_suppliers, silver_sql.SILVER_PRODUCT_SUPPLIERS_SQL),
    "silver_customer_reviews": (jobs.silver_customer_reviews, silver_sql.SILVER_CUSTOMER_REVIEWS_SQL),
    "silver_categories": (jobs.silver_categories, silver_sql.SILVER_CATEGORIES_SQL),
    "silver_products": (jobs.silver_products, silver_sql.SILVER_PRODUCTS_SQL),
    "silver_suppliers": (jobs.silver_suppliers, silver_sql.SILVER_SUPPLIERS_SQL),
    "customers_as_of": (jobs.customers_as_of, silver_sql.CUSTOMERS_AS_OF_SQL),
    "sales_summary": (jobs.sales_summary, gold_sql.SALES_SUMMARY_SQL),
    "sales_summary_current": (jobs.sales_summary_current, gold_sql.SALES_SUMMARY_CURRENT_SQL),
    "sales_summary_as_of": (jobs.sales_summary_as_of, gold_sql.SALES_SUMMARY_AS_OF_SQL),
    "customer_engagement": (jobs.customer_engagement, gold_sql.CUSTOMER_ENGAGEMENT_SQL),
    "customer_engagement_current": (jobs.customer_engagement_current, gold_sql.CUSTOMER_ENGAGEMENT_CURRENT_SQL),
    "product_performance": (jobs.product_performance, gold_sql.PRODUCT_PERFORMANCE_SQL),
    "product_performance_current": (jobs.product_performance_current, gold_sql.PRODUCT_PERFORMANCE_CURRENT_SQL),
    "supplier_analysis": (jobs.supplier_analysis, gold_sql.SUPPLIER_ANALYSIS_SQL),
    "supplier_analysis_current": (jobs.supplier_analysis_current, gold_sql.SUPPLIER_ANALYSIS_CURRENT_SQL),
    "customer_reviews_summary": (jobs.customer_reviews_summary, gold_sql.CUSTOMER_REVIEWS_SUMMARY_SQL),
    "customer_reviews_summary_current": (
        jobs.customer_reviews_summary_current,
        gold_sql.CUSTOMER_REVIEWS_SUMMARY_CURRENT_SQL,
    ),
    "monthly_category_sales": (jobs.monthly_category_sales, gold_sql.MONTHLY_CATEGORY_SALES_SQL),
    "top_products_by_category": (jobs.top_products_by_category, gold_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "order_change_log": (jobs.order_change_log, reports_sql.ORDER_CHANGE_LOG_SQL),
    "supply_price_changes": (jobs.supply_price_changes, reports_sql.SUPPLY_PRICE_CHANGES_SQL),
    "order_total_mismatch": (jobs.order_total_mismatch, reports_sql.ORDER_TOTAL_MISMATCH_SQL),
    "orphan_order_items": (jobs.orphan_order_items, reports_sql.ORPHAN_ORDER_ITEMS_SQL),
    "orphan_orders": (jobs.orphan_orders, reports_sql.ORPHAN_ORDERS_SQL),
    "unsold_products": (jobs.unsold_products, reports_sql.UNSOLD_PRODUCTS_SQL),
    "unsupplied_products": (jobs.unsupplied_products, reports_sql.UNSUPPLIED_PRODUCTS_SQL),
    "quarantine_report": (jobs.quarantine_report, reports_sql.QUARANTINE_REPORT_SQL),
    "history_consistency": (jobs.history_consistency, reports_sql.HISTORY_CONSISTENCY_SQL),
    "parse_change_times": (jobs.parse_change_times, reports_sql.PARSE_CHANGE_TIMES_SQL),
    "unparseable_change_times": (jobs.unparseable_change_times, reports_sql.UNPARSEABLE_CHANGE_TIMES_SQL),
    "duplicate_source_rows": (jobs.duplicate_source_rows, reports_sql.DUPLICATE_SOURCE_ROWS_SQL),
    "late_arrivals": (jobs.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    "decode_review_payloads": (jobs.decode_review_payloads, reports_sql.DECODE_REVIEW_PAYLOADS_SQL),
    "current_reviews": (jobs.current_reviews, reports_sql.CURRENT_REVIEWS_SQL),
    "review_feed_failures": (jobs.review_feed_failures, reports_sql.REVIEW_FEED_FAILURES_SQL),
    "load_plan": (jobs.load_plan, reports_sql.LOAD_PLAN_SQL),
    "resume_watermarks": (jobs.resume_watermarks, reports_sql.RESUME_WATERMARKS_SQL),
    "latest_watermarks": (jobs.latest_watermarks, reports_sql.LATEST_WATERMARKS_SQL),
    "load_health": (jobs.load_health, reports_sql.LOAD_HEALTH_SQL),
    "audit_reconciliation": (jobs.audit_reconciliation, reports_sql.AUDIT_RECONCILIATION_SQL),
    "landing_archive": (jobs.landing_archive, reports_sql.LANDING_ARCHIVE_SQL),
    "refresh_bronze": (jobs.refresh_bronze, reports_sql.REFRESH_BRONZE_SQL),
    "order_items_daily_merge": (jobs.order_items_daily_merge, silver_sql.ORDER_ITEMS_DAILY_MERGE_SQL),
    "refresh_silver": (jobs.refresh_silver, silver_sql.REFRESH_SILVER_SQL),
    "daily_refresh": (jobs.daily_refresh, gold_sql.DAILY_REFRESH_SQL),
    "incremental_extract": (jobs.incremental_extract, ingest_sql.INCREMENTAL_EXTRACT_SQL),
    "full_extract": (jobs.full_extract, ingest_sql.FULL_EXTRACT_SQL),
    "ingest_retailer_tables": (jobs.ingest_retailer_tables, ingest_sql.INGEST_RETAILER_TABLES_SQL),
    "ingest_supplier_tables": (jobs.ingest_supplier_tables, ingest_sql.INGEST_SUPPLIER_TABLES_SQL),
    "ingest_review_feed": (jobs.ingest_review_feed, ingest_sql.INGEST_REVIEW_FEED_SQL),
    "daily_run": (jobs.daily_run_audit, ingest_sql.DAILY_RUN_SQL),
    "customer_identities": (jobs.customer_identities, insights_sql.CUSTOMER_IDENTITIES_SQL),
    "customer_retention": (jobs.customer_retention, insights_sql.CUSTOMER_RETENTION_SQL),
    "products_bought_together": (jobs.products_bought_together, insights_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "supplier_margins": (jobs.supplier_margins, insights_sql.SUPPLIER_MARGINS_SQL),
}

EXPORTS = ("sf0.001", "odd")


@pytest.mark.parametrize("export", EXPORTS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, export):
    job, sql = CASES[name]
    sf_dir = oracle.export_dir(export)
    problem = oracle.diff(job(spark, sf_dir), sf_dir, sql)
    assert problem is None, f"{name} on {export}: {problem}"
