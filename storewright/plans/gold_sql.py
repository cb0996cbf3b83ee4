"""Reference SQL (DuckDB dialect) for the gold marts and the sales reports.

Each statement joins raw rows the way the mart is defined (no
pre-aggregation), over the histories and lookups of ``silver_sql``.
"""

from __future__ import annotations

from storewright.plans.silver_sql import LOOKUP_CTES, with_histories

AMOUNT = "CAST(i.price AS DECIMAL(18,2)) * i.quantity"


def _lines(current_items: bool, orders_filter: str = "o.is_active", items_filter: str | None = None) -> str:
    item_cond = items_filter or ("i.is_active" if current_items else "TRUE")
    return f"""sale_lines AS (
  SELECT o.order_date, o.customer_id, i.product_id, i.quantity, {AMOUNT} AS amount,
         p.name AS product_name, p.category_id, c.name AS category_name
  FROM silver_order_items i
  JOIN silver_orders o ON i.order_id = o.order_id
  JOIN silver_products p ON i.product_id = p.product_id
  JOIN silver_categories c ON p.category_id = c.category_id
  WHERE {orders_filter} AND {item_cond})"""


SALES_BODY = """SELECT order_date, category_id, category_name, product_id, product_name,
  CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM sale_lines GROUP BY ALL"""

_SALES_TABLES = ["orders", "order_items"]

SALES_SUMMARY_SQL = with_histories(_SALES_TABLES, SALES_BODY, LOOKUP_CTES + ",\n" + _lines(False))
SALES_SUMMARY_CURRENT_SQL = with_histories(_SALES_TABLES, SALES_BODY, LOOKUP_CTES + ",\n" + _lines(True))

_T = "TIMESTAMP '2025-04-01 00:00:00'"
_VALID_O = f"o.effective_start_date <= {_T} AND (o.effective_end_date IS NULL OR o.effective_end_date > {_T})"
_VALID_I = f"i.effective_start_date <= {_T} AND (i.effective_end_date IS NULL OR i.effective_end_date > {_T})"
SALES_SUMMARY_AS_OF_SQL = with_histories(
    _SALES_TABLES, SALES_BODY, LOOKUP_CTES + ",\n" + _lines(False, _VALID_O, _VALID_I)
)

MONTHLY_CATEGORY_SALES_SQL = with_histories(
    _SALES_TABLES,
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_id, category_name,
  CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM sale_lines GROUP BY ALL""",
    LOOKUP_CTES + ",\n" + _lines(False),
)

TOP_PRODUCTS_BY_CATEGORY_SQL = with_histories(
    _SALES_TABLES,
    """SELECT category_id, category_name, CAST(product_rank AS INTEGER) AS product_rank, product_id, product_name,
  CAST(round(rev, 2) AS DOUBLE) AS revenue
FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id, category_name
                               ORDER BY rev DESC NULLS LAST, product_id ASC NULLS LAST) AS product_rank
  FROM (SELECT category_id, category_name, product_id, product_name, sum(amount) AS rev
        FROM sale_lines GROUP BY ALL))
WHERE product_rank <= 3""",
    LOOKUP_CTES + ",\n" + _lines(True),
)


def _engagement(current: bool) -> str:
    o_cond = " AND o.is_active" if current else ""
    i_cond = " AND i.is_active" if current else ""
    return with_histories(
        ["customers", "orders", "order_items"],
        f"""SELECT c.customer_id, c.name AS customer_name,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
  CAST(round(sum({AMOUNT}), 2) AS DOUBLE) AS total_spent,
  CAST(max(o.order_date) AS TIMESTAMP) AS last_order_date,
  CAST(date_diff('day', max(o.order_date), DATE '2025-07-02') AS BIGINT) AS days_since_last_order,
  CAST(sum({AMOUNT}) AS DOUBLE) / nullif(count(DISTINCT o.order_id), 0) AS avg_order_value
FROM silver_customers c
LEFT JOIN silver_orders o ON c.customer_id = o.customer_id{o_cond}
LEFT JOIN silver_order_items i ON o.order_id = i.order_id{i_cond}
WHERE c.is_active
GROUP BY c.customer_id, c.name""",
    )


CUSTOMER_ENGAGEMENT_SQL = _engagement(False)
CUSTOMER_ENGAGEMENT_CURRENT_SQL = _engagement(True)


def _performance(current: bool) -> str:
    w = "WHERE is_active" if current else ""
    b_cond = " AND b.is_active" if current else ""
    return with_histories(
        ["order_items", "product_suppliers", "customer_reviews"],
        f"""SELECT p.product_id, p.name AS product_name, p.category_id, c.name AS category_name,
  b.supplier_id, s.supplier_name,
  CAST(coalesce(it.units, 0) AS BIGINT) AS total_units_sold,
  coalesce(CAST(round(it.revenue, 2) AS DOUBLE), 0) AS total_revenue,
  coalesce(round(rv.avg_rating, 1), 0) AS avg_rating,
  CAST(coalesce(rv.texts, 0) AS BIGINT) AS total_reviews
FROM silver_products p
LEFT JOIN silver_categories c ON p.category_id = c.category_id
LEFT JOIN silver_product_suppliers b ON p.product_id = b.product_id{b_cond}
LEFT JOIN silver_suppliers s ON b.supplier_id = s.supplier_id
LEFT JOIN (SELECT product_id, sum(quantity) AS units, sum(CAST(price AS DECIMAL(18,2)) * quantity) AS revenue
           FROM silver_order_items {w} GROUP BY product_id) it ON p.product_id = it.product_id
LEFT JOIN (SELECT product_id, avg(rating) AS avg_rating, count(review_text) AS texts
           FROM silver_customer_reviews {w} GROUP BY product_id) rv ON p.product_id = rv.product_id
WHERE NOT p.is_quarantined""",
        LOOKUP_CTES,
    )


PRODUCT_PERFORMANCE_SQL = _performance(False)
PRODUCT_PERFORMANCE_CURRENT_SQL = _performance(True)


def _suppliers(current: bool) -> str:
    i_cond = " AND i.is_active" if current else ""
    b_where = "WHERE b.is_active" if current else ""
    return with_histories(
        ["order_items", "product_suppliers"],
        f"""SELECT s.supplier_id, s.supplier_name,
  CAST(coalesce(t.products, 0) AS BIGINT) AS total_products_supplied,
  CAST(coalesce(t.units, 0) AS BIGINT) AS total_units_sold,
  coalesce(CAST(round(t.revenue, 2) AS DOUBLE), 0) AS total_revenue
FROM silver_suppliers s
LEFT JOIN (
  SELECT b.supplier_id, count(DISTINCT b.product_id) AS products, sum(i.quantity) AS units,
         sum({AMOUNT}) AS revenue
  FROM silver_product_suppliers b
  LEFT JOIN silver_order_items i ON b.product_id = i.product_id{i_cond}
  {b_where}
  GROUP BY b.supplier_id) t ON s.supplier_id = t.supplier_id
WHERE NOT s.is_quarantined""",
        LOOKUP_CTES,
    )


SUPPLIER_ANALYSIS_SQL = _suppliers(False)
SUPPLIER_ANALYSIS_CURRENT_SQL = _suppliers(True)


def _reviews(current: bool) -> str:
    r_cond = " AND r.is_active" if current else ""
    return with_histories(
        ["customer_reviews"],
        f"""SELECT p.product_id, p.name AS product_name,
  round(avg(r.rating), 1) AS avg_rating,
  CAST(count(r.review_text) AS BIGINT) AS total_reviews,
  CAST(count(CASE WHEN r.rating >= 4 THEN 1 END) AS BIGINT) AS positive_reviews,
  CAST(count(CASE WHEN r.rating <= 2 THEN 1 END) AS BIGINT) AS negative_reviews
FROM silver_products p
LEFT JOIN silver_customer_reviews r ON p.product_id = r.product_id{r_cond}
WHERE NOT p.is_quarantined
GROUP BY p.product_id, p.name""",
        LOOKUP_CTES,
    )


CUSTOMER_REVIEWS_SUMMARY_SQL = _reviews(False)
CUSTOMER_REVIEWS_SUMMARY_CURRENT_SQL = _reviews(True)

# Rows of each of the five marts in their default form.
DAILY_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("sales_summary", SALES_SUMMARY_SQL),
        ("customer_engagement", CUSTOMER_ENGAGEMENT_SQL),
        ("product_performance", PRODUCT_PERFORMANCE_SQL),
        ("supplier_analysis", SUPPLIER_ANALYSIS_SQL),
        ("customer_reviews_summary", CUSTOMER_REVIEWS_SUMMARY_SQL),
    )
)
