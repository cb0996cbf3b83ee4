"""Reference SQL (DuckDB) for the reports on buying behaviour and margins."""

from __future__ import annotations

from storewright.plans.silver_sql import with_histories

CUSTOMER_RETENTION_SQL = with_histories(["orders"], """
SELECT f.cohort_month, o.order_month, count(*) AS customers, any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retention
FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM placed) o
JOIN first_month f USING (customer_id) JOIN (SELECT cohort_month, count(*) AS n FROM first_month GROUP BY 1) s USING (cohort_month)
GROUP BY 1, 2""", """placed AS (SELECT * FROM silver_orders WHERE is_active AND customer_id IS NOT NULL AND order_date IS NOT NULL),
first_month AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM placed GROUP BY 1)""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_histories(["order_items"], """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5""", """held AS (SELECT DISTINCT order_id, product_id FROM silver_order_items
  WHERE is_active AND order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)""")

SUPPLIER_MARGINS_SQL = with_histories(["orders", "order_items", "product_suppliers"], """
SELECT p.supplier_id, p.product_id,
       CAST(coalesce(sum(quantity) FILTER (costed), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2)) * quantity) FILTER (costed), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(CAST(supply_price AS DECIMAL(18,2)) * quantity) FILTER (costed), 0) AS DOUBLE) AS supply_cost,
       CAST(coalesce(sum((CAST(price AS DECIMAL(18,2)) - CAST(supply_price AS DECIMAL(18,2))) * quantity) FILTER (costed), 0) AS DOUBLE) AS margin,
       count(sale) FILTER (NOT costed) AS uncosted_sales
FROM (SELECT DISTINCT supplier_id, product_id FROM silver_product_suppliers) p
LEFT JOIN (
  SELECT 1 AS sale, q.supplier_id, s.product_id, s.quantity, s.price, v.supply_price,
         s.quantity IS NOT NULL AND s.price IS NOT NULL AND v.supply_price IS NOT NULL AS costed
  FROM sales s JOIN (SELECT DISTINCT supplier_id, product_id FROM silver_product_suppliers) q USING (product_id)
  LEFT JOIN silver_product_suppliers v ON v.supplier_id = q.supplier_id AND v.product_id = s.product_id
   AND v.effective_start_date <= s.day_end AND (v.effective_end_date IS NULL OR v.effective_end_date > s.day_end)
) x ON x.supplier_id = p.supplier_id AND x.product_id = p.product_id
GROUP BY 1, 2""", """sales AS (SELECT i.*, CAST(o.order_date + 1 AS TIMESTAMP) AS day_end
  FROM silver_order_items i JOIN silver_orders o USING (order_id) WHERE i.is_active AND o.is_active)""")

CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE mails AS (
    SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email
    FROM shop_customers WHERE customer_id IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM mails a JOIN mails b ON a.email = b.email AND a.email <> ''
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM mails
    UNION
    SELECT r.customer_id, p.b FROM reached r JOIN pairs p ON r.other = p.a
)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY customer_id
"""
