"""Reference SQL (DuckDB dialect) for the quality, change, review and load-control reports."""

from __future__ import annotations

from storewright.plans.silver_sql import (
    BATCH_DATE_SQL,
    DECODED_REVIEWS_SQL,
    LOOKUP_CTES,
    instant_date_sql,
    instant_sql,
    with_histories,
)

BD = BATCH_DATE_SQL.format(c="source_file")

ORDER_CHANGE_LOG_SQL = with_histories(
    ["orders"],
    """SELECT v.order_id, v.effective_end_date AS changed_at,
  v.total_amount AS old_total_amount, w.total_amount AS new_total_amount,
  v.customer_id AS old_customer_id, w.customer_id AS new_customer_id
FROM silver_orders v JOIN silver_orders w
  ON v.order_id = w.order_id AND w.effective_start_date = v.effective_end_date
WHERE v.order_id IS NOT NULL AND v.effective_end_date IS NOT NULL""",
)

SUPPLY_PRICE_CHANGES_SQL = with_histories(
    ["product_suppliers"],
    """SELECT v.supplier_id, v.product_id, v.effective_end_date AS changed_at,
  v.supply_price AS old_price, w.supply_price AS new_price,
  (w.supply_price - v.supply_price) / nullif(v.supply_price, 0) * 100 AS pct_change
FROM silver_product_suppliers v JOIN silver_product_suppliers w
  ON v.supplier_id = w.supplier_id AND v.product_id = w.product_id
 AND w.effective_start_date = v.effective_end_date
WHERE v.effective_end_date IS NOT NULL""",
)

_LINE_TOTALS = """order_totals AS (
  SELECT o.order_id, o.order_date, o.total_amount,
         sum(CAST(i.price AS DECIMAL(18,2)) * i.quantity) AS line_total
  FROM silver_orders o JOIN silver_order_items i ON o.order_id = i.order_id
  WHERE o.is_active AND i.is_active AND o.order_id IS NOT NULL
  GROUP BY o.order_id, o.order_date, o.total_amount)"""

ORDER_TOTAL_MISMATCH_SQL = with_histories(
    ["orders", "order_items"],
    """SELECT order_id, total_amount, CAST(line_total AS DOUBLE) AS line_total,
  CAST(CAST(total_amount AS DECIMAL(18,2)) - line_total AS DOUBLE) AS difference
FROM order_totals
WHERE total_amount IS NOT NULL AND line_total IS NOT NULL
  AND CAST(total_amount AS DECIMAL(18,2)) <> line_total""",
    _LINE_TOTALS,
)

ORPHAN_ORDER_ITEMS_SQL = with_histories(
    ["orders", "order_items"],
    """SELECT order_item_id, order_id, product_id,
  CASE WHEN no_o AND no_p THEN 'both' WHEN no_o THEN 'order' ELSE 'product' END AS missing
FROM (
  SELECT i.order_item_id, i.order_id, i.product_id,
    NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id) AS no_o,
    NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id) AS no_p
  FROM silver_order_items i WHERE i.is_active)
WHERE no_o OR no_p""",
    LOOKUP_CTES,
)

ORPHAN_ORDERS_SQL = with_histories(
    ["customers", "orders"],
    """SELECT o.order_id, o.customer_id, o.order_date FROM silver_orders o
WHERE o.is_active AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)""",
)

UNSOLD_PRODUCTS_SQL = with_histories(
    ["order_items"],
    """SELECT p.product_id, p.name AS product_name, p.category_id FROM silver_products p
WHERE NOT p.is_quarantined
  AND NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.is_active AND i.product_id = p.product_id)""",
    LOOKUP_CTES,
)

UNSUPPLIED_PRODUCTS_SQL = with_histories(
    ["product_suppliers"],
    """SELECT p.product_id, p.name AS product_name,
  (SELECT count(*) FROM silver_product_suppliers b WHERE b.is_active AND b.product_id = p.product_id) AS bridge_rows
FROM silver_products p
WHERE NOT p.is_quarantined
  AND NOT EXISTS (SELECT 1 FROM silver_product_suppliers b JOIN silver_suppliers s ON b.supplier_id = s.supplier_id
                  WHERE b.is_active AND b.product_id = p.product_id)""",
    LOOKUP_CTES,
)

QUARANTINE_REPORT_SQL = with_histories(
    ["customers"],
    """SELECT * FROM (
  SELECT 'customers' AS table_name, 'customer_id' AS missing_column, count(*) FILTER (WHERE customer_id IS NULL) AS row_count FROM silver_customers WHERE is_active
  UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM silver_customers WHERE is_active
  UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM silver_products
  UNION ALL SELECT 'products', 'name', count(*) FILTER (WHERE name IS NULL) FROM silver_products
  UNION ALL SELECT 'categories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM silver_categories
  UNION ALL SELECT 'categories', 'name', count(*) FILTER (WHERE name IS NULL) FROM silver_categories
  UNION ALL SELECT 'suppliers', 'supplier_id', count(*) FILTER (WHERE supplier_id IS NULL) FROM silver_suppliers
  UNION ALL SELECT 'suppliers', 'supplier_name', count(*) FILTER (WHERE supplier_name IS NULL) FROM silver_suppliers)
WHERE row_count > 0""",
    LOOKUP_CTES,
)


def _consistency(table: str, keys: list[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM (SELECT DISTINCT {part} FROM silver_{table} WHERE {present})) AS keys,
  (SELECT count(*) FROM silver_{table} WHERE {present}) AS versions,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM silver_{table} WHERE {present} GROUP BY {part})) AS max_versions,
  (SELECT count(*) FROM (SELECT {part} FROM silver_{table} WHERE {present} AND is_active GROUP BY {part} HAVING count(*) > 1)) AS multi_active_keys,
  (SELECT count(*) FROM silver_{table} WHERE NOT ({present})) AS null_key_rows,
  (SELECT count(*) FROM silver_{table} WHERE (is_active AND effective_end_date IS NOT NULL)
                                          OR (NOT is_active AND effective_end_date IS NULL)) AS open_closed"""


HISTORY_CONSISTENCY_SQL = with_histories(
    ["customers", "orders", "order_items", "product_suppliers", "customer_reviews"],
    "\nUNION ALL\n".join(
        [
            _consistency("customers", ["customer_id"]),
            _consistency("orders", ["order_id"]),
            _consistency("order_items", ["order_item_id"]),
            _consistency("product_suppliers", ["supplier_id", "product_id"]),
            _consistency("customer_reviews", ["id"]),
        ]
    ),
)

PARSE_CHANGE_TIMES_SQL = f"""SELECT order_id, updated_at AS updated_at_text,
  {instant_sql("updated_at")} AS updated_at, {instant_date_sql("order_date")} AS order_date
FROM shop_orders"""


def _unparseable(table: str, col: str) -> str:
    return f"""SELECT '{table}' AS table_name, {BD} AS batch_date, count(*) AS row_count,
  count(*) FILTER (WHERE {col} IS NULL) AS null_times,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {instant_sql(col)} IS NULL) AS unparseable_times
FROM shop_{table} GROUP BY ALL"""


UNPARSEABLE_CHANGE_TIMES_SQL = "\nUNION ALL\n".join(
    [
        _unparseable("customers", "updated_at"),
        _unparseable("orders", "updated_at"),
        _unparseable("order_items", "updated_at"),
        _unparseable("product_suppliers", "last_updated"),
    ]
)


def _duplicates(table: str, cols: list[str], keys: list[str]) -> str:
    c = ", ".join(cols)
    k = ", ".join(keys)
    present = " AND ".join(f"{x} IS NOT NULL" for x in keys)
    return f"""SELECT '{table}' AS table_name, r.batch_date, r.repeated_rows, coalesce(k.conflicting_keys, 0) AS conflicting_keys
FROM (SELECT batch_date, CAST(count(*) - count(DISTINCT ({c})) AS BIGINT) AS repeated_rows
      FROM (SELECT {c}, {BD} AS batch_date FROM shop_{table}) GROUP BY batch_date) r
LEFT JOIN (SELECT batch_date, count(*) AS conflicting_keys FROM (
             SELECT batch_date, {k} FROM (SELECT DISTINCT {c}, {BD} AS batch_date FROM shop_{table})
             WHERE {present} GROUP BY batch_date, {k} HAVING count(*) >= 2) GROUP BY batch_date) k
  ON r.batch_date IS NOT DISTINCT FROM k.batch_date"""


DUPLICATE_SOURCE_ROWS_SQL = "\nUNION ALL\n".join(
    [
        _duplicates("customers", ["customer_id", "name", "email", "updated_at"], ["customer_id"]),
        _duplicates("orders", ["order_id", "customer_id", "order_date", "total_amount", "updated_at"], ["order_id"]),
        _duplicates(
            "order_items",
            ["order_item_id", "order_id", "product_id", "quantity", "price", "updated_at"],
            ["order_item_id"],
        ),
        _duplicates(
            "product_suppliers", ["supplier_id", "product_id", "supply_price", "last_updated"],
            ["supplier_id", "product_id"],
        ),
    ]
)


def _late(table: str, key: str) -> str:
    t = instant_sql("updated_at")
    return f"""SELECT '{table}' AS table_name, {key} AS row_key, source_file, t AS change_time,
  CAST(date_diff('day', greatest(CASE WHEN t < CAST(CAST(t AS DATE) AS TIMESTAMP) + INTERVAL 5 HOUR
                                      THEN CAST(t AS DATE) ELSE CAST(t AS DATE) + 1 END, DATE '2025-01-01'),
                 {BD}) AS BIGINT) AS days_late
FROM (SELECT *, {t} AS t FROM shop_{table}) WHERE t IS NOT NULL"""


LATE_ARRIVALS_SQL = (
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        [_late("customers", "customer_id"), _late("orders", "order_id"), _late("order_items", "order_item_id")]
    )
    + ") WHERE days_late > 0"
)

DECODE_REVIEW_PAYLOADS_SQL = DECODED_REVIEWS_SQL

CURRENT_REVIEWS_SQL = f"""WITH d AS ({DECODED_REVIEWS_SQL}),
seen AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM d WHERE id IS NOT NULL GROUP BY id),
latest AS (
  SELECT d.* FROM d JOIN seen ON d.id = seen.id AND d.snapshot_date = seen.last_seen),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rating DESC NULLS LAST, review_text DESC NULLS LAST) AS rn
                 FROM latest) WHERE rn = 1)
SELECT b.id, b.customer_id, b.product_id, b.rating, b.review_text, {instant_date_sql("b.review_date")} AS review_date,
  s.first_seen, s.last_seen
FROM best b JOIN seen s ON b.id = s.id"""

REVIEW_FEED_FAILURES_SQL = """WITH f AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date, * FROM review_feed),
last AS (SELECT snapshot_date, url, arg_max(status, fetched_at) AS last_status FROM f GROUP BY ALL)
SELECT snapshot_date, count(*) AS responses, count(*) FILTER (WHERE status <> 200) AS failed,
  (SELECT count(*) FROM last l WHERE l.snapshot_date = f.snapshot_date AND l.last_status <> 200) AS unrecovered,
  CAST(coalesce(sum(CASE WHEN status = 200 THEN json_array_length(body) END), 0) AS BIGINT) AS reviews
FROM f GROUP BY snapshot_date"""

_MARKS = """marks AS (
  SELECT tablename, max(high_watermark) AS hw, max(load_timestamp) AS ls
  FROM load_audit WHERE status = 'SUCCESS' GROUP BY tablename)"""

_COUNTED = """cfg AS (
  SELECT *, CASE WHEN lower(coalesce(loadtype, 'full load')) = 'incremental' AND watermark IS NOT NULL AND watermark <> ''
                 THEN 'incremental' ELSE 'full load' END AS load_mode
  FROM load_config WHERE is_active = '1' AND tablename IS NOT NULL AND tablename <> '')"""

_SINCE = (
    "coalesce(m.hw - INTERVAL 1 SECOND, date_trunc('second', m.ls), TIMESTAMPTZ '1900-01-01 00:00:00+00')"
)

LOAD_PLAN_SQL = f"""WITH {_MARKS}, {_COUNTED}
SELECT c.database, c.tablename, c.load_mode,
  CASE WHEN c.load_mode = 'incremental' THEN c.watermark END AS watermark,
  CASE WHEN c.load_mode = 'incremental' THEN {_SINCE} END AS since
FROM cfg c LEFT JOIN marks m ON c.tablename = m.tablename"""

RESUME_WATERMARKS_SQL = f"""WITH {_MARKS}, {_COUNTED}
SELECT c.tablename, {_SINCE} AS since,
  CASE WHEN m.hw IS NOT NULL THEN 'high_watermark' WHEN m.ls IS NOT NULL THEN 'load_timestamp' ELSE 'default' END AS basis
FROM cfg c LEFT JOIN marks m ON c.tablename = m.tablename
WHERE c.load_mode = 'incremental'"""

LATEST_WATERMARKS_SQL = f"""WITH {_MARKS}
SELECT t.tablename, coalesce(date_trunc('second', m.ls), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
FROM (SELECT DISTINCT tablename FROM load_config WHERE tablename IS NOT NULL AND tablename <> '') t
LEFT JOIN marks m ON t.tablename = m.tablename"""

LOAD_HEALTH_SQL = """SELECT tablename,
  count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'SUCCESS') AS failures,
  max(load_timestamp) FILTER (WHERE status = 'SUCCESS') AS last_success,
  CAST(coalesce(sum(record_count) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS rows_loaded
FROM load_audit GROUP BY tablename"""


def _landed_counts(table: str) -> str:
    return f"SELECT '{table}' AS tablename, {BD} AS load_date, count(*) AS landed FROM shop_{table} GROUP BY ALL"


AUDIT_RECONCILIATION_SQL = f"""WITH a AS (
  SELECT tablename, CAST(timezone('UTC', load_timestamp) AS DATE) AS load_date, sum(record_count) AS audited
  FROM load_audit WHERE status = 'SUCCESS' AND tablename IN ('customers', 'orders', 'order_items', 'product_suppliers')
  GROUP BY ALL),
l AS (SELECT * FROM ({" UNION ALL ".join(_landed_counts(t) for t in ("customers", "orders", "order_items", "product_suppliers"))})
      WHERE load_date IS NOT NULL)
SELECT coalesce(a.tablename, l.tablename) AS tablename, coalesce(a.load_date, l.load_date) AS load_date,
  CAST(coalesce(a.audited, 0) AS BIGINT) AS audited, CAST(coalesce(l.landed, 0) AS BIGINT) AS landed,
  CAST(coalesce(a.audited, 0) - coalesce(l.landed, 0) AS BIGINT) AS difference
FROM a FULL OUTER JOIN l ON a.tablename = l.tablename AND a.load_date = l.load_date"""

LANDING_ARCHIVE_SQL = """WITH f AS (
  SELECT DISTINCT source_file FROM (
    SELECT source_file FROM shop_orders UNION ALL SELECT source_file FROM shop_customers
    UNION ALL SELECT source_file FROM shop_order_items)
  WHERE suffix(source_file, '.json')),
p AS (
  SELECT source_file, regexp_extract(source_file, '^(.*)_[^_]*$', 1) AS table_name,
         regexp_extract(regexp_replace(source_file, '\\.json$', ''), '([^_]*)$', 1) AS token
  FROM f)
SELECT source_file, table_name, substr(token, 5, 4) AS year, substr(token, 3, 2) AS month, substr(token, 1, 2) AS day,
  'archive/' || table_name || '/' || substr(token, 5, 4) || '/' || substr(token, 3, 2) || '/' || substr(token, 1, 2)
    || '/' || source_file AS archive_path
FROM p"""


def _bronze_counts(table: str) -> str:
    return f"SELECT '{table}' AS table_name, {BD} AS batch_date, count(*) AS row_count FROM shop_{table} GROUP BY ALL"


REFRESH_BRONZE_SQL = (
    "\nUNION ALL\n".join(
        _bronze_counts(t)
        for t in ("products", "categories", "customers", "orders", "order_items", "suppliers", "product_suppliers")
    )
    + f"\nUNION ALL\nSELECT 'customer_reviews', snapshot_date, count(*) FROM ({DECODED_REVIEWS_SQL}) GROUP BY ALL"
)
