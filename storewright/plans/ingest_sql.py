"""Reference SQL (DuckDB dialect) for the extracts and ingest runs.

The shop and supplier databases are read as their exported tables
(``shop_<table>``); a table the export lacks fails its load.  Run time
2025-07-02 05:00:00 UTC; review snapshot day 2025-06-30.
"""

from __future__ import annotations

from storewright.plans.reports_sql import _COUNTED, _MARKS, _SINCE
from storewright.plans.silver_sql import instant_sql, strict_bigint_sql

_AT = "TIMESTAMPTZ '2025-07-02 05:00:00+00'"

# Tables of each database and their text time columns that can serve as a watermark.
_DATABASES = {
    "retail": {
        "products": ["updated_at"],
        "categories": ["updated_at"],
        "customers": ["updated_at"],
        "orders": ["order_date", "updated_at"],
        "order_items": ["updated_at"],
    },
    "supply": {
        "suppliers": ["created_at"],
        "product_suppliers": ["last_updated"],
    },
}

INCREMENTAL_EXTRACT_SQL = f"""SELECT order_item_id, order_id, product_id, quantity, price, updated_at
FROM shop_order_items
WHERE {instant_sql('updated_at')} > TIMESTAMP '2025-06-01 00:00:00'"""

FULL_EXTRACT_SQL = "SELECT product_id, name, category_id, price, updated_at FROM shop_products"


def _ingest_sql(database: str) -> str:
    tables = _DATABASES[database]
    sizes = "\n  UNION ALL ".join(f"SELECT '{t}' AS tablename, count(*) AS n FROM shop_{t}" for t in tables)
    changes = "\n  UNION ALL ".join(
        f"SELECT '{t}' AS tablename, '{c}' AS wcol, {instant_sql(c)} AS ct FROM shop_{t}"
        for t, cols in tables.items()
        for c in cols
    )
    columns = "\n  UNION ALL ".join(f"SELECT '{t}' AS tablename, '{c}' AS wcol" for t, cols in tables.items() for c in cols)
    return f"""WITH {_MARKS}, {_COUNTED},
plan AS (
  SELECT c.tablename, c.load_mode, CASE WHEN c.load_mode = 'incremental' THEN c.watermark END AS watermark,
         CASE WHEN c.load_mode = 'incremental' THEN {_SINCE} END AS since
  FROM cfg c LEFT JOIN marks m ON c.tablename = m.tablename WHERE c.database = '{database}'),
sizes AS ({sizes}),
changes AS ({changes}),
cols AS ({columns}),
extracted AS (
  SELECT p.tablename, p.load_mode,
    CASE WHEN p.load_mode = 'incremental' THEN EXISTS (SELECT 1 FROM cols k WHERE k.tablename = p.tablename AND k.wcol = p.watermark)
         ELSE EXISTS (SELECT 1 FROM sizes s WHERE s.tablename = p.tablename) END AS ok,
    CASE WHEN p.load_mode = 'incremental'
         THEN (SELECT count(*) FROM changes x WHERE x.tablename = p.tablename AND x.wcol = p.watermark AND x.ct > p.since)
         ELSE (SELECT max(n) FROM sizes s WHERE s.tablename = p.tablename) END AS n,
    CASE WHEN p.load_mode = 'incremental'
         THEN (SELECT max(ct) FROM changes x WHERE x.tablename = p.tablename AND x.wcol = p.watermark AND x.ct > p.since) END AS hw
  FROM plan p)
SELECT tablename, load_mode AS load_type, CAST(CASE WHEN ok THEN n ELSE 0 END AS BIGINT) AS record_count,
  {_AT} AS load_timestamp, CASE WHEN ok THEN 'SUCCESS' ELSE 'FAILED' END AS status,
  CASE WHEN ok THEN hw END AS high_watermark
FROM extracted"""


INGEST_RETAILER_TABLES_SQL = _ingest_sql("retail")
INGEST_SUPPLIER_TABLES_SQL = _ingest_sql("supply")

INGEST_REVIEW_FEED_SQL = f"""WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn
  FROM review_feed WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2025-06-30')
SELECT json_extract_string(r, '$.id') AS id,
       {strict_bigint_sql("json_extract_string(r, '$.customer_id')")} AS customer_id,
       {strict_bigint_sql("json_extract_string(r, '$.product_id')")} AS product_id,
       {strict_bigint_sql("json_extract_string(r, '$.rating')")} AS rating,
       json_extract_string(r, '$.review_text') AS review_text,
       json_extract_string(r, '$.review_date') AS review_date
FROM (SELECT unnest(CAST(json(body) AS JSON[])) AS r FROM f WHERE rn = 1 AND status = 200)"""

DAILY_RUN_SQL = f"""SELECT * FROM ({INGEST_RETAILER_TABLES_SQL})
UNION ALL
SELECT * FROM ({INGEST_SUPPLIER_TABLES_SQL})
UNION ALL
SELECT 'customer_reviews', 'Full Load', CAST(count(*) AS BIGINT), {_AT}, 'SUCCESS', CAST(NULL AS TIMESTAMP)
FROM ({INGEST_REVIEW_FEED_SQL})"""
