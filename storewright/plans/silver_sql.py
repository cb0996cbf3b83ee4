"""Reference SQL (DuckDB dialect) for the silver tables.

These statements restate the history rule row by row with a recursive CTE
that walks each key's batches in order, the most literal reading of the
rule.  They run over the landed tables registered as views under their own
names (``shop_customers``, ``review_feed``, ...) and serve as an independent
check of the single-pass Spark merge.
"""

from __future__ import annotations

# Landed file names end in _ddMMyyyy.json; that date is the batch date.
BATCH_DATE_SQL = "CAST(try_strptime(regexp_extract({c}, '_([0-9]{{8}})\\.json$', 1), '%d%m%Y') AS DATE)"

# A valid change time: ISO-8601 with 'T', seconds, optional fraction of up to
# nine digits, required offset Z, +hh, +hhmm or +hh:mm.
ISO_INSTANT_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def instant_sql(c: str) -> str:
    """SQL expression: strict parse of an instant string to a UTC timestamp, else NULL."""
    frac = f"CAST(substr(rpad(coalesce(regexp_extract({c}, '\\.([0-9]{{1,9}})', 1), ''), 6, '0'), 1, 6) AS BIGINT)"
    zone = f"regexp_extract({c}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', 1)"
    digits = f"replace({zone}, ':', '')"
    minutes = (
        f"(CASE WHEN {zone} = 'Z' THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({digits}, 2, 2) AS INTEGER) * 60 + "
        f"(CASE WHEN length({digits}) = 5 THEN CAST(substr({digits}, 4, 2) AS INTEGER) ELSE 0 END)) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '{ISO_INSTANT_REGEX}') THEN "
        f"try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds({frac}) - to_minutes({minutes}) END)"
    )


def instant_date_sql(c: str) -> str:
    return f"CAST({instant_sql(c)} AS DATE)"


def strict_bigint_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]{{1,19}}') THEN TRY_CAST({c} AS BIGINT) END)"


# Every status-200 review response, one row per object of its JSON array.
DECODED_REVIEWS_SQL = f"""
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       json_extract_string(r, '$.id') AS id,
       {strict_bigint_sql("json_extract_string(r, '$.customer_id')")} AS customer_id,
       {strict_bigint_sql("json_extract_string(r, '$.product_id')")} AS product_id,
       {strict_bigint_sql("json_extract_string(r, '$.rating')")} AS rating,
       json_extract_string(r, '$.review_text') AS review_text,
       json_extract_string(r, '$.review_date') AS review_date
FROM (SELECT fetched_at, unnest(CAST(json(body) AS JSON[])) AS r FROM review_feed WHERE status = 200)
"""

# Per history table: key, tracked columns, in-batch preference, the typed
# version columns (SQL), the landed columns and the quarantine rule.
HISTORY_TABLES = {
    "customers": dict(
        keys=["customer_id"],
        tracked=["name", "email"],
        prefer=["updated_at", "name", "email"],
        typed={
            "customer_id": "customer_id",
            "name": "name",
            "email": "email",
            "updated_at": instant_sql("updated_at"),
        },
        landed=["customer_id", "name", "email", "updated_at"],
        quarantine="(customer_id IS NULL OR email IS NULL)",
    ),
    "orders": dict(
        keys=["order_id"],
        tracked=["total_amount", "customer_id"],
        prefer=["updated_at", "total_amount", "customer_id"],
        typed={
            "order_id": "order_id",
            "customer_id": "customer_id",
            "order_date": instant_date_sql("order_date"),
            "total_amount": "CAST(total_amount AS DOUBLE)",
            "updated_at": instant_sql("updated_at"),
        },
        landed=["order_id", "customer_id", "order_date", "total_amount", "updated_at"],
        quarantine=None,
    ),
    "order_items": dict(
        keys=["order_item_id"],
        tracked=["quantity", "price"],
        prefer=["updated_at", "quantity", "price"],
        typed={
            "order_item_id": "order_item_id",
            "order_id": "order_id",
            "product_id": "product_id",
            "quantity": "quantity",
            "price": "CAST(price AS DOUBLE)",
            "updated_at": instant_sql("updated_at"),
        },
        landed=["order_item_id", "order_id", "product_id", "quantity", "price", "updated_at"],
        quarantine=None,
    ),
    "product_suppliers": dict(
        keys=["supplier_id", "product_id"],
        tracked=["supply_price"],
        prefer=["last_updated", "supply_price"],
        typed={
            "supplier_id": "supplier_id",
            "product_id": "product_id",
            "supply_price": "CAST(supply_price AS DOUBLE)",
            "last_updated": instant_sql("last_updated"),
        },
        landed=["supplier_id", "product_id", "supply_price", "last_updated"],
        quarantine=None,
    ),
    "customer_reviews": dict(
        keys=["id"],
        tracked=["rating", "review_text"],
        prefer=["rating", "review_text"],
        typed={
            "id": "id",
            "customer_id": "customer_id",
            "product_id": "product_id",
            "rating": "rating",
            "review_text": "review_text",
            "review_date": instant_date_sql("review_date"),
        },
        landed=["id", "customer_id", "product_id", "rating", "review_text", "review_date"],
        quarantine=None,
    ),
}


def history_ctes(
    table: str,
    null_safe: bool = False,
    name: str | None = None,
    before: str | None = None,
    prefix: str | None = None,
) -> str:
    """CTEs ending in ``silver_<table>`` (or ``name``): the history after all batches.

    ``before`` (a date literal) keeps only batches dated before it; ``prefix``
    names the helper CTEs so two histories of one table can share a statement.
    """
    spec = HISTORY_TABLES[table]
    t = prefix or f"h_{table}"
    keys, tracked = spec["keys"], spec["tracked"]
    cols = list(spec["typed"])
    if table == "customer_reviews":
        src = f"SELECT DISTINCT {', '.join(spec['landed'])}, snapshot_date AS batch_date FROM ({DECODED_REVIEWS_SQL})"
    else:
        bd = BATCH_DATE_SQL.format(c="source_file")
        src = f"SELECT DISTINCT {', '.join(spec['landed'])}, source_file, {bd} AS batch_date FROM shop_{table}"
    if before:
        src = f"SELECT * FROM ({src}) WHERE batch_date < DATE '{before}'"
    typed = ", ".join(f"{expr} AS {c}" for c, expr in spec["typed"].items())
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(keys)
    # The stated preference first, then the remaining columns, so a pick is always deterministic.
    rank_cols = list(spec["prefer"]) + [c for c in cols if c not in spec["prefer"]]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rank_cols)
    on = " AND ".join(f"s.{k} = w.{k}" for k in keys)
    if null_safe:
        differs = " OR ".join(f"w.cur_{c} IS DISTINCT FROM s.{c}" for c in tracked)
    else:
        differs = "coalesce(" + " OR ".join(f"w.cur_{c} <> s.{c}" for c in tracked) + ", false)"
    cur_base = ", ".join(f"{c} AS cur_{c}" for c in tracked)
    cur_step = ", ".join(f"CASE WHEN {differs} THEN s.{c} ELSE w.cur_{c} END" for c in tracked)
    col_list = ", ".join(cols)
    flag = f", {spec['quarantine']} AS is_quarantined" if spec["quarantine"] else ""
    out = name or f"silver_{table}"
    return f"""
{t}_src AS ({src}),
{t}_typed AS (SELECT {typed}, batch_date, CAST(batch_date AS TIMESTAMP) + INTERVAL 5 HOUR AS apply_at FROM {t}_src),
{t}_picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}, batch_date ORDER BY {order}) AS rn
    FROM {t}_typed WHERE {present}) WHERE rn = 1),
{t}_seq AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY batch_date) AS n FROM {t}_picked),
{t}_walk AS (
  SELECT {part}, n, {cur_base}, true AS opens FROM {t}_seq WHERE n = 1
  UNION ALL
  SELECT {', '.join('s.' + k for k in keys)}, s.n, {cur_step}, {differs}
  FROM {t}_walk w JOIN {t}_seq s ON {on} AND s.n = w.n + 1),
{t}_opened AS (
  SELECT s.* FROM {t}_seq s JOIN {t}_walk w USING ({part}, n) WHERE w.opens),
{t}_versions AS (
  SELECT {col_list}, apply_at AS effective_start_date,
         lead(apply_at) OVER (PARTITION BY {part} ORDER BY n) AS effective_end_date
  FROM {t}_opened
  UNION ALL
  SELECT {col_list}, apply_at, CAST(NULL AS TIMESTAMP) FROM {t}_typed WHERE NOT ({present})),
{out} AS (
  SELECT {col_list}{flag}, effective_start_date, effective_end_date,
         effective_end_date IS NULL AS is_active
  FROM {t}_versions)"""


def with_histories(tables: list[str], body: str, extra: str = "") -> str:
    """A full statement: the needed history CTEs, then lookups and ``body``."""
    ctes = [history_ctes(t) for t in tables]
    all_ctes = ",".join(ctes + ([extra] if extra else []))
    return f"WITH RECURSIVE {all_ctes}\n{body}"


def lookup_sql(table: str, cols: list[str], money: list[str], required: list[str]) -> str:
    """Rows of the latest full extract, money as double, plus the quarantine flag."""
    bd = BATCH_DATE_SQL.format(c="source_file")
    sel = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c in money else c for c in cols)
    flag = " OR ".join(f"{c} IS NULL" for c in required)
    return (
        f"SELECT {sel}, ({flag}) AS is_quarantined FROM shop_{table} "
        f"WHERE {bd} = (SELECT max({bd}) FROM shop_{table})"
    )


SILVER_CATEGORIES_SQL = lookup_sql("categories", ["category_id", "name", "updated_at"], [], ["category_id", "name"])
SILVER_PRODUCTS_SQL = lookup_sql(
    "products", ["product_id", "name", "category_id", "price", "updated_at"], ["price"], ["product_id", "name"]
)
SILVER_SUPPLIERS_SQL = lookup_sql(
    "suppliers",
    ["supplier_id", "supplier_name", "contact_name", "phone", "email", "address", "city", "country", "created_at"],
    [],
    ["supplier_id", "supplier_name"],
)

LOOKUP_CTES = (
    f"silver_categories AS ({SILVER_CATEGORIES_SQL}),\n"
    f"silver_products AS ({SILVER_PRODUCTS_SQL}),\n"
    f"silver_suppliers AS ({SILVER_SUPPLIERS_SQL})"
)

SILVER_CUSTOMERS_SQL = with_histories(["customers"], "SELECT * FROM silver_customers")
SILVER_CUSTOMERS_NULL_SAFE_SQL = (
    f"WITH RECURSIVE {history_ctes('customers', null_safe=True)}\nSELECT * FROM silver_customers"
)
SILVER_ORDERS_SQL = with_histories(["orders"], "SELECT * FROM silver_orders")
SILVER_ORDER_ITEMS_SQL = with_histories(["order_items"], "SELECT * FROM silver_order_items")
SILVER_PRODUCT_SUPPLIERS_SQL = with_histories(["product_suppliers"], "SELECT * FROM silver_product_suppliers")
SILVER_CUSTOMER_REVIEWS_SQL = with_histories(["customer_reviews"], "SELECT * FROM silver_customer_reviews")

CUSTOMERS_AS_OF_SQL = with_histories(
    ["customers"],
    "SELECT customer_id, name, email, is_quarantined, effective_start_date FROM silver_customers "
    "WHERE effective_start_date <= TIMESTAMP '2025-04-01 00:00:00' "
    "AND (effective_end_date IS NULL OR effective_end_date > TIMESTAMP '2025-04-01 00:00:00')",
)

# One day's merge of order lines: the history through that day's batch; the
# versions whose validity ends at the day's apply time were closed by it,
# those starting then were opened by it.
_MERGE_AT = "TIMESTAMP '2025-06-30 05:00:00'"
_ITEM_COLS = "order_item_id, order_id, product_id, quantity, price, updated_at, effective_start_date, effective_end_date, is_active"
ORDER_ITEMS_DAILY_MERGE_SQL = f"""WITH RECURSIVE {history_ctes('order_items', name='merged', before='2025-07-01')}
SELECT 'closed' AS action, {_ITEM_COLS} FROM merged
WHERE effective_end_date = {_MERGE_AT} AND effective_start_date < {_MERGE_AT}
UNION ALL
SELECT 'opened' AS action, {_ITEM_COLS} FROM merged WHERE effective_start_date = {_MERGE_AT}"""


def _silver_count(table: str, has_active: bool, has_flag: bool) -> str:
    active = "count_if(is_active)" if has_active else "CAST(NULL AS BIGINT)"
    flag = "count_if(is_quarantined)" if has_flag else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS total_rows, {active} AS active_rows, "
        f"{flag} AS quarantined_rows FROM silver_{table}"
    )


# Rows, active rows and quarantined rows of the eight silver tables.
REFRESH_SILVER_SQL = with_histories(
    list(HISTORY_TABLES),
    "\nUNION ALL\n".join(
        [_silver_count(t, True, HISTORY_TABLES[t]["quarantine"] is not None) for t in HISTORY_TABLES]
        + [_silver_count(t, False, True) for t in ("categories", "products", "suppliers")]
    ),
    LOOKUP_CTES,
)
