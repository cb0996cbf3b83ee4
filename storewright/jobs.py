"""Runnable jobs over one landing export.

Each job takes a Spark session and the folder of a landing export (one
Parquet dataset per landed table: ``shop_<table>``, ``review_feed``,
``load_config``, ``load_audit``) and returns a DataFrame.  Dates that fix a
run (the day reported on, the instant of a point-in-time view) are keyword
parameters with the values of the daily run this export was cut for.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewright.functions.files import archive_parts, batch_date_of
from storewright.functions.times import parse_instant, parse_instant_date
from storewright.operators.history import current, valid_at
from storewright.plans import buyers, control, forecast, gold, identities, ingest, insights, payloads, reports, warehouse
from storewright.plans.silver import Silver, bronze_for, history, history_source, lookup
from storewright.session import new_work_dir, use_utc
from storewright.sinks.clustered import write_clustered
from storewright.sinks.landing import append_rows, land_json, read_landed_json, read_snapshots
from storewright.sinks.store import TableStore
from storewright.sources import catalogue
from storewright.sources.database import ExportedTables
from storewright.sources.landed import (
    LOAD_AUDIT_SCHEMA,
    bronze_extract,
    read_extract,
    read_load_audit,
    read_load_config,
    read_review_feed,
    with_batch_time,
)
from storewright.sources.reviews import decode_payloads
from storewright.specs import CHANGE_COLUMN, EXTRACT_SCHEMAS, HISTORIES, LOOKUP_REQUIRED, REVIEW_FIELDS, REVIEW_SCHEMA

# The daily run this export was cut for, and the reporting instants used by
# its point-in-time views.
RUN_DATE = "2025-07-02"
RUN_AT = "2025-07-02 05:00:00"
AS_OF_INSTANT = "2025-04-01 00:00:00"
MERGE_DAY = "2025-06-30"
REVIEW_DAY = "2025-06-30"
EXTRACT_SINCE = "2025-06-01 00:00:00"
CONTINUED_RUNS = ("2025-06-28 05:00:00", "2025-06-29 05:00:00", "2025-06-29 17:00:00", "2025-07-02 05:00:00")
LEARNT_UNTIL = "2025-06-16"
FORECAST_DAYS = 14
LATE_BATCHES = ("2025-05-10", "2025-05-11", "2025-05-12")

HISTORY_TABLES = ("customers", "orders", "order_items", "product_suppliers", "customer_reviews")
LOOKUP_TABLES = ("categories", "products", "suppliers")
CHANGE_TABLES = ("customers", "orders", "order_items", "product_suppliers")


def _silver(spark: SparkSession, root: str) -> Silver:
    use_utc(spark)
    return Silver(spark, root)


# ---------------------------------------------------------------- silver

def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history(spark, root, "customers")


def silver_customers_null_safe(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history(spark, root, "customers", null_safe=True)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history(spark, root, "orders")


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history(spark, root, "order_items")


def silver_product_suppliers(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history(spark, root, "product_suppliers")


def silver_customer_reviews(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return history(spark, root, "customer_reviews")


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lookup(spark, root, "categories")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lookup(spark, root, "products")


def silver_suppliers(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lookup(spark, root, "suppliers")


def customers_as_of(spark: SparkSession, root: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    s = _silver(spark, root)
    return valid_at(s.customers, instant).select(
        "customer_id", "name", "email", "is_quarantined", "effective_start_date"
    )


# ---------------------------------------------------------------- gold

def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.sales_summary(s.orders, s.order_items, s.products, s.categories)


def sales_summary_current(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.sales_summary(s.orders, s.order_items, s.products, s.categories, current_only=True)


def sales_summary_as_of(spark: SparkSession, root: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    s = _silver(spark, root)
    return gold.sales_summary_as_of(s.orders, s.order_items, s.products, s.categories, instant)


def customer_engagement(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    s = _silver(spark, root)
    return gold.customer_engagement(s.customers, s.orders, s.order_items, as_of)


def customer_engagement_current(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    s = _silver(spark, root)
    return gold.customer_engagement(s.customers, s.orders, s.order_items, as_of, current_only=True)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.product_performance(
        s.products, s.categories, s.product_suppliers, s.suppliers, s.order_items, s.customer_reviews
    )


def product_performance_current(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.product_performance(
        s.products, s.categories, s.product_suppliers, s.suppliers, s.order_items, s.customer_reviews,
        current_only=True,
    )


def supplier_analysis(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.supplier_analysis(s.suppliers, s.product_suppliers, s.order_items)


def supplier_analysis_current(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.supplier_analysis(s.suppliers, s.product_suppliers, s.order_items, current_only=True)


def customer_reviews_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.customer_reviews_summary(s.products, s.customer_reviews)


def customer_reviews_summary_current(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return gold.customer_reviews_summary(s.products, s.customer_reviews, current_only=True)


# ---------------------------------------------------------------- sales reports

def _sale_lines(s: Silver, current_only: bool = False) -> DataFrame:
    items = current(s.order_items) if current_only else s.order_items
    return gold.sales_lines(current(s.orders), items, s.products, s.categories)


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_category_sales(_sale_lines(_silver(spark, root)))


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_by_category(_sale_lines(_silver(spark, root), current_only=True))


def rolling_category_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Each category's distinct buyers over the last day, week and four weeks, from stored daily buyers."""
    store = _fresh_store(spark, "buyers")
    store.replace("daily_buyers", buyers.daily_buyers(_sale_lines(_silver(spark, root), current_only=True)))
    return buyers.rolling_buyers(store.read("daily_buyers", buyers.DAILY_BUYERS))


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_unique_customers(_sale_lines(_silver(spark, root)))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.approx_order_value_quantiles(s.orders, s.order_items)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_top_products(_silver(spark, root).order_items)


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.order_total_mismatch(s.orders, s.order_items)


def order_change_log(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_change_log(_silver(spark, root).orders)


def supply_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.supply_price_changes(_silver(spark, root).product_suppliers)


# ---------------------------------------------------------------- quality

def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.orphan_order_items(s.order_items, s.orders, s.products)


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.orphan_orders(s.orders, s.customers)


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.unsold_products(s.products, s.order_items)


def unsupplied_products(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.unsupplied_products(s.products, s.product_suppliers, s.suppliers)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    tables = {"customers": (current(s.customers), HISTORIES["customers"].required)}
    for t in ("products", "categories", "suppliers"):
        tables[t] = (s.lookup(t), LOOKUP_REQUIRED[t])
    return reports.quarantine_report(tables)


def history_consistency(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return reports.history_consistency({t: (s.history(t), HISTORIES[t].keys) for t in HISTORY_TABLES})


def parse_change_times(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    orders = read_extract(spark, root, "orders")
    return orders.select(
        "order_id",
        F.col("updated_at").alias("updated_at_text"),
        parse_instant("updated_at").alias("updated_at"),
        parse_instant_date("order_date").alias("order_date"),
    )


def unparseable_change_times(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.change_text_counts(
        {t: (read_extract(spark, root, t), CHANGE_COLUMN[t]) for t in CHANGE_TABLES}
    )


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    landed = {}
    for t in CHANGE_TABLES:
        cols = [f.name for f in EXTRACT_SCHEMAS[t].fields]
        landed[t] = (read_extract(spark, root, t), cols, list(HISTORIES[t].keys))
    return reports.duplicate_rows(landed)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    keys = {"customers": "customer_id", "orders": "order_id", "order_items": "order_item_id"}
    return reports.late_arrivals({t: (read_extract(spark, root, t), k) for t, k in keys.items()})


# ---------------------------------------------------------------- reviews

def decode_review_payloads(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_payloads(read_review_feed(spark, root))


def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.current_reviews(decode_payloads(read_review_feed(spark, root)))


def review_feed_failures(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.review_feed_failures(read_review_feed(spark, root))


def review_payload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields that appear, vanish or change type in what the review services of both shops send."""
    use_utc(spark)
    return payloads.payload_changes({name: read_review_feed(spark, root, name) for name in ("review_feed", "outlet_review_feed")})


# ---------------------------------------------------------------- load control

def load_plan(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    plan = control.load_plan(read_load_config(spark, root), read_load_audit(spark, root))
    bad = control.invalid_identifiers(plan).limit(1).collect()
    if bad:
        raise ValueError(f"config names a table or column that is not a plain identifier: {bad[0].asDict()}")
    return plan


def latest_watermarks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return control.latest_watermarks(read_load_config(spark, root), read_load_audit(spark, root))


def resume_watermarks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return control.resume_watermarks(read_load_config(spark, root), read_load_audit(spark, root))


def load_health(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return control.load_health(read_load_audit(spark, root))


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    landed = {t: read_extract(spark, root, t) for t in CHANGE_TABLES}
    return control.audit_reconciliation(read_load_audit(spark, root), landed)


# ---------------------------------------------------------------- landing

def landing_archive(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    files = None
    for t in ("orders", "customers", "order_items"):
        f = read_extract(spark, root, t).select("source_file")
        files = f if files is None else files.unionByName(f)
    files = files.filter(F.col("source_file").endswith(".json")).distinct()
    parts = archive_parts("source_file")
    return files.select("source_file", *[parts[k].alias(k) for k in ("table_name", "year", "month", "day", "archive_path")])


def refresh_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Rows per bronze table and batch, over every landed batch and review snapshot."""
    use_utc(spark)
    frames = []
    for t in EXTRACT_SCHEMAS:
        b = bronze_extract(read_extract(spark, root, t), t)
        frames.append(b.groupBy(F.lit(t).alias("table_name"), "batch_date").agg(F.count(F.lit(1)).alias("row_count")))
    reviews = decode_payloads(read_review_feed(spark, root))
    frames.append(
        reviews.groupBy(F.lit("customer_reviews").alias("table_name"), F.col("snapshot_date").alias("batch_date")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def name_bronze_tables(spark: SparkSession, root: str, database: str) -> None:
    """Define the eight bronze tables of an export in ``database``; only the review table replaces an earlier definition."""
    use_utc(spark)
    catalogue.create_database(spark, database, new_work_dir(spark, database))
    for t in EXTRACT_SCHEMAS:
        catalogue.define_extract(spark, database, t, f"{root.rstrip('/')}/shop_{t}.parquet", "parquet")
    reviews = new_work_dir(spark, "bronze-reviews")
    decode_payloads(read_review_feed(spark, root)).drop("snapshot_date").write.parquet(reviews)
    catalogue.define_reviews(spark, database, reviews)


def profile_bronze_tables(spark: SparkSession, root: str) -> DataFrame:
    """Name the bronze tables of an export in a database of its own, and profile their columns by name."""
    database = f"bronze_{zlib.crc32(root.encode()):08x}"
    name_bronze_tables(spark, root, database)
    return catalogue.profile(spark, database)


# ---------------------------------------------------------------- warehouse

def _bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: bronze_for(spark, root, t) for t in warehouse.SILVER_ORDER}


def _fresh_store(spark: SparkSession, purpose: str, work: str | None = None) -> TableStore:
    """The store in ``work``, which goes on with what is there, or a new one."""
    return TableStore(spark, work or new_work_dir(spark, purpose))


def order_items_daily_merge(spark: SparkSession, root: str, day: str = MERGE_DAY) -> DataFrame:
    """One day's upsert of order lines into a history built from all earlier batches.

    Builds the history from the batches before ``day`` in a fresh store, then
    applies the batch of ``day`` and returns the versions that run closed or
    opened, read back from its commit.
    """
    use_utc(spark)
    store = _fresh_store(spark, "order-items-merge")
    bronze = read_extract(spark, root, "order_items")
    merge_day = F.lit(day).cast("date")
    first = warehouse.apply_pending(store, "order_items", bronze.filter(F.col("batch_date") < merge_day))
    result = warehouse.apply_pending(store, "order_items", bronze.filter(F.col("batch_date") == merge_day))
    if not result.applied:
        raise ValueError(f"no batch landed on {day}; history holds {len(first.applied)} batches")
    cols = ["action", *warehouse.HISTORIES["order_items"].output_columns]
    return warehouse.touched_versions(store, "order_items", result).select(*cols)


def compact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Store all versions of order lines clustered by order and product; the range of both in each file."""
    use_utc(spark)
    store = _fresh_store(spark, "compact")
    bronze = read_extract(spark, root, "order_items")
    warehouse.apply_pending(store, "order_items", bronze)
    versions = warehouse.read_history(store, "order_items", history_source(bronze, "order_items").schema)
    return write_clustered(store, "order_items_clustered", versions, "order_id", "product_id")


def refresh_silver(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply all pending batches to the eight silver tables in ``work``; rows, active and quarantined rows per table."""
    use_utc(spark)
    store = _fresh_store(spark, "silver", work)
    bronze = _bronze(spark, root)
    warehouse.refresh_silver(store, bronze)
    return warehouse.silver_counts(spark, warehouse.silver_tables(store, bronze))


def daily_refresh(spark: SparkSession, root: str, as_of: str = RUN_DATE, work: str | None = None) -> DataFrame:
    """Bronze, silver and the five gold marts in ``work``; rows per mart.  A run after a stop repeats no applied batch."""
    use_utc(spark)
    store = _fresh_store(spark, "warehouse", work)
    bronze = _bronze(spark, root)
    warehouse.refresh_silver(store, bronze)
    marts = warehouse.refresh_gold(store, warehouse.silver_tables(store, bronze), as_of)
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart"), "row_count")
              for n, df in marts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- ingest

def _instant(text: str) -> dt.datetime:
    """A UTC instant from ``yyyy-MM-dd HH:mm:ss`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _export_source(spark: SparkSession, root: str) -> ExportedTables:
    """The shop database as exported next to the landing data (``shop_<table>``)."""
    return ExportedTables(spark, root, prefix="shop_")


def _extract_batch(spark: SparkSession, df: DataFrame, table: str, change=None) -> DataFrame:
    paths = ingest.LandingPaths.under(new_work_dir(spark, f"extract-{table}"))
    landed = land_json(df, paths.landing, table, _instant(RUN_AT), change=change)
    return spark.read.schema(df.schema).json(landed.path)


def incremental_extract(spark: SparkSession, root: str, since: str = EXTRACT_SINCE) -> DataFrame:
    """Order lines changed strictly after ``since``, landed as one JSON batch and read back."""
    use_utc(spark)
    source = _export_source(spark, root)
    df = source.scan("order_items", "updated_at", _instant(since))
    return _extract_batch(spark, df, "order_items", source.change_time("updated_at"))


def full_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every product row, landed as one JSON batch and read back."""
    use_utc(spark)
    return _extract_batch(spark, _export_source(spark, root).scan("products"), "products")


def _ingest_database(spark: SparkSession, root: str, database: str, paths=None, at=None, **options) -> ingest.IngestRun:
    paths = paths or ingest.LandingPaths.under(new_work_dir(spark, f"ingest-{database}"))
    return ingest.ingest_tables(
        spark,
        read_load_config(spark, root),
        _export_source(spark, root),
        paths,
        at or _instant(RUN_AT),
        database,
        earlier_audit=read_load_audit(spark, root),
        **options,
    )


def ingest_retailer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the day's shop-database extract (failed tables included)."""
    use_utc(spark)
    return _ingest_database(spark, root, "retail").audit


def ingest_supplier_tables(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the day's supplier-database extract (failed tables included)."""
    use_utc(spark)
    return _ingest_database(spark, root, "supply").audit


def ingest_review_feed(spark: SparkSession, root: str, day: str = REVIEW_DAY) -> DataFrame:
    """The review rows landed as the day's snapshot, from the recorded service responses."""
    use_utc(spark)
    paths = ingest.LandingPaths.under(new_work_dir(spark, "ingest-reviews"))
    landed, _ = ingest.ingest_reviews(
        spark, read_review_feed(spark, root), paths, dt.date.fromisoformat(day), _instant(RUN_AT)
    )
    return landed


def _with_snapshots(exported: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Landed review snapshots, and the exported reviews that the snapshot of their day lacks."""
    key = F.coalesce("id", F.to_json(F.struct(*REVIEW_FIELDS))).alias("key")  # a review without an id is known by all of its fields
    known = snapshots.select("snapshot_date", key).distinct()
    return exported.select("*", key).join(known, ["snapshot_date", "key"], "left_anti").drop("key").unionByName(snapshots)


def _with_landed(spark: SparkSession, root: str, landing: str) -> dict[str, DataFrame]:
    """Bronze over the export's landed batches plus the batches and review snapshots that runs have landed."""
    out = {}
    for t in warehouse.SILVER_ORDER:
        df = bronze_for(spark, root, t)
        if t == "customer_reviews":
            df = _with_snapshots(with_batch_time(df, "snapshot_date"), read_snapshots(spark, landing, REVIEW_SCHEMA))
        else:
            new = read_landed_json(spark, landing, t, EXTRACT_SCHEMAS[t]).withColumn("batch_date", batch_date_of("source_file"))
            df = with_batch_time(df).unionByName(new)
        out[t] = df
    return out


def daily_run(
    spark: SparkSession, root: str, run_at: str = RUN_AT, day: str = REVIEW_DAY, work: str | None = None, strict: bool = True
) -> DataFrame:
    """The three ingests, then the warehouse refresh over all landed batches; the day's audit rows.

    ``work`` holds landing area and warehouse; the next day's run continues
    what it finds there.  The run raises at the end when any table failed,
    after the refresh has run over what did land, unless ``strict`` is off.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "daily-run")
    paths = ingest.LandingPaths.under(work)
    at = _instant(run_at)
    retail = _ingest_database(spark, root, "retail", paths, at)
    supply = _ingest_database(spark, root, "supply", paths, at)
    _, reviews = ingest.ingest_reviews(spark, read_review_feed(spark, root), paths, dt.date.fromisoformat(day), at)
    store = TableStore(spark, f"{work.rstrip('/')}/warehouse")
    bronze = _with_landed(spark, root, paths.landing)
    ingest.retry_step(lambda: warehouse.refresh_silver(store, bronze))
    ingest.retry_step(lambda: warehouse.refresh_gold(store, warehouse.silver_tables(store, bronze), run_at[:10]))
    if strict:
        for run in (retail, supply, reviews):
            run.raise_for_failures()
    return retail.audit.unionByName(supply.audit).unionByName(reviews.audit)


def daily_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows of a daily run, those of failed tables included."""
    return daily_run(spark, root, strict=False)


def load_run_log(spark: SparkSession, root: str, day: str = REVIEW_DAY) -> DataFrame:
    """Events that one run of each ingest job appends to their common log, per job and table."""
    use_utc(spark)
    paths = ingest.LandingPaths.under(new_work_dir(spark, "run-log"))
    _ingest_database(spark, root, "retail", paths, log_extracts=True, job="retailer")
    _ingest_database(spark, root, "supply", paths, job="supplier")
    ingest.ingest_reviews(spark, read_review_feed(spark, root), paths, dt.date.fromisoformat(day), _instant(RUN_AT))
    return ingest.run_log_report(spark, paths.run_log)


def _since(audit: list, table: str, run_at: dt.datetime) -> dt.datetime:
    """Where the run at ``run_at`` goes on: just before the last change that earlier runs have extracted."""
    marks = [r.high_watermark for r in audit if r.tablename == table and r.high_watermark and r.load_timestamp.astimezone(dt.timezone.utc) < run_at]
    overlap = dt.timedelta(seconds=control.OVERLAP_SECONDS)
    return max([_instant(control.EPOCH_DEFAULT), *(m.astimezone(dt.timezone.utc) - overlap for m in marks)])


def _versions_by_run(history: DataFrame, runs: list[dt.datetime]) -> list[tuple[int, int, int]]:
    """Versions that each run opened, closed and left active."""
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    counts = []
    for at in map(F.lit, runs):
        counts += [F.count_if(start == at), F.count_if(end == at), F.count_if((start <= at) & (end.isNull() | (end > at)))]
    found = history.agg(*[c.alias(f"n{i}") for i, c in enumerate(counts)]).first()
    return [tuple(found[i : i + 3]) for i in range(0, len(found), 3)]


def continued_daily_runs(
    spark: SparkSession, root: str, runs: tuple[str, ...] = CONTINUED_RUNS, work: str | None = None
) -> DataFrame:
    """Extract what changed since the run before and continue one warehouse, run after run; counts per run and table.

    The runs that the audit in ``work`` has as finished are left out.  One that
    was stopped is repeated; what it has landed and applied already stays.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "continued-runs")
    paths, store, source = ingest.LandingPaths.under(work), TableStore(spark, f"{work}/warehouse"), _export_source(spark, root)
    times = [_instant(r) for r in runs]
    for run_at in times:
        audit = ingest.read_audit(spark, paths).collect()  # one small row for each run and table
        if any(r.load_timestamp.astimezone(dt.timezone.utc) == run_at for r in audit):
            continue
        bronze, rows = {}, []
        for t in CHANGE_TABLES:
            change = source.change_time(CHANGE_COLUMN[t])
            changed = source.scan(t, CHANGE_COLUMN[t], _since(audit, t, run_at)).filter(change <= F.lit(run_at))
            landed = land_json(changed, paths.landing, t, run_at, change=change)
            bronze[t] = read_landed_json(spark, paths.landing, t, EXTRACT_SCHEMAS[t])
            warehouse.apply_pending(store, t, bronze[t])
            rows.append((t, control.INCREMENTAL, landed.rows, run_at, control.SUCCESS, landed.high_watermark))
        for t in warehouse.LOOKUP_TABLES:
            bronze[t] = bronze_for(spark, root, t)
            warehouse.replace_lookup(store, t, bronze[t])
        bronze["customer_reviews"] = bronze_for(spark, root, "customer_reviews").filter(F.col("snapshot_date") <= F.lit(run_at.date()))
        warehouse.apply_pending(store, "customer_reviews", bronze["customer_reviews"])
        warehouse.refresh_gold(store, warehouse.silver_tables(store, bronze), f"{run_at:%Y-%m-%d}")
        append_rows(spark, paths.audit, rows, LOAD_AUDIT_SCHEMA)

    audit, out = ingest.read_audit(spark, paths).collect(), []
    extracted = {(r.load_timestamp.astimezone(dt.timezone.utc), r.tablename): r.record_count for r in audit}
    for t in CHANGE_TABLES:
        schema = history_source(read_landed_json(spark, paths.landing, t, EXTRACT_SCHEMAS[t]), t).schema
        counts = _versions_by_run(warehouse.read_history(store, t, schema), times)
        out += [(at, t, _since(audit, t, at), extracted[at, t], *n) for at, n in zip(times, counts)]
    return spark.createDataFrame(out, (
        "run_at timestamp, tablename string, since timestamp, record_count long, opened_versions long, closed_versions long, active_versions long"
    ))


def _changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that ``after`` has more or less often than ``before``, once for each time, with ``action``."""
    both = before.withColumn("times", F.lit(-1)).unionByName(after.withColumn("times", F.lit(1)))
    changed = both.groupBy(*before.columns).agg(F.sum("times").alias("times")).filter("times != 0")
    action = F.when(F.col("times") > 0, "added").otherwise("removed").alias("action")
    repeats = F.explode(F.array_repeat(action, F.abs("times").cast("int"))).alias("action")
    return changed.select(repeats, *before.columns)


def backfill_order_items(spark: SparkSession, root: str, late: tuple[str, ...] = LATE_BATCHES) -> DataFrame:
    """Apply the order-line batches of the ``late`` days after all others; the versions this removes and adds."""
    use_utc(spark)
    store = _fresh_store(spark, "backfill")
    bronze = read_extract(spark, root, "order_items")
    in_time = ~F.coalesce(F.col("batch_date").cast("string").isin(*late), F.lit(False))
    warehouse.apply_pending(store, "order_items", bronze.filter(in_time))
    schema = history_source(bronze, "order_items").schema
    before = warehouse.read_history(store, "order_items", schema)
    warehouse.apply_pending(store, "order_items", bronze)
    after = warehouse.read_history(store, "order_items", schema)
    return _changed_rows(before, after)


# ---------------------------------------------------------------- insights

def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_retention(_silver(spark, root).orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return insights.products_bought_together(_silver(spark, root).order_items)


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts that belong to the same person by the e-mail addresses in all landed batches."""
    use_utc(spark)
    return identities.same_person(read_extract(spark, root, "customers"))


def supplier_margins(spark: SparkSession, root: str) -> DataFrame:
    s = _silver(spark, root)
    return insights.supplier_margins(s.order_items, s.orders, s.product_suppliers)


def forecast_product_sales(
    spark: SparkSession, root: str, until: str = LEARNT_UNTIL, days: int = FORECAST_DAYS, work: str | None = None
) -> DataFrame:
    """Each product's units for the ``days`` after ``until``, beside those sold; a model that ``work`` already has is used again."""
    s = _silver(spark, root)
    store = TableStore(spark, work or new_work_dir(spark, "forecast"))
    last = dt.date.fromisoformat(until)
    store.replace("daily_units", forecast.daily_units(s.order_items, s.orders))
    units = store.read("daily_units")
    if not forecast.is_trained(store, last):
        forecast.train(store, units, last)
    ahead = forecast.forecast(store, lookup(spark, root, "products"), last + dt.timedelta(1), last + dt.timedelta(days))
    return forecast.with_sold(ahead, units)


# ---------------------------------------------------------------- review model

def review_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out and training metrics of the text-to-rating-class model over the latest review states."""
    from storewright.plans import review_model

    use_utc(spark)
    reviews = reports.current_reviews(decode_payloads(read_review_feed(spark, root)))
    _, metrics = review_model.train_and_evaluate(reviews)
    return metrics


def review_rating_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every current review of both shops with the class its text suggests, and whether its rating disagrees."""
    from storewright.plans import review_model

    use_utc(spark)
    feed = read_review_feed(spark, root).unionByName(read_review_feed(spark, root, "outlet_review_feed"))
    return review_model.score_reviews(reports.current_reviews(decode_payloads(feed)))
