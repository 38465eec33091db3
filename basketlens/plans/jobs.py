"""Batch jobs that write tables: the sales run, its SQL reports, exports, the star
schema load, the pricing cycle and the incremental order load.

Each job writes under an output folder.  When none is given, the folder is
taken under the cluster's shared checkpoint location, named after the job and
the input folder, so a rerun over the same inputs replaces the same tables.
Intermediate tables are read back from where they were written: later steps
start from files instead of recomputing the cleaning.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, geo, periods, pricing, quality, reports, warehouse
from basketlens.plans import quality as quality_plans
from basketlens.plans.inputs import SalesInputs
from basketlens.plans.pricing import PricingInputs
from basketlens.plans.warehouse import StarInputs
from basketlens.session import shared_dir
from basketlens.sources import incremental, readers, schemas, sinks

log = logging.getLogger(__name__)


def output_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return shared_dir(spark, "basketlens", job, tag)


# ---- the sales run ----------------------------------------------------------

SALES_TABLES = ["orders_enriched", "items_clean", "geo_lookup_cache", "monthly_margin", "aov_by_city",
                "top_products"]


def write_sales_tables(spark: SparkSession, data_dir: str, out: str, min_orders: int = 100) -> dict[str, str]:
    """Clean, price, resolve and report; write the six tables under ``out``; return their paths.

    ``items_clean`` also marks one line of each product in an order, for counting orders.
    """
    s = SalesInputs(spark, data_dir)
    paths = {name: f"{out}/{name}" for name in SALES_TABLES}
    cleaned = sinks.set_aside(s.cleaned_orders)
    repeated = sinks.set_aside(cleaning.repeated_items(s.items))
    # a table of its own, whose size shows that it can be broadcast
    scattered = sinks.set_aside(repeated.filter("scattered").select("pk_sales_order_item"))
    rates = cleaned.select("pk_sales_order", "currency", "currency_rate", "created_at")
    priced = cleaning.lines_of_orders(rates, s.items, scattered=scattered)
    # lines of a product lie together in a file, so that the reports shuffle its long key well compressed
    lines = sinks.replace_load(cleaning.mark_order_products(priced).sortWithinPartitions("fk_item", "month"), paths["items_clean"])
    places = geo.geo_waterfall(geo.distinct_postal_keys(cleaned), s.table("gazetteer"), s.table("geocoder_responses"))
    lookup = sinks.replace_load(places, paths["geo_lookup_cache"])
    enriched = sinks.replace_load(geo.enrich_orders(cleaned, lookup), paths["orders_enriched"])
    sinks.replace_load(reports.monthly_margin_detail(lines), paths["monthly_margin"])
    sinks.replace_load(reports.aov_all_orders(enriched, lines), paths["aov_by_city"])
    sinks.replace_load(reports.product_impact(lines, min_orders), paths["top_products"])
    report = quality.cleaning_totals(s.orders, s.items, cleaned, lines, repeated)
    sinks.replace_load(report, f"{out}/_cleaning_report")
    for row in spark.read.parquet(f"{out}/_cleaning_report").collect():
        log.info("cleaning %s = %s", row["metric"], row["value"])
    return paths


def sales_enrichment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shop's batch run; returns one row per written table with its row count."""
    out = output_dir(spark, "sales_enrichment", data_dir, out_dir)
    paths = write_sales_tables(spark, data_dir, out)
    return sinks.table_counts(spark, paths)


def sales_sql_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four reports from the written orders_enriched and items_clean tables; return their row counts."""
    source = output_dir(spark, "sales_enrichment", data_dir, None if out_dir is None else f"{out_dir}/tables")
    written = write_sales_tables(spark, data_dir, source)
    enriched, lines = (spark.read.parquet(written[name]) for name in ("orders_enriched", "items_clean"))
    out = output_dir(spark, "sales_sql_reports", data_dir, out_dir)
    margins = sinks.replace_load(reports.monthly_margin(lines), f"{out}/monthly_margin_sql")
    found = {"aov_by_city_sql": reports.aov_paid_orders(enriched, lines),
             "margin_alert_sql": reports.margin_decline_alert(reports.margin_lag(margins), 3), "top5_products_sql": reports.top_products(lines, 100, 5)}
    for name, report in found.items():
        sinks.replace_load(report, f"{out}/{name}")
    return sinks.table_counts(spark, {name: f"{out}/{name}" for name in ["monthly_margin_sql", *found]}, "report")


def export_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six sales tables as header-bearing CSV folders; return the row-count manifest."""
    out = output_dir(spark, "sales_export", data_dir, out_dir)
    paths = write_sales_tables(spark, data_dir, f"{out}/_parquet")
    tables = {name: spark.read.parquet(p).drop("first_in_order") for name, p in paths.items()}
    return sinks.export_tables(tables, f"{out}/csv", "csv")


def items_clean_replace_load(spark: SparkSession, data_dir: str, staging: str | None = None) -> DataFrame:
    """Replace the staging table with the clean lines and return it as read back."""
    path = staging or output_dir(spark, "items_clean_staging", data_dir)
    loaded = sinks.replace_load(SalesInputs(spark, data_dir).lines, path)
    return loaded.select("pk_sales_order_item", "fk_sales_order", "fk_item", "revenue_eur", "cost_eur", "month")


def sales_csv_cleaning_job(spark: SparkSession, orders_csv: str, items_csv: str, out: str) -> DataFrame:
    """Clean the order and line exports as they arrive, as CSV files with a header line.

    Replaces the tables ``orders_clean`` and ``items_clean`` under ``out``.  The clean lines also
    hold the postal code of their order, null for lines without one.  Returns them.
    """
    orders = readers.read_export(spark, orders_csv, schemas.SALES_ORDER, "csv")
    items = readers.read_export(spark, items_csv, schemas.SALES_ORDER_ITEM, "csv")
    clean = sinks.replace_load(cleaning.clean_orders(orders), f"{out}/orders_clean")
    codes = ["postal_code_clean", "psc_fixed"]
    known = clean.select("pk_sales_order", "currency", "currency_rate", "created_at", *codes)
    lines = sinks.replace_load(cleaning.lines_of_orders(known, items, codes), f"{out}/items_clean")
    return lines.select(
        "pk_sales_order_item", "fk_sales_order", "fk_item", "currency", "price_eur", "revenue_eur", "cost_eur", "month",
        "postal_code_clean", "psc_fixed")


# ---- quarantine -----------------------------------------------------------------

def quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write quarantined and accepted line records separately; return the quarantine."""
    out = output_dir(spark, "line_quarantine", data_dir, out_dir)
    s = SalesInputs(spark, data_dir)
    bad, good = quality.quarantine_bad_lines(sinks.set_aside(quality.with_reason(s.orders, s.items)))
    sinks.replace_load(good, f"{out}/accepted")
    return sinks.replace_load(bad, f"{out}/quarantine")


# ---- the star schema --------------------------------------------------------------

STAR_TABLES = ["dim_date", "dim_product", "dim_address", "dim_geography", "fact_sales"]


def write_fact_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Replace the fact table laid out with one folder per sale month (yyyymm)."""
    by_month = fact.select(*warehouse.FACT_COLUMNS, "sale_month").hint("rebalance", "sale_month")
    return sinks.replace_load(by_month, path, ["sale_month"])


def star_schema_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the shop tables, then write the dimensions and the fact; return row counts."""
    out = output_dir(spark, "star_schema", data_dir, out_dir)
    s = StarInputs(spark, data_dir)
    audits = {"key_violations": quality_plans.key_violations(spark, data_dir),
              "fk_violations": quality_plans.fk_violations(spark, data_dir),
              "check_violations": quality_plans.check_violations(spark, data_dir)}
    for name, df in audits.items():
        found = sinks.replace_load(df, f"{out}/_audit/{name}").count()
        log.info("audit %s: %d findings", name, found)
    paths = {name: f"{out}/{name}" for name in STAR_TABLES}
    sinks.replace_load(s.dates(), paths["dim_date"])
    products = sinks.replace_load(s.products(), paths["dim_product"])
    addresses = sinks.replace_load(s.addresses(), paths["dim_address"])
    geography = sinks.replace_load(s.geography(), paths["dim_geography"])
    fact = warehouse.fact_sales(s.table("order_lines"), s.orders_current(), products, addresses, geography)
    write_fact_by_month(fact, paths["fact_sales"])
    return sinks.table_counts(spark, paths)


def closed_month_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each month's figures after every load; return what loads changed in months that were closed already."""
    out = output_dir(spark, "month_figures", data_dir, out_dir)
    s = SalesInputs(spark, data_dir)
    figures = sinks.replace_load(periods.month_figures(s.table("shop_orders"), s.table("order_lines")), f"{out}/month_figures")
    return periods.closed_month_changes(figures)


def monthly_partitioned_fact(spark: SparkSession, data_dir: str, from_month: str = "2024-01",
                             to_month: str = "2024-03", out_dir: str | None = None) -> DataFrame:
    """Write the fact by sale month and read back only the months in the inclusive range."""
    path = output_dir(spark, "fact_by_month", data_dir, out_dir)
    write_fact_by_month(StarInputs(spark, data_dir).fact(), path)
    lo, hi = (int(m.replace("-", "")) for m in (from_month, to_month))
    back = spark.read.parquet(path).filter(F.col("sale_month").between(lo, hi))
    return back.select("sale_id", "date_id", "order_id", "quantity", "revenue", "margin")


# ---- the pricing cycle ------------------------------------------------------------

def weekly_pricing_job(spark: SparkSession, data_dir: str, as_of=None, cap: float = 0.12, floor: float = 25,
                       top_n: int = 50, drop: float = 0.20, out_dir: str | None = None) -> DataFrame:
    """Recommendations for the products due for review on ``as_of``; writes the cycle's tables."""
    out = output_dir(spark, "pricing_cycle", data_dir, out_dir)
    p = PricingInputs(spark, data_dir, as_of, cap=cap, floor=floor, top_n=top_n, drop=drop)
    due = pricing.products_due_for_review(p.catalog, p.as_of).select("fk_item")
    recs = sinks.replace_load(p.recommendations().join(due, "fk_item", "left_semi"), f"{out}/recommendations")
    sinks.replace_load(recs.filter(F.col("needs_approval")), f"{out}/approval_list")
    sinks.replace_load(recs.filter(F.col("margin_alert") | F.col("price_war"))
                       .select("fk_item", "margin_alert", "price_war", "margin_before", "margin_after"),
                       f"{out}/alerts")
    return recs


# ---- incremental order load ---------------------------------------------------------

def incremental_order_load(spark: SparkSession, data_dir: str, last_run: str = "2024-06-30 00:00:00",
                           target: str | None = None) -> DataFrame:
    """Merge the order change feed into the current-state table; latest version per order wins."""
    path = target or output_dir(spark, "order_state", data_dir)
    state = incremental.incremental_load(spark, SalesInputs(spark, data_dir).table("shop_orders"), path, last_run)
    return state.select("order_id", "customer_id", "address_id", "ordered_at", "status", "updated_at")
