"""Named sales queries over a data folder holding the raw order and line exports.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the
thresholds default to the values the shop's reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, customers, geo, reports
from basketlens.plans.inputs import SalesInputs
from basketlens.sources.readers import ROW_POSITION


def raw_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line record as text with its 0-based file position."""
    items = SalesInputs(spark, data_dir).items
    return items.select("pk_sales_order_item", ROW_POSITION, *cleaning.ITEM_COLUMNS[1:])


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_orders(SalesInputs(spark, data_dir).orders)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).cleaned_orders.select(
        "pk_sales_order", "country_code", "postal_code", "postal_code_clean", "postal_code_valid", "psc_fixed")


def dedupe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_items(SalesInputs(spark, data_dir).items)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).lines


def paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.paid_lines(SalesInputs(spark, data_dir).lines).select(
        "pk_sales_order_item", "fk_sales_order", "fk_item", "price_eur", "revenue_eur", "cost_eur", "month")


def item_count_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return reports.item_count_per_order(cleaning.dedupe_orders(s.orders), s.lines)


def order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return reports.order_line_join(s.enriched, s.lines).select(
        "pk_sales_order", "pk_sales_order_item", "city", "country_code", "fk_item", "price_eur", "revenue_eur")


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_revenue(SalesInputs(spark, data_dir).lines)


def aov_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return reports.aov_all_orders(s.enriched, s.lines)


def aov_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return reports.aov_paid_orders(s.enriched, s.lines)


def monthly_margin_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_margin_detail(SalesInputs(spark, data_dir).lines)


def monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_margin(SalesInputs(spark, data_dir).lines)


def product_impact(spark: SparkSession, data_dir: str, min_orders: int = 100) -> DataFrame:
    return reports.product_impact(SalesInputs(spark, data_dir).lines, min_orders)


def top_products(spark: SparkSession, data_dir: str, min_orders: int = 100, k: int = 5) -> DataFrame:
    return reports.top_products(SalesInputs(spark, data_dir).lines, min_orders, k)


def avg_unit_price(spark: SparkSession, data_dir: str, min_orders: int = 100) -> DataFrame:
    return reports.avg_unit_price(product_impact(spark, data_dir, min_orders))


def top_products_by_impact(spark: SparkSession, data_dir: str, k: int = 5, min_orders: int = 100) -> DataFrame:
    return reports.top_products_by_impact(product_impact(spark, data_dir, min_orders), k)


def margin_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.margin_lag(monthly_margin(spark, data_dir))


def margin_decline_alert(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return reports.margin_decline_alert(margin_lag(spark, data_dir), n)


def margin_decline_streak(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return reports.margin_decline_streak(monthly_margin(spark, data_dir), n)


def country_month_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return reports.country_month_margin(s.enriched, s.lines)


def approx_product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_product_order_counts(SalesInputs(spark, data_dir).lines)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return reports.order_value_quantiles(s.enriched, s.lines)


def top_cities_by_aov(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_cities_by_aov(aov_all_orders(spark, data_dir), k)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.products_bought_together(cleaning.paid_lines(SalesInputs(spark, data_dir).lines))


# ---- geography -----------------------------------------------------------------

def distinct_postal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).postal_keys


def gazetteer_lookup(spark: SparkSession, data_dir: str, countries=("HU",)) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return geo.gazetteer_lookup(s.postal_keys, s.table("gazetteer"), countries)


def parse_geocoder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.parse_geocoder_responses(SalesInputs(spark, data_dir).table("geocoder_responses"))


def geo_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).lookup


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).enriched.select(*geo.ENRICHED_COLUMNS)


def geo_cache_misses(spark: SparkSession, data_dir: str, cache_path: str) -> DataFrame:
    """Postal keys of the orders that the lookup cache stored at ``cache_path`` does not hold."""
    s = SalesInputs(spark, data_dir)
    return geo.geo_cache_misses(s.postal_keys, spark.read.parquet(cache_path))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_coverage(SalesInputs(spark, data_dir).enriched)


def geo_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_source_mix(SalesInputs(spark, data_dir).lookup)


def top_cities_by_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return geo.top_cities_by_orders(SalesInputs(spark, data_dir).enriched, k)


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 3, history: int = 12) -> DataFrame:
    """Next ``horizon`` months of sold quantity per product from a linear trend over ``history`` months."""
    from basketlens.operators import forecast
    return forecast.demand_forecast(SalesInputs(spark, data_dir).lines, horizon, history)


def margin_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.margin_change_drivers(reports.monthly_margin_detail(SalesInputs(spark, data_dir).lines))
