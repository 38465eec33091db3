"""Named star-schema queries over the shop database tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import customers, warehouse
from basketlens.plans.inputs import SalesInputs
from basketlens.session import shared_dir
from basketlens.sources import sinks


class StarInputs(SalesInputs):
    """Shop tables and the dimensions built from them, as lazy DataFrames."""

    def paths(self) -> DataFrame:
        return warehouse.category_paths(self.table("categories"))

    def products(self) -> DataFrame:
        return warehouse.scd2_product(self.table("product_changes"), self.paths())

    def addresses(self) -> DataFrame:
        return warehouse.scd2_address(self.table("address_changes"))

    def orders_current(self) -> DataFrame:
        return warehouse.latest_versions(self.table("shop_orders"))

    def geography(self) -> DataFrame:
        return warehouse.dim_geography(self.lookup, self.postal_keys)

    def dates(self, start=None, end=None) -> DataFrame:
        feed = self.table("shop_orders")
        return warehouse.dim_date(self.spark, start or feed.agg(F.min(F.to_date("ordered_at"))).scalar(),
                                  end or feed.agg(F.max(F.to_date("ordered_at"))).scalar())

    def fact(self) -> DataFrame:
        return warehouse.fact_sales(self.table("order_lines"), self.orders_current(),
                                    warehouse.product_versions(self.table("product_changes")), self.addresses(), self.geography())


def conform_tables(spark: SparkSession, data_dir: str, load_ts: str = "2025-07-01 02:00:00",
                   out_dir: str | None = None) -> DataFrame:
    """Write each shop table in its declared schema; one row per table and column with the fill used."""
    s = StarInputs(spark, data_dir)
    sources = {"categories": "categories", "products": "product_changes", "customers": "customers",
               "addresses": "address_changes", "orders": "shop_orders", "order_items": "order_lines"}
    rows = []
    frames = []
    ts = datetime.fromisoformat(load_ts)
    out = out_dir or shared_dir(spark, "basketlens", "conformed", uuid.uuid4().hex)
    for declared, name in sources.items():
        raw = s.table(name)
        if declared == "products":
            raw = raw.withColumnRenamed("product_name", "name")
        conformed = sinks.replace_load(warehouse.conform_table(raw, declared, ts), f"{out}/{declared}")
        present = set(raw.columns)
        for column, dtype, default in warehouse.DECLARED[declared]:
            rows.append((declared, name, column, dtype, column in present,
                         None if column in present or default is None else str(default)))
        frames.append(conformed.agg(F.lit(declared).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    spec = spark.createDataFrame(rows, "table_name string, source_table string, column_name string, "
                                       "declared_type string, present boolean, filled_with string")
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    return spec.join(counts, "table_name", "left")


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).paths()


def dim_date(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return StarInputs(spark, data_dir).dates(start, end)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).geography()


def scd2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).products().drop("category_id")


def scd2_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).addresses()


def current_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return warehouse.current_customer_addresses(s.addresses(), s.table("customers"))


def product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return warehouse.product_as_of(s.table("order_lines"), s.orders_current(), warehouse.product_versions(s.table("product_changes"))).select(
        "item_id", "product_id", "sale_date", "valid_from", "version_price")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).fact().select(*warehouse.FACT_COLUMNS)


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.star_revenue(StarInputs(spark, data_dir).fact())


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return warehouse.category_revenue(s.fact(), s.paths())


def fact_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return warehouse.fact_line_reconciliation(s.table("order_lines"), s.orders_current(), s.fact())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return customers.cohort_retention(s.orders_current(), s.table("order_lines"))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return customers.product_return_rates(s.orders_current(), s.table("order_lines"))
