"""Lazily built shared nodes of the sales pipeline for one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import cleaning, geo
from basketlens.sources import readers


class SalesInputs:
    """The raw exports and the cleaned tables derived from them.

    Every attribute is a lazy DataFrame; nothing runs until an action.  Two
    queries that use the same attribute share one logical plan, which Spark
    reuses through exchange reuse when both appear in one job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return readers.read_table(self.spark, self.data_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return readers.read_sales_orders(self.spark, self.data_dir)

    @cached_property
    def items(self) -> DataFrame:
        return readers.read_sales_items(self.spark, self.data_dir)

    @cached_property
    def cleaned_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.orders)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_lines(self.orders, self.items)

    @cached_property
    def postal_keys(self) -> DataFrame:
        return geo.distinct_postal_keys(self.cleaned_orders)

    @cached_property
    def lookup(self) -> DataFrame:
        return geo.geo_waterfall(self.postal_keys, self.table("gazetteer"), self.table("geocoder_responses"))

    @cached_property
    def enriched(self) -> DataFrame:
        return geo.enrich_orders(self.cleaned_orders, self.lookup)
