"""Jobs that write tables don't repeat joins and distinct counts over all lines."""

import os

import pytest

from basketlens.operators import cleaning
from basketlens.plans import jobs
from basketlens.plans.inputs import SalesInputs
from tests.shop_tables import write_tables


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def shop(spark, tmp_path):
    """A made-up shop: repeated records, a line without product, one without order, and one that is free."""
    day = "2024-01-0{} 10:00:00"
    orders = [("o1", day.format(1), "HU", "1011", "EUR", "1"), ("o2", day.format(2), "SK", "010 01", "EUR", "1"), ("o1", day.format(3), "HU", None, "EUR", "2")]
    items = [("l1", "o1", "A", "10", "5", "1"), ("l2", "o1", "A", "10", "5", "2"), ("l3", "o2", "A", "0", "1", "1"), ("l4", "o2", "B", "8", "2", "1"),
             ("l4", "o1", None, "8", "2", "1"), ("l5", "o2", None, "1", "1", "1"), ("l6", "gone", "B", "9", "1", "1")]
    return write_tables(spark, tmp_path, sales_order=orders, sales_order_item=items)


def test_csv_lines_meet_their_orders_once(spark, shop, scratch):
    s = SalesInputs(spark, shop)
    for name, df in (("orders", s.orders), ("items", s.items)):
        df.drop("row_position").coalesce(1).write.option("header", True).csv(f"{scratch}/{name}")
    lines = jobs.sales_csv_cleaning_job(spark, f"{scratch}/orders", f"{scratch}/items", f"{scratch}/out")
    assert "Join" not in plan(lines)
    assert {r.pk_sales_order_item: r.postal_code_clean for r in lines.collect()} == {"l1": "1011", "l2": "1011", "l3": "01001", "l4": "01001", "l6": None}


def test_order_marks_prefer_paid_lines(spark):
    rows = [("o", "a", 0), ("o", "a", 2), ("o", "a", 3), ("o", "b", 0), ("p", "a", None), (None, "a", 1)]
    marked = cleaning.mark_order_products(spark.createDataFrame(rows, "fk_sales_order string, fk_item string, price_eur int"))
    got = sorted((r.fk_sales_order, r.fk_item, bool(r.price_eur)) for r in marked.where("first_in_order").collect())
    assert got == [("o", "a", True), ("o", "b", False), ("p", "a", False)]
