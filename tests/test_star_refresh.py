"""Refreshing the star schema and extending histories give what a full load gives."""

import os
from decimal import Decimal

import pytest

from basketlens.operators import warehouse
from tests.shop_tables import table, write_tables

PRODUCTS = [(1, "Whey", 10, "20.00", "2024-01-01 08:00:00"), (1, "Whey", 10, "22.00", "2024-02-10 08:00:00"), (1, "Whey", 10, "25.00", "2024-04-01 08:00:00"),
            (2, "Bar", 11, "2.00", "2024-03-05 08:00:00")]
ADDRESSES = [(5, 50, "Hlavná 1", "Brno", "60200", "JM", "CZ", True, "2024-01-01 00:00:00"), (5, 50, "Hlavná 1", "Praha", "11000", "PH", "CZ", True, "2024-03-15 00:00:00"),
             (6, 60, "Fő 2", "Pécs", "7621", None, "HU", False, "2024-01-01 00:00:00")]
SALES = [("s1", "2024-01-01 00:00:00", "CZ", "602 00", "CZK", "0.04"), ("s2", "2024-01-01 00:00:00", "CZ", "11000", "CZK", "0.04")]
ORDERS = [  # loaded the day after each version
    (100, 50, 5, "2024-01-20 10:00:00", "pending", "2024-01-20 10:00:00", "2024-01-21 02:00:00"),
    (100, 50, 5, "2024-01-20 10:00:00", "delivered", "2024-04-20 10:00:00", "2024-04-21 02:00:00"),  # another status only
    (101, 50, 5, "2024-02-15 10:00:00", "pending", "2024-02-15 10:00:00", "2024-02-16 02:00:00"),
    (101, 50, 6, "2024-03-20 10:00:00", "pending", "2024-03-21 10:00:00", "2024-03-22 02:00:00"),  # moves to March, elsewhere
    (102, 50, 5, "2024-04-02 10:00:00", "pending", "2024-04-02 10:00:00", "2024-04-03 02:00:00"),
    (103, None, None, "2024-03-01 10:00:00", None, "2024-03-01 10:00:00", "2024-03-02 02:00:00")]
LINES = [(1, 100, 1, 2, "20.00", "12.00"), (2, 101, 1, 1, "22.00", None), (3, 101, 2, 5, "2.00", "1.00"), (4, 102, 1, 1, "25.00", "12.00"),
         (5, 103, 2, 1, "2.00", "1.00"), (6, 999, 1, 1, "1.00", "1.00")]
#: sale: date, product version, place, revenue, margin
FACTS = {1: (20240120, "2024-01-01", "60200", "40.00", "16.00"), 2: (20240320, "2024-02-10", None, "22.00", None), 3: (20240320, "2024-03-05", None, "10.00", "5.00"),
         4: (20240402, "2024-04-01", "11000", "25.00", "13.00"), 5: (20240301, None, None, "2.00", "1.00")}


@pytest.fixture()
def shop(spark, tmp_path):
    return write_tables(spark, tmp_path / "shop", product_changes=PRODUCTS, address_changes=ADDRESSES, sales_order=SALES, shop_orders=ORDERS, order_lines=LINES)


def facts(df):
    rows = df.collect()
    assert len({row.sale_id for row in rows}) == len(rows)
    return {r.sale_id: (r.date_id, r.product_valid_from and str(r.product_valid_from), r.postal_code, str(r.revenue), r.margin and str(r.margin)) for r in rows}


def files(tables, month):
    folder = tables.parts["fact_sales"].get(month)
    path = f"{tables.root}/fact_sales/{folder}/part={month}"
    return folder and {(name, os.stat(f"{path}/{name}").st_mtime_ns) for name in os.listdir(path)}


def history(spark, rows, existing=None):
    return warehouse.change_history(table(spark, "product_changes", rows), "product_id", warehouse.PRODUCT_FIELDS, existing=existing)


def test_late_change_splits_a_stored_version(spark):
    # the price was recorded again on 1 March, so a late other price of February ends there
    early = [(1, "Whey", 10, "20.00", "2024-01-01 08:00:00"), (1, "Whey", 10, "20.00", "2024-03-01 08:00:00"), (2, "Bar", 11, "2.00", "2024-01-01 08:00:00")]
    late = [(1, "Whey", 10, "18.00", "2024-02-01 08:00:00")]
    extended = history(spark, late, existing=history(spark, early))
    got = [(str(r.valid_from), str(r.valid_to), r.price) for r in warehouse.versions(extended, "product_id").orderBy("valid_from").collect()]
    assert got == [("2024-01-01", "2024-02-01", Decimal("20.00")), ("2024-02-01", "2024-03-01", Decimal("18.00")), ("2024-03-01", "None", Decimal("20.00"))]
    whole = [tuple(r) for r in history(spark, early + late).where("product_id = 1").collect()]
    assert sorted(whole) == sorted(map(tuple, extended.collect()))  # product 2 is not computed again
