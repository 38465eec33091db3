"""Small cases of the customer reports, the price replay and CSV exports, worked out by hand."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from basketlens.operators import customers
from basketlens.plans import jobs

ORDERS = "order_id long, customer_id long, ordered_at timestamp_ntz, status string"
LINES = "order_id long, product_id long, quantity int, unit_price decimal(10,2), unit_cost decimal(10,2)"


def D(text):
    return Decimal(text)


def orders_and_lines(spark):
    orders = spark.createDataFrame([
        (1, 10, datetime(2024, 12, 31, 23), "delivered"), (2, 10, datetime(2025, 2, 1), "returned"),
        (3, 11, datetime(2024, 12, 1), None), (4, 11, datetime(2024, 12, 9), "cancelled"),
        (5, None, datetime(2024, 12, 9), "Returned"), (6, 12, datetime(2025, 2, 5), "paid")], ORDERS)
    lines = spark.createDataFrame([
        (1, 7, 2, D("5.00"), D("3.00")), (2, 7, 1, D("5.00"), D("3.00")), (4, 7, 4, D("5.00"), None),
        (5, 7, 1, D("6.00"), None), (4, 8, 3, D("1.00"), D("0.50")), (99, 9, 1, D("1.00"), D("0.50"))], LINES)
    return orders, lines


def test_cohorts_count_from_the_first_month(spark):
    got = {tuple(r) for r in customers.cohort_retention(*orders_and_lines(spark)).collect()}
    assert got == {("2024-12", 0, 2, 2, 3, D("33.00"), D("100.00")), ("2024-12", 2, 2, 1, 1, D("5.00"), D("50.00")),
                   ("2025-02", 0, 1, 1, 1, D("0.00"), D("100.00"))}


def test_only_exact_statuses_reduce_sales(spark):
    got = {tuple(r) for r in customers.product_return_rates(*orders_and_lines(spark)).collect()}
    assert got == {(7, 8, 4, 1, D("41.00"), D("16.00"), D("4.00"), D("25.00")),
                   (8, 3, 3, 0, D("3.00"), D("0.00"), D("0.00"), None)}


def test_pairs_of_products_count_orders_once(spark):
    paid = spark.createDataFrame([("o1", "b"), ("o1", "a"), ("o1", "a"), ("o2", "a"), ("o2", "b"), ("o2", "C"), ("o3", "a"),
                                  ("o4", "d"), (None, "a"), (None, "d")], "fk_sales_order string, fk_item string")
    got = {tuple(r) for r in customers.products_bought_together(paid).collect()}
    assert got == {("a", "b", 2, 3, 2, 2 * 4 / 6), ("C", "a", 1, 1, 3, 4 / 3), ("C", "b", 1, 1, 2, 2.0)}


def test_csv_exports_keep_every_character(spark, scratch):
    # made-up export files
    folder = Path(scratch)
    folder.joinpath("orders.csv").write_bytes(
        b"pk_sales_order,created_at,country_code,postal_code,currency,currency_rate\n"
        b'o1,2024-05-06 07:08:09.123456,SK,01001.0,EUR,1\n'
        b'"o,\r\n""2\\",2024-06-06 00:00:00.000000,CZ,\t 110 00 ,"",\n'
        b"o1,2023-01-01 00:00:00.000000,HU,1234,HUF,0.0025\n")
    folder.joinpath("items.csv").write_bytes(
        b"pk_sales_order_item,fk_sales_order,fk_item,product_price_local_currency,product_cost_eur,sold_qty\n"
        b'i1,"o,\r\n""2\\",p\xc3\xa1r,1234567890123.5,1,1\n'
        b"i1,o1,later,1,1,1\ni2,o1,p,2.50,1,2\ni3,gone,p,x,,1\ni4,o1,,1,1,1\n" b'i5,o1,"",1,1,1\n')
    for _ in range(2):
        got = {r.pk_sales_order_item: r for r in jobs.sales_csv_cleaning_job(
            spark, f"{scratch}/orders.csv", f"{scratch}/items.csv", f"{scratch}/out").collect()}
        assert sorted(got) == ["i1", "i2", "i3", "i5"]
        assert spark.read.parquet(f"{scratch}/out/items_clean").count() == 4
    assert (got["i1"].fk_sales_order, got["i1"].fk_item, got["i1"].currency) == ('o,\r\n"2\\', "pár", "")
    assert (got["i1"].price_eur, got["i1"].month) == (D("1234567890123.5000"), "2024-06")
    assert (got["i2"].revenue_eur, got["i2"].month, got["i2"].postal_code_clean) == (D("5.0000"), "2024-05", "01001")
    assert (got["i3"].price_eur, got["i3"].currency, got["i3"].postal_code_clean) == (0, None, None)
    assert got["i5"].fk_item == ""
