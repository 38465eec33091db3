"""Queries over a small made-up shop, with results worked out by hand."""

from decimal import Decimal

import pytest

from basketlens.plans import jobs, sales
from tests.shop_tables import write_tables

ORDERS = [
    ("o1", "2024-01-05", "HU", "1051.0", "HUF", "0.0025"),
    ("o2", "2024-01-06", "SK", "1001", "EUR", "1"),
    ("o3", "2024-02-01", "CZ", "110 00", "CZK", "0.04"),
    ("o4", "2024-02-02", "HU", "9999", "HUF", "0.0025"),
    ("o5", "2024-02-03", None, "1051", "EUR", "1"),
    ("o6", "2024-02-03", "HU", "abc", "HUF", "0.0025"),
]
LINES = [
    ("l1", "o1", "A", "4000", "5", "2"),      # 10.00 EUR each
    ("l2", "o1", "B", "400", "0.5", "1"),
    ("l3", "o2", "A", "12", "5", "1"),
    ("l4", "o3", "A", "250", "5", "2"),
    ("l1", "o1", "A", "1", "1", "1"),
    ("l5", "o2", None, "1", "1", "1"),
    ("l6", "o9", "A", "1", "1", "1"),
    ("l7", "o2", "B", "x", "1", "1"),
    ("l8", "o2", "B", " ", "1", "1"),
]
GAZETTEER = 2 * [("1051", "HU", "Budapest", "Pest", 47.5, 19.05)] + [
    ("9999", "HU", None, "Nowhere", 1.0, 1.0), ("01001", "SK", "not used", "-", 1.0, 1.0)]
ANSWERS = [
    ("SK", "01001", '[{"lat": "49.2", "lon": "18.7", "address": {"town": "Žilina", "state": "Žilinský kraj"}}]', None),
    ("HU", "9999", '[{"lat": "47.0", "lon": "17.0", "display_name": "Falu, Hungary"}]', None),
    ("HU", "1051", '[{"lat": "1.0", "lon": "1.0", "display_name": "not used"}]', None),
]
PRODUCTS = [(item, f"Product {item}", "food", 100, price, False, None) for item, price in (("A", "10"), ("B", "1"), ("C", "5"), ("D", "0"))]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("shop"), sales_order=ORDERS, sales_order_item=LINES, gazetteer=GAZETTEER,
                        geocoder_responses=ANSWERS, product_catalog=PRODUCTS)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_places(spark, shop):
    budapest, nothing = ("Budapest", "Pest", 47.5, 19.05), (None, None, None, None)
    assert rows(sales.gazetteer_lookup(spark, shop)) == [
        ("1051", "HU", "1051", *budapest, "pgeocode"), ("9999", "HU", "9999", *nothing, None)]
    assert rows(sales.geo_waterfall(spark, shop)) == [
        ("1001", "SK", "Žilina", "Žilinský kraj", 49.2, 18.7, "nominatim"), ("1051", "HU", *budapest, "pgeocode"),
        ("11000", "CZ", *nothing, "not_found"), ("9999", "HU", "Falu", "", 47.0, 17.0, "nominatim")]
    assert rows(sales.geo_source_mix(spark, shop)) == [("nominatim", 2), ("not_found", 1), ("pgeocode", 1)]


def test_geo_coverage(spark, shop):
    share = lambda text: Decimal(text)
    assert rows(sales.geo_coverage(spark, shop)) == [
        ("ALL", 6, 3, 3, share("50.0"), share("50.0")), ("CZ", 1, 0, 1, share("0.0"), share("100.0")),
        ("HU", 3, 2, 1, share("66.7"), share("33.3")), ("SK", 1, 1, 0, share("100.0"), share("0.0"))]
    assert [tuple(r) for r in sales.top_cities_by_orders(spark, shop, k=2).collect()] == [("Budapest", 1), ("Falu", 1)]


def test_geo_cache_misses(spark, shop, scratch):
    sales.geo_waterfall(spark, shop).where("country_code = 'HU'").write.mode("overwrite").parquet(f"{scratch}/cache")
    assert rows(sales.geo_cache_misses(spark, shop, f"{scratch}/cache")) == [("1001", "01001", "SK"), ("11000", "11000", "CZ")]


def test_lines_with_their_orders(spark, shop):
    assert rows(sales.order_line_join(spark, shop), "pk_sales_order", "pk_sales_order_item", "city", "revenue_eur") == [
        ("o1", "l1", "Budapest", 20), ("o1", "l2", "Budapest", 1), ("o2", "l3", "Žilina", 12), ("o2", "l7", "Žilina", 0),
        ("o2", "l8", "Žilina", 0), ("o3", "l4", None, 20)]
    assert rows(sales.country_month_margin(spark, shop)) == [
        ("CZ", "2024-02", 20, 10, 1, 50), ("HU", "2024-01", 21, Decimal("10.5"), 1, 50), ("SK", "2024-01", 12, 5, 1, Decimal("58.33"))]


def test_bad_lines_are_set_aside(spark, shop, scratch):
    assert rows(jobs.quarantine_job(spark, shop, scratch)) == [
        ("l1", 4, "repeated_key"), ("l5", 5, "null_product"), ("l6", 6, "orphan_order"), ("l7", 7, "bad_number"), ("l8", 8, "missing_number")]
    assert rows(spark.read.parquet(f"{scratch}/accepted"), "pk_sales_order_item") == [("l1",), ("l2",), ("l3",), ("l4",)]


def test_mean_price_of_a_product(spark, shop):
    got = {r.fk_item: r.avg_unit_price for r in sales.avg_unit_price(spark, shop, min_orders=1).collect()}
    assert got == {"A": Decimal("8.83")}  # B costs more than it brings
    assert [r.fk_item for r in sales.top_products_by_impact(spark, shop, k=1, min_orders=1).collect()] == ["A"]
