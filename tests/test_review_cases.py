"""Small cases with results worked out by hand."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.functions import geocoder, numbers
from basketlens.operators import cleaning, forecast, warehouse


def test_percent_is_rounded_once(spark):
    # 59.2149999... must not become 59.215 on the way
    df = spark.createDataFrame([(Decimal("59214999.9000"), Decimal("100000000.0000"))], "a decimal(28,4), b decimal(28,4)")
    assert df.select(numbers.percent(F.col("a"), F.col("b"))).first()[0] == Decimal("59.21")


def test_category_paths_of_deep_and_broken_trees(spark):
    chain = [(i, f"c{i}", i - 1 if i else None) for i in range(300)]
    cycle = [(1000, "x", 1001), (1001, "y", 1000), (1002, "below", 1001)]
    dangling = [(2000, "lost", 9999), (2001, None, 2000), (2002, None, 0)]
    got = {r.category_id: r for r in warehouse.category_paths(
        spark.createDataFrame(chain + cycle + dangling, "category_id long, name string, parent_id long")).collect()}
    assert len(got) == 306
    assert (got[299].root_id, got[299].depth) == (0, 299)
    assert got[299].path == " > ".join(f"c{i}" for i in range(300))
    assert got[2002].path == "c0 > "
    for broken in (1000, 1001, 1002, 2000, 2001):
        assert (got[broken].root_id, got[broken].depth, got[broken].path) == (None, None, None)


def test_amounts_too_long_for_their_type_are_null(spark):
    lines = spark.createDataFrame([("99999999999999", "1", "10", "1", None), ("2", "1", "10", "1", None)],
                                  "product_price_local_currency string, product_cost_eur string, sold_qty string, currency_rate string, created_at timestamp")
    long, plain = cleaning.price_lines(lines).orderBy("price_eur", ascending=False).collect()
    assert (long.price_eur, long.revenue_eur, long.margin_eur, long.margin_pct) == (Decimal("99999999999999.0000"), None, None, None)
    assert (plain.revenue_eur, plain.cost_eur, plain.margin_pct) == (20, 10, 50)


def test_geocoder_answer_must_be_valid(spark):
    good = '[{"lat": "48.1", "lon": "17.1", "display_name": "Bratislava, SK"}]'
    bodies = [good, good + " tail", good.replace("48.1", "1d"), "[]", "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r.source for r in df.select("i", geocoder.parsed_place(F.col("body"))["source"].alias("source")).orderBy("i").collect()]
    assert got == ["nominatim"] + ["not_found"] * 5


def test_forecast_covers_products_that_stopped_selling(spark):
    lines = spark.createDataFrame([("old", "2023-01", 5.0), ("new", "2025-01", 5.0)], "fk_item string, month string, sold_qty double")
    got = forecast.demand_forecast(lines, horizon=1).collect()
    assert {r.fk_item: float(r.forecast_qty) for r in got}["old"] == 0


def test_date_dimension_defaults_each_end(spark, sf001):
    from basketlens.plans import warehouse as plans

    days = plans.dim_date(spark, sf001, start="2025-01-01")
    assert days.agg(F.min("full_date")).first()[0] == date(2025, 1, 1)
