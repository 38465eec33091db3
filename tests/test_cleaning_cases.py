"""Hand-sized cases for postal codes, geocoder answers, line pricing and reports."""

from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.functions import geocoder, postal
from basketlens.operators import cleaning, geo, reports
from basketlens.sources import schemas


def test_postal_code_cleaning(spark):
    cases = [  # raw, country, clean, valid, repaired
        ("9437.0", "HU", "9437", True, "9437"),
        ("1001", "SK", "1001", True, "01001"),
        ("811 01", "SK", "81101", True, "81101"),
        ("110-00", "CZ", "11000", True, "11000"),
        ("1100", "CZ", "1100", True, "1100"),
        ("123", "SK", "123", True, "123"),
        (None, "SK", "", False, None),
        ("9437.0 ", "HU", "9437.0", False, None),
        ("123456", "CZ", "123456", False, None),
        ("\t2150.0", "HU", "2150", True, "2150"),
        ("2150.0\n", "HU", "2150.0", False, None),
        ("12\t34", "SK", "12\t34", False, None),
        ("unknown", "CZ", "unknown", False, None),
    ]
    df = spark.createDataFrame([(c[0], c[1]) for c in cases], "postal_code string, country_code string")
    clean = postal.clean_code(F.col("postal_code"))
    valid = postal.is_valid_code(clean)
    out = df.select(clean.alias("c"), valid.alias("v"),
                    postal.repaired_code(clean, valid, F.col("country_code")).alias("r")).collect()
    assert [(r.c, r.v, r.r) for r in out] == [(c[2], c[3], c[4]) for c in cases]


def _parse(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    return [r.p for r in df.select(geocoder.parsed_place(F.col("body")).alias("p")).collect()]


def test_geocoder_answers(spark):
    town = '[{"lat": "48.1", "lon": "17.1", "display_name": "T, R", "address": {"city": "", "town": "T"}}]'
    display = '[{"lat": "48.1", "lon": "17.1", "display_name": " X , Y"}]'
    padded = '[{"lat": "48.1", "lon": "17.1", "display_name": "A", "address": {"city": " Kova ", "state": "S"}}]'
    second = ('[{"lat": "1", "lon": "2", "display_name": "First", "address": {"village": "V1"}},'
              ' {"lat": "3", "lon": "4", "display_name": "Second", "address": {"city": "C2"}}]')
    failures = ["[]", '[{"lat": "48.1", "lon": "17', '[{"lat": "n/a", "lon": "17.1", "display_name": "X"}]',
                '[{"lon": "17.1", "display_name": "X"}]', '[{"lat": "48.1", "lon": "17.1"}]', "not json"]
    places = _parse(spark, [town, display, padded, second] + failures)
    assert (places[0].city, places[0].region, places[0].source) == ("T", "", "nominatim")
    assert places[1].city == "X" and places[1].latitude == 48.1
    assert places[2].city == " Kova " and places[2].region == "S"
    assert (places[3].city, places[3].latitude) == ("V1", 1.0)
    for p in places[4:]:
        assert (p.city, p.region, p.latitude, p.longitude, p.source) == (None, None, None, None, "not_found")


def _orders(spark):
    rows = [  # made-up orders: o1 twice (the later re-export has another rate and must be dropped)
        ("o1", "2024-01-10 10:00:00", "SK", "81101", "EUR", "1", 0),
        ("o2", "2024-01-20 10:00:00", "SK", "81101", "EUR", "1.0", 1),
        ("o3", "2024-02-05 10:00:00", "CZ", "11000", "CZK", "0.04", 2),
        ("o1", "2024-01-10 10:00:00", "SK", "81101", "EUR", "9", 3),
    ]
    df = spark.createDataFrame(rows, "pk_sales_order string, created_at string, country_code string, "
                                     "postal_code string, currency string, currency_rate string, row_position long")
    return df.withColumn("created_at", F.to_timestamp_ntz("created_at"))


def _items(spark):
    rows = [
        ("i1", "o1", "p1", "10", "6", "2", 0),
        ("i2", "o2", "p1", "0", "6", "1", 1),
        ("i3", "o3", "p1", "300", "6", "1", 2),
        ("i4", "o9", "p2", "5", "abc", "1", 3),
        ("i5", "o1", None, "7", "1", "1", 4),
        ("i6", "o3", "p3", "100", "1", "0", 5),
        ("i1", "o1", "p1", "99", "6", "2", 6),
        ("i7", "o2", "p4", " NaN ", "", "1", 7),
    ]
    return spark.createDataFrame(rows, "pk_sales_order_item string, fk_sales_order string, fk_item string, "
                                       "product_price_local_currency string, product_cost_eur string, "
                                       "sold_qty string, row_position long")


def test_line_economics(spark):
    lines = {r.pk_sales_order_item: r for r in cleaning.clean_lines(_orders(spark), _items(spark)).collect()}
    assert set(lines) == {"i1", "i2", "i3", "i4", "i6", "i7"}
    assert (lines["i1"].revenue_eur, lines["i1"].cost_eur, lines["i1"].margin_pct) == (
        Decimal("20.0000"), Decimal("12.0000"), Decimal("40.00"))
    assert lines["i1"].currency_rate == Decimal("1.00000000")
    assert lines["i2"].margin_pct is None and lines["i2"].cost_eur == Decimal("6.0000")
    assert lines["i3"].price_eur == Decimal("12.0000") and lines["i3"].margin_pct == Decimal("50.00")
    orphan = lines["i4"]
    assert (orphan.month, orphan.currency, orphan.currency_rate, orphan.cost_eur, orphan.margin_pct) == (
        None, None, Decimal("1.00000000"), Decimal("0.0000"), Decimal("100.00"))
    assert lines["i6"].revenue_eur == Decimal("0.0000") and lines["i6"].margin_pct is None
    assert lines["i7"].price_eur == Decimal("0.0000")
    assert lines["i1"].month == "2024-01" and lines["i3"].month == "2024-02"


def test_aov_forms_and_impact(spark):
    orders, items = _orders(spark), _items(spark)
    lines = cleaning.clean_lines(orders, items)
    cleaned = cleaning.clean_orders(orders)
    lookup = spark.createDataFrame(
        [("81101", "SK", "A", "RA", 48.0, 17.0, "nominatim"), ("11000", "CZ", "B", "RB", 50.0, 14.0, "nominatim")],
        "postal_code_clean string, country_code string, city string, region string, latitude double, "
        "longitude double, source string")
    enriched = geo.enrich_orders(cleaned, lookup)
    all_orders = {r.city: r for r in reports.aov_all_orders(enriched, lines).collect()}
    paid_orders = {r.city: r for r in reports.aov_paid_orders(enriched, lines).collect()}
    assert (all_orders["A"].order_count, all_orders["A"].aov) == (2, Decimal("10.00"))
    assert (paid_orders["A"].order_count, paid_orders["A"].aov) == (1, Decimal("20.00"))
    assert all_orders["B"].aov == paid_orders["B"].aov == Decimal("12.00")
    impact = {r.fk_item: r for r in reports.product_impact(lines, min_orders=1).collect()}
    p1 = impact["p1"]
    assert (p1.total_revenue_eur, p1.total_cost_eur, p1.order_count, p1.margin_pct, p1.impact_score) == (
        Decimal("32.0000"), Decimal("24.0000"), 3, Decimal("25.00"), Decimal("8.00"))


def test_impact_formulas_differ(spark):
    df = spark.createDataFrame([("p", "o", Decimal("13097.7496"), Decimal("4988.1173"), Decimal("1"))],
                               "fk_item string, fk_sales_order string, revenue_eur decimal(18,4), "
                               "cost_eur decimal(18,4), sold_qty decimal(12,3)")
    python_form = reports.product_impact(df, min_orders=1).first()
    sql_form = reports.top_products(df, min_orders=1).first()
    assert python_form.margin_pct == Decimal("61.92") and python_form.impact_score == Decimal("8110.13")
    assert sql_form.impact_score == Decimal("8109.63")


def _margins(spark, series):
    rows = [(item, month, Decimal(str(m))) for item, months in series.items() for month, m in months]
    return spark.createDataFrame(rows, "fk_item string, month string, margin_pct decimal(10,2)")


def test_margin_declines(spark):
    series = {
        "steady": [("2024-01", 50), ("2024-02", 45), ("2024-03", 40), ("2024-04", 35)],
        "zigzag": [("2024-01", 50), ("2024-02", 40), ("2024-03", 50), ("2024-04", 40), ("2024-05", 50),
                   ("2024-06", 40)],
        "gap": [("2024-01", 50), ("2024-02", 45), ("2024-04", 40), ("2024-05", 35)],
        "flat": [("2024-01", 50), ("2024-02", 45), ("2024-03", 45), ("2024-04", 40)],
        "year_end": [("2023-11", 50), ("2023-12", 45), ("2024-01", 40), ("2024-02", 35)],
    }
    margins = _margins(spark, series)
    total = {r.fk_item: r.months_declining for r in reports.margin_decline_alert(reports.margin_lag(margins)).collect()}
    streak = {r.fk_item: r.longest_streak for r in reports.margin_decline_streak(margins).collect()}
    assert total == {"steady": 3, "zigzag": 3, "gap": 3, "year_end": 3}
    assert streak == {"steady": 3, "year_end": 3}


def test_keep_first_survives_partitioning(spark):
    rows = [("k1", 5, "late"), ("k1", 1, "first"), ("k2", 3, "only"), ("k1", 2, "second")]
    df = spark.createDataFrame(rows, "k string, row_position long, v string").repartition(3)
    out = {r.k: r.v for r in cleaning.keep_first(df, ["k"]).collect()}
    assert out == {"k1": "first", "k2": "only"}


def test_odd_tables_keep_order_count(spark, odd):
    from basketlens.plans.inputs import SalesInputs
    s = SalesInputs(spark, odd)
    deduped = s.orders.select("pk_sales_order").distinct().count()
    assert s.enriched.count() == deduped
    assert s.lines.count() == s.lines.select("pk_sales_order_item").distinct().count()
    assert schemas.SALES_ORDER_ITEM.fieldNames() == [c for c in s.items.columns if c != "row_position"]
