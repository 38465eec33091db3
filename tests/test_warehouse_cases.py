"""Product history, as-of binding and the category tree."""

from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.operators import warehouse


def _changes(spark, rows):
    df = spark.createDataFrame(rows, "product_id long, product_name string, category_id long, price string, ts string")
    return df.select("product_id", "product_name", "category_id", F.col("price").cast("decimal(10,2)").alias("price"),
                     F.to_timestamp_ntz("ts").alias("changed_at"))


def _versions(spark, rows):
    paths = spark.createDataFrame([(1, 1, 0, "root")], "category_id long, root_id long, depth int, path string")
    return warehouse.scd2_product(_changes(spark, rows), paths)


BASE = [(7, "Whey", 1, "10", "2024-01-01 08:00:00"), (7, "Whey", 1, "10", "2024-02-01 08:00:00"),
        (7, "Whey", 1, "12", "2024-03-01 08:00:00"), (7, "Whey", 1, "12", "2024-03-01 08:00:00")]


def test_price_history_versions(spark):
    v = sorted((str(r.valid_from), str(r.valid_to), r.price, r.is_current) for r in _versions(spark, BASE).collect())
    assert v == [("2024-01-01", "2024-03-01", Decimal("10.00"), False), ("2024-03-01", "None", Decimal("12.00"), True)]
    late = BASE + [(7, "Whey", 1, "11", "2024-02-15 09:00:00"), (7, "Whey", 1, "13", "2024-02-15 07:00:00")]
    v = sorted((str(r.valid_from), r.price) for r in _versions(spark, late).collect())
    assert v == [("2024-01-01", Decimal("10.00")), ("2024-02-15", Decimal("11.00")), ("2024-03-01", Decimal("12.00"))]


def test_sales_bind_to_valid_version(spark):
    versions = _versions(spark, BASE)
    lines = spark.createDataFrame([(1, 100, 7), (2, 101, 7), (3, 102, 7), (4, 100, 8)],
                                  "item_id long, order_id long, product_id long")
    orders = spark.createDataFrame([(100, "2024-03-01 00:00:00"), (101, "2023-12-31 23:00:00"),
                                    (102, "2024-02-29 10:00:00")], "order_id long, ts string").select(
        "order_id", F.to_timestamp_ntz("ts").alias("ordered_at"))
    bound = {r.item_id: r for r in warehouse.product_as_of(lines, orders, versions).collect()}
    assert bound[1].version_price == Decimal("12.00")
    assert bound[2].version_price is None and bound[2].valid_from is None
    assert bound[3].version_price == Decimal("10.00")
    assert bound[4].version_price is None
    assert len(bound) == 4


def test_category_paths_guard_cycles(spark):
    rows = [(1, "Food", None), (2, "Protein", 1), (3, None, 2), (4, "Loop A", 5), (5, "Loop B", 4),
            (6, "Under loop", 4), (7, "Orphan", 99), (8, "Under orphan", 7)]
    cats = spark.createDataFrame(rows, "category_id long, name string, parent_id long")
    got = {r.category_id: (r.root_id, r.depth, r.path) for r in warehouse.category_paths(cats).collect()}
    assert got[1] == (1, 0, "Food") and got[2] == (1, 1, "Food > Protein") and got[3] == (1, 2, "Food > Protein > ")
    for c in (4, 5, 6, 7, 8):
        assert got[c] == (None, None, None)


def test_latest_version_wins(spark):
    rows = [(1, "2024-01-01 10:00:00", "2024-01-02 02:00:00", "pending"),
            (1, "2024-01-03 10:00:00", "2024-01-04 02:00:00", "shipped"),
            (1, "2024-01-03 10:00:00", "2024-01-04 02:00:00", "delivered"),
            (1, "2024-01-03 10:00:00", "2024-01-04 02:00:00", None),
            (1, "2024-01-02 10:00:00", "2024-01-09 02:00:00", "cancelled")]
    df = spark.createDataFrame(rows, "order_id long, u string, l string, status string").select(
        "order_id", F.to_timestamp_ntz("u").alias("updated_at"), F.to_timestamp_ntz("l").alias("loaded_at"), "status")
    assert warehouse.latest_versions(df).first().status == "delivered"


def test_dim_date_iso_weeks(spark):
    days = {str(r.full_date): r for r in warehouse.dim_date(spark, "2023-01-01", "2023-01-02").collect()}
    assert days["2023-01-01"].week == 52 and days["2023-01-01"].is_weekend
    assert days["2023-01-02"].week == 1 and days["2023-01-02"].date_id == 20230102
