"""What customers do over time: coming back, sending goods back, buying together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import numbers

AMOUNT = numbers.dec(20, 2)


def _amount(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast(AMOUNT)


def cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in later months, and what they spend.

    ``orders`` holds one row per order; those without a customer play no part.  Orders are
    summed per customer and month first, so the windows hold one row per month at most.
    """
    spent = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("spent"))
    month = F.year("ordered_at") * 12 + F.month("ordered_at") - 1
    monthly = (orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", month.alias("month"))
               .join(spent, "order_id", "left")
               .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("spent").alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (monthly.withColumn("cohort", first)
             .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("spent").alias("spent")))
    # in their first month all customers of a cohort are active
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_customers", "orders",
        _amount(F.col("spent")).alias("revenue"),
        numbers.percent(F.col("active_customers"), F.col("cohort_size")).cast(numbers.dec(5, 2)).alias("retention_pct"))


def product_return_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue per product, and what cancelled and returned orders take away.

    ``orders`` holds one row per order with its latest status; every status other than
    exactly 'cancelled' or 'returned' counts as sold.
    """
    status = F.coalesce(F.col("status"), F.lit(""))
    sold = ~status.isin("cancelled", "returned")
    amount = F.col("quantity") * F.col("unit_price")
    margin = F.col("quantity") * (F.col("unit_price") - F.col("unit_cost"))

    def units(which):
        return F.coalesce(F.sum(F.when(which, F.col("quantity"))), F.lit(0)).cast("bigint")

    totals = lines.join(orders.select("order_id", "status"), "order_id").groupBy("product_id").agg(
        units(F.lit(True)).alias("units"), units(status == "cancelled").alias("cancelled_units"),
        units(status == "returned").alias("returned_units"), _amount(F.sum(amount)).alias("revenue"),
        _amount(F.sum(F.when(sold, amount))).alias("net_revenue"), _amount(F.sum(F.when(sold, margin))).alias("net_margin"))
    kept = F.col("units") - F.col("cancelled_units")
    pct = F.when(kept > 0, numbers.percent(F.col("returned_units"), kept))
    return totals.withColumn("return_pct", pct.cast(AMOUNT))


def products_bought_together(paid: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance.

    ``paid`` holds paid lines.  Every order counts once per product.  Orders with one
    product cannot form pairs and leave before the join.
    """
    baskets = (paid.filter(F.col("fk_sales_order").isNotNull())
               .select(F.col("fk_sales_order").alias("basket"), F.col("fk_item").alias("item")).distinct())
    orders = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("basket")).scalar()
    several = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    shared = baskets.join(several.select("basket"), "basket", "left_semi")
    pairs = (shared.withColumnRenamed("item", "item_a").join(shared.withColumnRenamed("item", "item_b"), "basket")
             .filter(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")))
    counted = (pairs.join(orders.toDF("item_a", "orders_a"), "item_a").join(orders.toDF("item_b", "orders_b"), "item_b"))
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
