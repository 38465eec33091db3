"""Sales reports: order value, monthly margin, product ranking and margin alerts.

Aggregations run before joins wherever the result allows it (revenue per order
is summed before meeting the orders), distinct counts stay exact unless a query
asks for an estimate, and every top-k is a ``limit`` over a sort so Spark keeps
only k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import numbers
from basketlens.operators.cleaning import paid_lines

D4, D2 = numbers.dec(18, 4), numbers.dec(18, 2)


def order_revenue(lines: DataFrame) -> DataFrame:
    """Paid revenue per order key (orphan keys included)."""
    return (paid_lines(lines).groupBy("fk_sales_order")
            .agg(F.sum("revenue_eur").cast(D4).alias("revenue_eur")))


def item_count_per_order(deduped_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its number of clean lines; 0 when it has none."""
    counts = lines.groupBy("fk_sales_order").agg(F.count(F.lit(1)).alias("item_count"))
    joined = deduped_orders.select("pk_sales_order").join(
        counts, F.col("pk_sales_order") == F.col("fk_sales_order"), "left")
    return joined.select("pk_sales_order", F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"))


def order_line_join(enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join of enriched orders with their clean lines."""
    return enriched.join(lines, F.col("pk_sales_order") == F.col("fk_sales_order"), "inner")


AOV_KEYS = ["city", "region", "country_code", "latitude", "longitude"]


def _aov_columns(grouped: DataFrame) -> DataFrame:
    total = F.col("revenue_sum")
    return grouped.select(
        *AOV_KEYS, F.col("order_count"),
        numbers.round_to(total, 2).alias("total_revenue"),
        numbers.round_to(total / F.col("order_count"), 2).alias("aov"))


def aov_all_orders(enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Average order value per place, counting resolved orders without a paid line as 0.

    Places need all five keys non-null.  Revenue is summed per order first, so
    the join carries one row per order instead of one per line.
    """
    complete = F.lit(True)
    for key in AOV_KEYS:
        complete = complete & F.col(key).isNotNull()
    places = enriched.filter(complete).select("pk_sales_order", *AOV_KEYS)
    revenue = order_revenue(lines)
    joined = places.join(revenue, F.col("pk_sales_order") == F.col("fk_sales_order"), "left")
    grouped = joined.groupBy(*AOV_KEYS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce(F.col("revenue_eur"), F.lit(0).cast(D4))).alias("revenue_sum"))
    return _aov_columns(grouped)


def aov_paid_orders(enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Average order value per place over orders with a paid line and a city.

    Null region or coordinates form their own group.  An order appears in the
    order-line join with a paid line exactly when it has paid revenue, so
    revenue is summed per order before the (inner) join and each joined row is
    one distinct order.
    """
    places = enriched.filter(F.col("city").isNotNull()).select("pk_sales_order", *AOV_KEYS)
    revenue = order_revenue(lines)
    joined = places.join(revenue, F.col("pk_sales_order") == F.col("fk_sales_order"), "inner")
    grouped = joined.groupBy(*AOV_KEYS).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("revenue_eur").alias("revenue_sum"))
    return _aov_columns(grouped)


def _distinct_orders(lines: DataFrame) -> Column:
    """Distinct orders of a product, or of its paid lines; marked lines are counted without a shuffle of all orders."""
    return F.count_if("first_in_order") if "first_in_order" in lines.columns else F.countDistinct("fk_sales_order")


def monthly_margin_detail(lines: DataFrame) -> DataFrame:
    """Per product and month over paid lines with a month: sums, distinct orders, margin."""
    grouped = (paid_lines(lines).filter(F.col("month").isNotNull()).groupBy("fk_item", "month")
               .agg(F.sum("revenue_eur").alias("rev"), F.sum("cost_eur").alias("cost"),
                    F.sum("sold_qty").alias("qty"), _distinct_orders(lines).alias("order_count")))
    return grouped.select(
        "fk_item", "month", F.col("rev").cast(D4).alias("total_revenue_eur"),
        F.col("cost").cast(D4).alias("total_cost_eur"), F.col("qty").cast(numbers.dec(18, 3)).alias("total_qty"),
        "order_count", (F.col("rev") - F.col("cost")).cast(D4).alias("margin_eur"),
        numbers.percent(F.col("rev") - F.col("cost"), F.col("rev")).alias("margin_pct"))


def monthly_margin(lines: DataFrame) -> DataFrame:
    """Per product and month over paid lines, rounded as the SQL report does.

    Lines of unknown orders keep a null month and form their own group.
    """
    grouped = (paid_lines(lines).groupBy("fk_item", "month")
               .agg(F.sum("revenue_eur").alias("rev"), F.sum("cost_eur").alias("cost")))
    return monthly_margin_columns(grouped)


def monthly_margin_columns(grouped: DataFrame) -> DataFrame:
    """Round per-(product, month) revenue and cost sums (``rev``, ``cost``) into the report."""
    return grouped.select(
        "fk_item", "month", numbers.round_to(F.col("rev"), 4).alias("total_revenue_eur"),
        numbers.round_to(F.col("cost"), 4).alias("total_cost_eur"),
        numbers.round_to(F.col("rev") - F.col("cost"), 4).alias("margin_eur"),
        numbers.percent(F.col("rev") - F.col("cost"), F.col("rev")).alias("margin_pct"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product over all lines (gifts included): revenue, cost, quantity, distinct orders."""
    return lines.groupBy("fk_item").agg(
        F.sum("revenue_eur").alias("rev"), F.sum("cost_eur").alias("cost"),
        F.sum("sold_qty").alias("qty"), _distinct_orders(lines).alias("order_count"))


def product_impact(lines: DataFrame, min_orders: int = 100) -> DataFrame:
    """The top_products table: profit contribution = revenue x rounded margin % / 100.

    Keeps products with at least ``min_orders`` orders and a positive score.
    """
    totals = product_totals(lines).filter(F.col("order_count") >= min_orders)
    margin = numbers.percent(F.col("rev") - F.col("cost"), F.col("rev"))
    scored = totals.select(
        "fk_item", F.col("rev").cast(D4).alias("total_revenue_eur"), F.col("cost").cast(D4).alias("total_cost_eur"),
        F.col("qty").cast(numbers.dec(18, 3)).alias("total_qty"), "order_count", margin.alias("margin_pct"))
    impact = numbers.round_to(F.col("total_revenue_eur") * F.col("margin_pct") / F.lit(100), 2)
    return scored.withColumn("impact_score", impact).filter(F.col("impact_score") > 0)


def top_products(lines: DataFrame, min_orders: int = 100, k: int = 5) -> DataFrame:
    """Top k products by revenue - cost among products with enough orders (the SQL form)."""
    totals = product_totals(lines).filter(F.col("order_count") >= min_orders)
    rev, cost = F.col("rev"), F.col("cost")
    ranked = totals.select(
        "fk_item", numbers.round_to(rev, 2).alias("total_revenue_eur"),
        numbers.round_to(cost, 2).alias("total_cost_eur"), "order_count",
        numbers.percent(rev - cost, rev).alias("margin_pct"),
        F.when(rev != 0, numbers.round_to(rev - cost, 2)).alias("impact_score"))
    return ranked.orderBy(F.col("impact_score").desc_nulls_last(), F.col("fk_item").asc()).limit(k)


def avg_unit_price(impact: DataFrame) -> DataFrame:
    """Average EUR price per unit of each ranked product."""
    price = F.when(F.col("total_qty") != 0,
                   numbers.round_to(F.col("total_revenue_eur") / F.col("total_qty"), 2))
    return impact.select("fk_item", price.alias("avg_unit_price"), "margin_pct")


def top_products_by_impact(impact: DataFrame, k: int = 5) -> DataFrame:
    return (impact.orderBy(F.col("impact_score").desc(), F.col("fk_item").asc()).limit(k)
            .select("fk_item", "total_revenue_eur", "margin_pct", "order_count", "impact_score"))


def top_cities_by_aov(aov: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("aov").desc(), *[F.col(c).asc() for c in ("city", "country_code", "region", "latitude", "longitude")]]
    return aov.orderBy(*order).limit(k).select("city", "country_code", "order_count", "aov")


def margin_lag(margins: DataFrame) -> DataFrame:
    """Each product-month's margin % beside that of the product's previous observed month.

    ``margins`` is the monthly_margin report: one row per product and month, so a
    product's window holds at most one row per calendar month.
    """
    w = Window.partitionBy("fk_item").orderBy("month")
    return (margins.filter(F.col("month").isNotNull())
            .select("fk_item", "month", "margin_pct", F.lag("margin_pct").over(w).alias("prev_margin")))


def margin_change_drivers(detail: DataFrame) -> DataFrame:
    """Split the change of each product's margin since its previous month with sales into quantity, price and cost.

    ``detail`` is the monthly_margin_detail report.  Sold quantity counts at the old margin per unit, the
    change of price and of cost per unit at the new quantity, so the three add up to the whole change.
    """
    w = Window.partitionBy("fk_item").orderBy("month")
    columns = {"q": "total_qty", "r": "total_revenue_eur", "c": "total_cost_eur"}
    narrow = detail.filter(F.col("total_qty") > 0).select(
        "fk_item", "month", *(F.col(name).cast(numbers.dec(15, 3 if short == "q" else 4)).alias(short) for short, name in columns.items()))
    pairs = narrow.withColumns({"prev_month": F.lag("month").over(w), **{f"{c}0": F.lag(c).over(w) for c in columns}}).filter("prev_month is not null")
    q, r, c, q0, r0, c0 = (F.col(name) for name in ("q", "r", "c", "q0", "r0", "c0"))
    return pairs.select(
        "fk_item", "month", "prev_month", numbers.round_to((r - c) - (r0 - c0), 2).alias("margin_change"),
        numbers.rounded_ratio((q - q0) * (r0 - c0), q0).alias("quantity_effect"),
        numbers.rounded_ratio(r * q0 - r0 * q, q0).alias("price_effect"), numbers.rounded_ratio(c0 * q - c * q0, q0).alias("cost_effect"))


def margin_decline_alert(lagged: DataFrame, n: int = 3) -> DataFrame:
    """Products whose margin fell at least n times in total (not necessarily in a row)."""
    return (lagged.filter(F.col("margin_pct") < F.col("prev_margin")).groupBy("fk_item")
            .agg(F.count(F.lit(1)).alias("months_declining"))
            .filter(F.col("months_declining") >= n))


def margin_decline_streak(margins: DataFrame, n: int = 3) -> DataFrame:
    """Products whose margin fell in n consecutive calendar months.

    A month declines when the calendar month just before it is present with a
    strictly higher margin.  Runs of declining months are found with a running
    count of non-declining rows (gaps and islands).
    """
    idx = F.year(F.to_date(F.concat(F.col("month"), F.lit("-01")))) * 12 + \
        F.month(F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    w = Window.partitionBy("fk_item").orderBy("month_idx")
    rows = (margins.filter(F.col("month").isNotNull() & F.col("margin_pct").isNotNull())
            .select("fk_item", "margin_pct", idx.alias("month_idx"))
            .withColumn("prev_idx", F.lag("month_idx").over(w))
            .withColumn("prev_pct", F.lag("margin_pct").over(w)))
    declines = (F.col("prev_idx") == F.col("month_idx") - 1) & (F.col("prev_pct") > F.col("margin_pct"))
    runs = (rows.withColumn("declines", F.coalesce(declines, F.lit(False)))
            .withColumn("island", F.sum(F.when(F.col("declines"), 0).otherwise(1)).over(
                w.rowsBetween(Window.unboundedPreceding, 0))))
    lengths = runs.filter(F.col("declines")).groupBy("fk_item", "island").agg(F.count(F.lit(1)).alias("run"))
    return (lengths.groupBy("fk_item").agg(F.max("run").cast("bigint").alias("longest_streak"))
            .filter(F.col("longest_streak") >= n))


def country_month_margin(enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Margin per country and month over paid lines of orders with a country.

    A line's month is its order's month, so paid lines are summed per order and
    month first and only those sums meet the orders.
    """
    per_order = (paid_lines(lines).filter(F.col("month").isNotNull())
                 .groupBy("fk_sales_order", "month")
                 .agg(F.sum("revenue_eur").alias("rev"), F.sum("cost_eur").alias("cost")))
    orders = enriched.filter(F.col("country_code").isNotNull()).select("pk_sales_order", "country_code")
    joined = per_order.join(orders, F.col("fk_sales_order") == F.col("pk_sales_order"), "inner")
    grouped = joined.groupBy("country_code", "month").agg(
        F.sum("rev").alias("rev"), F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("orders"))
    return grouped.select(
        "country_code", "month", F.col("rev").cast(numbers.dec(20, 4)).alias("revenue_eur"),
        F.col("cost").cast(numbers.dec(20, 4)).alias("cost_eur"), "orders",
        numbers.percent(F.col("rev") - F.col("cost"), F.col("rev")).alias("margin_pct"))


def approx_product_order_counts(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct orders per product with a HyperLogLog++ sketch.

    The sketch is merged map-side, so unlike an exact distinct count no
    (product, order) pair has to be shuffled; repeated lines of an order never
    raise the estimate.
    """
    return lines.groupBy("fk_item").agg(
        F.approx_count_distinct("fk_sales_order", rsd).cast("bigint").alias("approx_orders"))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def order_value_quantiles(enriched: DataFrame, lines: DataFrame, quantiles=QUANTILES,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of paid order value per country (rank error about n / accuracy)."""
    revenue = order_revenue(lines)
    orders = enriched.filter(F.col("country_code").isNotNull()).select("pk_sales_order", "country_code")
    values = orders.join(revenue, F.col("pk_sales_order") == F.col("fk_sales_order"), "inner")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_country = values.groupBy("country_code").agg(
        F.percentile_approx("revenue_eur", qs, accuracy).alias("vals"), F.count(F.lit(1)).alias("orders"))
    return (per_country.select("country_code", "orders",
                               F.arrays_zip(qs.alias("q"), F.col("vals").alias("value")).alias("z"))
            .select("country_code", F.inline("z"), "orders")
            .select("country_code", "q", F.col("value").cast(D4).alias("value"), "orders"))
