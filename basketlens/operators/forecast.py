"""Monthly demand forecast per product, to feed pricing decisions.

Each product's monthly sold quantity over the last ``history`` calendar months
(missing months count as 0) is fitted with a least-squares line, and the line
is extended ``horizon`` months ahead, floored at 0.  The fit needs only five
sums per product (n, sum t, sum y, sum ty, sum tt), so it is one grouped
aggregation with map-side combining; no product's series is ever collected
into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import numbers


def month_index(month: Column) -> Column:
    """'YYYY-MM' to a running month number."""
    d = F.to_date(F.concat(month, F.lit("-01")))
    return F.year(d) * 12 + F.month(d) - 1


def index_month(idx: Column) -> Column:
    return F.format_string("%04d-%02d", (idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def monthly_quantity(lines: DataFrame) -> DataFrame:
    """Sold quantity per product and month (lines with a month)."""
    return (lines.filter(F.col("month").isNotNull() & F.col("fk_item").isNotNull())
            .groupBy("fk_item", month_index(F.col("month")).alias("t"))
            .agg(F.sum("sold_qty").alias("qty")))


def demand_forecast(lines: DataFrame, horizon: int = 3, history: int = 12, last_month: Column | None = None) -> DataFrame:
    """Forecast rows (fk_item, month, forecast_qty, fitted_months, slope) for the next ``horizon`` months.

    ``last_month`` ('YYYY-MM') ends the history; by default the latest month sold.
    """
    monthly = monthly_quantity(lines)
    last = (monthly.agg(F.max("t")).scalar() if last_month is None else month_index(last_month))
    window = monthly.filter((F.col("t") > last - history) & (F.col("t") <= last))
    # also products that did not sell in this time, whose forecast is 0
    products = monthly.select("fk_item").distinct()
    grid = products.select("fk_item", F.explode(F.sequence(last - history + 1, last)).alias("t"))
    series = grid.join(window, ["fk_item", "t"], "left").withColumn(
        "y", F.coalesce(F.col("qty"), F.lit(0)).cast("double")).withColumn("x", (F.col("t") - last).cast("double"))
    fit = series.groupBy("fk_item").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fitted.select("fk_item", "slope", "intercept", "n",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    value = F.greatest(F.col("intercept") + F.col("slope") * F.col("h"), F.lit(0.0))
    return ahead.select(
        "fk_item", index_month(last + F.col("h")).alias("month"),
        numbers.round_to(value.cast("decimal(20,6)"), 3).alias("forecast_qty"),
        F.col("n").cast("int").alias("fitted_months"), F.round("slope", 4).alias("slope"))
