"""The demand forecast recovers a clean trend and beats a flat guess on held-out months."""

from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.operators import forecast
from basketlens.plans.inputs import SalesInputs


def test_linear_trend_is_recovered(spark):
    rows = [("p", f"2024-{m:02d}", Decimal(10 + 2 * m)) for m in range(1, 13)]
    rows += [("q", "2024-12", Decimal(5))]  # a single month: flat forecast
    lines = spark.createDataFrame(rows, "fk_item string, month string, sold_qty decimal(12,3)")
    got = {(r.fk_item, r.month): float(r.forecast_qty) for r in forecast.demand_forecast(lines, horizon=2).collect()}
    assert got[("p", "2025-01")] == 36.0 and got[("p", "2025-02")] == 38.0
    assert got[("q", "2025-01")] >= 0.0


def test_held_out_months(spark, sf001):
    lines = SalesInputs(spark, sf001).lines
    actual = forecast.monthly_quantity(lines)
    last = actual.agg(F.max("t")).first()[0]
    cutoff = f"{(last - 3) // 12:04d}-{(last - 3) % 12 + 1:02d}"
    predicted = forecast.demand_forecast(lines, horizon=3, history=12, last_month=F.lit(cutoff))
    held = (predicted.withColumn("t", forecast.month_index(F.col("month")))
            .join(actual, ["fk_item", "t"], "left").fillna(0, ["qty"]))
    err = held.agg(F.avg(F.abs(F.col("forecast_qty") - F.col("qty"))).alias("model"),
                   F.avg(F.abs(F.col("qty"))).alias("zero")).first()
    assert float(err.model) < float(err.zero)
