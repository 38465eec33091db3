"""Reruns, incremental loads and stream restarts leave the same results."""

import os

from pyspark.sql import functions as F

from basketlens.operators import reports
from basketlens.operators.warehouse import latest_versions
from basketlens.plans import jobs
from basketlens.plans.inputs import SalesInputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sales_job_replaces_on_rerun(spark, sf001, scratch):
    first = dict(map(tuple, jobs.sales_enrichment_job(spark, sf001, scratch).collect()))
    second = dict(map(tuple, jobs.sales_enrichment_job(spark, sf001, scratch).collect()))
    assert first == second and len(first) == 6
    s = SalesInputs(spark, sf001)
    assert first["items_clean"] == s.lines.count()
    assert first["orders_enriched"] == s.cleaned_orders.count()
    assert first["top_products"] == reports.product_impact(s.lines).count()
    written = spark.read.parquet(os.path.join(scratch, "orders_enriched"))
    assert written.filter(F.col("region") == "").count() > 0


def test_sql_reports_match_queries(spark, sf001, scratch):
    counts = dict(map(tuple, jobs.sales_sql_reports_job(spark, sf001, scratch).collect()))
    s = SalesInputs(spark, sf001)
    assert counts["aov_by_city_sql"] == reports.aov_paid_orders(s.enriched, s.lines).count()
    assert counts["monthly_margin_sql"] == reports.monthly_margin(s.lines).count()
    lagged = reports.margin_lag(reports.monthly_margin(s.lines))
    assert counts["margin_alert_sql"] == reports.margin_decline_alert(lagged).count()
    assert counts["top5_products_sql"] == reports.top_products(s.lines).count()


def test_export_counts_read_back(spark, sf001, scratch):
    manifest = dict(map(tuple, jobs.export_manifest(spark, sf001, scratch).collect()))
    back = spark.read.option("header", True).csv(os.path.join(scratch, "csv", "items_clean")).count()
    assert manifest["items_clean"] == back


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in file order (row positions restart per file)."""
    n = df.count()
    ordered = df.orderBy("row_position")
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        chunk = ordered.filter((F.col("row_position") >= lo) & (F.col("row_position") < hi)).drop("row_position")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"{i:03d}.parquet"))
