"""Figures of past months, and which loads changed them after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MONEY = "decimal(20,2)"


def month_figures(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Each month's revenue after every load of the order feed that touched it.

    After a load an order has its latest version (by ``updated_at``, then ``loaded_at``, then the smallest
    status, nulls last) of the rows loaded so far, and counts in the month of that version's ``ordered_at``.
    Its net revenue is 0 while it is cancelled or returned.

    Returns ``loaded_at``, ``sale_month``, ``orders_changed`` (orders that came, left or changed their net
    revenue), both revenues and their changes by this load.  Each order meets one row per load that
    sent it, however often it was repeated there.
    """
    version = F.struct(
        (-F.unix_micros(F.col("updated_at").cast("timestamp"))).alias("u"), (-F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("l"),
        F.col("status").isNull().alias("unknown"), "status", "ordered_at")
    sent = feed.groupBy("order_id", "loaded_at").agg(F.min(version).alias("version"))
    by_load = Window.partitionBy("order_id").orderBy("loaded_at")
    now = sent.withColumn("version", F.min("version").over(by_load))
    revenue = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(_MONEY).alias("revenue"))
    zero = F.lit(0).cast(_MONEY)
    priced = (now.join(revenue, "order_id", "left").withColumn("revenue", F.coalesce("revenue", zero))
              .withColumn("month", F.date_format("version.ordered_at", "yyyy-MM"))
              .withColumn("net", F.when(F.col("version.status").isin("cancelled", "returned"), zero).otherwise(F.col("revenue"))))
    moves = priced.select("loaded_at", "month", "revenue", "net", F.lag(F.struct("month", "net")).over(by_load).alias("old"))
    entry = lambda month, change, net: F.struct(month.alias("sale_month"), change.cast(_MONEY).alias("change"), net.cast(_MONEY).alias("net_change"))
    stays = F.col("old.month") == F.col("month")
    entries = (F.when(stays & (F.col("old.net") == F.col("net")), F.array())
               .when(stays, F.array(entry(F.col("month"), zero, F.col("net") - F.col("old.net"))))
               .otherwise(F.array(entry(F.col("month"), F.col("revenue"), F.col("net")), entry(F.col("old.month"), -F.col("revenue"), -F.col("old.net")))))
    changes = (moves.select("loaded_at", F.inline(entries)).filter("sale_month is not null").groupBy("loaded_at", "sale_month")
               .agg(F.count(F.lit(1)).alias("orders_changed"), F.sum("change").cast(_MONEY).alias("revenue_change"), F.sum("net_change").cast(_MONEY).alias("net_revenue_change")))
    so_far = Window.partitionBy("sale_month").orderBy("loaded_at")  # one row per load at most
    total = lambda column: F.sum(column).over(so_far).cast(_MONEY)
    return changes.select("loaded_at", "sale_month", "orders_changed", total("revenue_change").alias("revenue"), "revenue_change",
                          total("net_revenue_change").alias("net_revenue"), "net_revenue_change")


def closed_month_changes(figures: DataFrame) -> DataFrame:
    """The figures that a load changed in months before its own."""
    return figures.filter(F.col("sale_month") < F.date_format("loaded_at", "yyyy-MM"))
