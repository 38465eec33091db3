"""Loading the shop database into a star schema with history.

* Dimensions with history (products, addresses) are built from the full change
  log or extended by later changes: one row per key and day is kept with a grouped ``max`` over a struct led
  by the change time (map-side combined), and only then does a window run per
  key, over at most one row per calendar day.
* Sales bind to the version valid on the sale date with an equi-join on the
  natural key plus a range condition; versions never overlap, so the join keeps
  the line count.
* Surrogate keys are hashes of natural keys, identical on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.keys import surrogate_key
from basketlens.session import shared_dir
from basketlens.sources import schemas

# Declared column types and defaults of the shop tables.  A default of
# "load_ts" means the load timestamp.
DECLARED = {
    "categories": [("category_id", "bigint", None), ("name", "string", None), ("parent_id", "bigint", None),
                   ("created_at", "timestamp_ntz", "load_ts")],
    "products": [("product_id", "bigint", None), ("name", "string", None), ("price", "decimal(10,2)", None),
                 ("description", "string", None), ("is_available", "boolean", True),
                 ("category_id", "bigint", None), ("created_at", "timestamp_ntz", "load_ts")],
    "customers": [("customer_id", "bigint", None), ("full_name", "string", None), ("email", "string", None),
                  ("registered_at", "date", None)],
    "addresses": [("address_id", "bigint", None), ("customer_id", "bigint", None), ("street", "string", None),
                  ("city", "string", None), ("postal_code", "string", None), ("region", "string", None),
                  ("country_code", "string", None), ("is_default", "boolean", False)],
    "orders": [("order_id", "bigint", None), ("customer_id", "bigint", None), ("address_id", "bigint", None),
               ("ordered_at", "timestamp_ntz", None), ("status", "string", None)],
    "order_items": [("item_id", "bigint", None), ("order_id", "bigint", None), ("product_id", "bigint", None),
                    ("quantity", "int", None), ("unit_price", "decimal(10,2)", None),
                    ("unit_cost", "decimal(10,2)", None)],
    "transactions": [("transaction_id", "bigint", None), ("order_id", "bigint", None),
                     ("transacted_at", "timestamp_ntz", None), ("payment_method", "string", None),
                     ("amount", "decimal(10,2)", None), ("status", "string", None)],
}


def conform_table(df: DataFrame, table: str, load_ts) -> DataFrame:
    """Cast to the declared schema; absent columns get their declared default (or null).

    Columns the declaration does not know are passed through after the declared ones.
    """
    present = set(df.columns)
    cols = []
    for name, dtype, default in DECLARED[table]:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif default == "load_ts":
            cols.append(F.lit(load_ts).cast(dtype).alias(name))
        else:
            cols.append(F.lit(default).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in {n for n, _, _ in DECLARED[table]}]
    return df.select(*cols, *extra)


def category_paths(categories: DataFrame) -> DataFrame:
    """Root, depth and ' > '-joined path of every category, however deep the tree.

    Each category first points to its parent, then to its parent's parent, and so on:
    every round joins the pointers to themselves and doubles their reach.  Members of a
    cycle, categories under a parent that does not exist, and all below these never
    arrive at a root; they get nulls.
    """
    shared_dir(categories.sparkSession)  # the rounds are checkpointed
    own = F.coalesce("name", F.lit(""))
    tree = categories.select("category_id", "parent_id", own.alias("name")).checkpoint()
    reach = tree.select("category_id", F.col("parent_id").alias("up"), F.col("category_id").alias("top"))
    rooted = _follow(reach, {"top": lambda top, further: further}).select("category_id")

    walk = tree.join(rooted, "category_id").select("category_id", F.col("parent_id").alias("up"), F.col("category_id").alias("root_id"),
                                                   F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"), F.col("name").alias("path"))
    found = _follow(walk, {"root_id": lambda root, further: further, "depth": lambda depth, further: depth + further,
                           "path": lambda path, further: F.concat(further, F.lit(" > "), path)})
    return (categories.select("category_id").join(found, "category_id", "left")
            .select("category_id", F.col("root_id").cast("bigint").alias("root_id"), F.col("depth").cast("int").alias("depth"), "path"))


def _follow(steps: DataFrame, combine: dict) -> DataFrame:
    """Follow ``up`` until it is null and combine the columns on the way; rows that never arrive are left out."""
    arrived = -1
    while True:
        steps = steps.checkpoint()
        before, arrived = arrived, steps.filter("up is null").count()
        if arrived == before:  # a deeper category would have had an ancestor that arrived just now
            return steps.filter("up is null").drop("up")
        further = steps.select(F.col("category_id").alias("up"), F.col("up").alias("next"), *(F.col(c).alias(f"next_{c}") for c in combine))
        moved = steps.join(further, "up", "left")
        passed = F.col("next_" + next(iter(combine))).isNotNull()
        steps = moved.select(
            # a parent that does not exist is kept, so that its children never arrive
            "category_id", F.when(passed, F.col("next")).otherwise(F.col("up")).alias("up"),
            *(F.when(passed, step(F.col(c), F.col(f"next_{c}"))).otherwise(F.col(c)).alias(c) for c, step in combine.items()))


def dim_date(spark, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (Columns or date literals)."""
    start_c = start if isinstance(start, Column) else F.lit(start).cast("date")
    end_c = end if isinstance(end, Column) else F.lit(end).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(start_c, end_c)).alias("full_date"))
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).cast("int").alias("date_id"),
        "full_date", F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), F.weekofyear("full_date").alias("week"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))


def dim_geography(lookup: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per repaired postal code and country with its resolved place.

    ``lookup`` is the geo_waterfall table and ``keys`` the distinct postal keys
    (which carry the repaired code).  Clean codes sharing a repaired code
    resolve identically; the smallest clean code's answer is kept.
    """
    joined = (keys.filter(F.col("country_code").isNotNull())
              .join(lookup, ["postal_code_clean", "country_code"], "inner"))
    picked = joined.groupBy(F.col("psc_fixed").alias("postal_code"), "country_code").agg(
        F.min(F.struct("postal_code_clean", "city", "region")).alias("p"))
    return picked.select(surrogate_key("country_code", "postal_code").alias("geo_key"), "postal_code",
                         F.col("p.city").alias("city"), F.col("p.region").alias("region"), "country_code")


def change_history(changes: DataFrame, key: str, tracked: list[str], ts: str = "changed_at",
                   existing: DataFrame | None = None) -> DataFrame:
    """Every day on which a key was recorded, and which of these days open a version.

    Per key and calendar day the latest change counts (ties broken on the
    values, so reruns agree).  A day ``opens`` a version when a tracked value
    differs from the previous day kept (nulls equal).

    ``existing`` is an earlier result to extend; only its keys that have changes are
    returned.  Days without news are kept in it, because a change that arrives
    late can turn them into the start of a version.
    """
    columns = [F.col(key).alias(key), F.col(ts).alias(ts), *[F.col(c) for c in tracked]]
    rows = changes.select(*columns)
    if existing is not None:
        rows = rows.unionByName(existing.select(*columns).join(changes.select(key).distinct(), key, "left_semi"))
    daily = (rows.groupBy(key, F.to_date(F.col(ts)).alias("valid_from"))
             .agg(F.max(F.struct(F.col(ts).alias("_ts"), *[F.col(c) for c in tracked])).alias("v"))
             .select(key, "valid_from", F.col("v._ts").alias(ts), *[F.col(f"v.{c}").alias(c) for c in tracked]))
    w = Window.partitionBy(key).orderBy("valid_from")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    return daily.withColumn("opens", F.lag("valid_from").over(w).isNull() | ~same)


def versions(history: DataFrame, key: str, ts: str = "changed_at") -> DataFrame:
    """The validity intervals of a change history: ``valid_to`` is the next version's start, null for the current one."""
    w = Window.partitionBy(key).orderBy("valid_from")
    return (history.filter(F.col("opens")).drop("opens", ts).withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))


def scd2_versions(changes: DataFrame, key: str, tracked: list[str], ts: str = "changed_at",
                  existing: DataFrame | None = None) -> DataFrame:
    """Validity intervals from a change log, or of the changed keys of an ``existing`` history."""
    return versions(change_history(changes, key, tracked, ts, existing), key, ts)


PRODUCT_FIELDS = ["product_name", "category_id", "price"]


def product_versions(changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """A keyed version per change of a product's name, category or price."""
    return (scd2_versions(changes, "product_id", PRODUCT_FIELDS, existing=existing)
            .withColumn("product_key", surrogate_key("product_id", "valid_from")))


def scd2_product(changes: DataFrame, paths: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Product dimension with history: its versions, each with the path of its category.

    Keeps ``category_id`` beside the category path for roll-ups by category.
    With an ``existing`` change history, gives the changed products' versions.
    """
    named = product_versions(changes, existing).join(paths.select("category_id", F.col("path").alias("category")), "category_id", "left")
    return named.select(
        "product_key", "product_id", "product_name", "category", "price", "valid_from", "valid_to", "is_current", "category_id")


ADDRESS_FIELDS = ["customer_id", "street", "city", "postal_code", "region", "country_code", "is_default"]


def scd2_address(changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customer address dimension with history: a version per change of any address field.

    With an ``existing`` change history, gives the changed addresses' versions.
    """
    found = scd2_versions(changes, "address_id", ADDRESS_FIELDS, existing=existing)
    return found.select(surrogate_key("address_id", "valid_from").alias("address_key"), "address_id",
                        *ADDRESS_FIELDS, "valid_from", "valid_to", "is_current")


def current_customer_addresses(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Current address versions of known customers, with the customer's name."""
    names = customers.select("customer_id", "full_name").dropDuplicates(["customer_id"])
    return (addresses.filter(F.col("is_current")).join(names, "customer_id", "inner")
            .select("address_id", "customer_id", "full_name", "city", "postal_code", "country_code", "is_default"))


def latest_versions(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key from the row with the greatest updated_at.

    Ties go to the greatest loaded_at, then to the smallest status with nulls
    last.  Written as a grouped ``min`` over an ordering struct so that rows are
    combined map-side; a key re-sent many times never lands in one window.
    """
    cols = [c for c in feed.columns if c != key]
    order = F.struct(
        (-F.unix_micros(F.col("updated_at").cast("timestamp"))).alias("_u"),
        (-F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("_l"),
        F.col("status").isNull().alias("_sn"), F.col("status").alias("_s"),
        *[F.col(c) for c in cols])
    picked = feed.groupBy(key).agg(F.min(order).alias("r"))
    return picked.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def as_of(left: DataFrame, versions: DataFrame, key: str, on_date: str, prefix: str) -> DataFrame:
    """Left-join each row to the version of ``key`` valid on ``on_date``.

    Version columns are prefixed.  Intervals are half-open with an open end.
    """
    v = versions.select(*[F.col(c).alias(f"{prefix}{c}") for c in versions.columns])
    cond = ((F.col(key) == F.col(f"{prefix}{key}")) & (F.col(f"{prefix}valid_from") <= F.col(on_date))
            & (F.col(f"{prefix}valid_to").isNull() | (F.col(on_date) < F.col(f"{prefix}valid_to"))))
    return left.join(v, cond, "left")


def product_as_of(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each line of a known order with the product version valid on its sale date.

    ``orders`` holds one row per order (the latest version).
    """
    sales = lines.join(orders.select("order_id", F.to_date("ordered_at").alias("sale_date")), "order_id", "inner")
    bound = as_of(sales, products, "product_id", "sale_date", "pv_")
    return bound.select("item_id", "product_id", "sale_date", F.col("pv_valid_from").alias("valid_from"),
                        F.col("pv_price").alias("version_price"), F.col("pv_product_key").alias("product_key"),
                        F.col("pv_category_id").alias("category_id"))


def fact_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, addresses: DataFrame,
               geography: DataFrame) -> DataFrame:
    """One row per line of a known order with its date, product version and geography.

    Price and cost come from the line itself, so a later product price change
    never moves past revenue.  Also carries ``sale_month`` (yyyymm), the order's
    ``address_country`` and the product's ``category_id`` for roll-ups.
    """
    latest = orders.select("order_id", "address_id", "ordered_at")
    sales = lines.join(latest, "order_id", "inner").withColumn("sale_date", F.to_date("ordered_at"))
    with_product = as_of(sales, products.select("product_id", "product_key", "category_id", "valid_from", "valid_to"),
                         "product_id", "sale_date", "pv_")
    with_address = as_of(with_product, addresses.select("address_id", "postal_code", "country_code",
                                                        "valid_from", "valid_to"),
                         "address_id", "sale_date", "av_")
    geo = geography.select("geo_key", F.col("postal_code").alias("g_postal"), F.col("country_code").alias("g_country"))
    placed = with_address.join(geo, (F.col("av_postal_code") == F.col("g_postal"))
                               & (F.col("av_country_code") == F.col("g_country")), "left")
    revenue = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
    margin = (revenue - F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)")
    date_id = (F.year("sale_date") * 10000 + F.month("sale_date") * 100 + F.dayofmonth("sale_date")).cast("int")
    return placed.select(
        F.col("item_id").alias("sale_id"), date_id.alias("date_id"), F.col("pv_product_key").alias("product_key"),
        "geo_key", "order_id", "product_id", "quantity", "unit_price", "unit_cost",
        revenue.alias("revenue"), margin.alias("margin"),
        (F.year("sale_date") * 100 + F.month("sale_date")).cast("int").alias("sale_month"),
        F.col("av_country_code").alias("address_country"), F.col("pv_category_id").alias("category_id"))


FACT_COLUMNS = ["sale_id", "date_id", "product_key", "geo_key", "order_id", "product_id", "quantity",
                "unit_price", "unit_cost", "revenue", "margin"]


def _period_totals(fact: DataFrame, by: list[Column]) -> DataFrame:
    return fact.groupBy(*by).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("margin"), F.lit(0)).cast("decimal(20,2)").alias("margin"),
        F.count(F.lit(1)).alias("lines"))


def star_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and margin by year, month and the order address's country."""
    return _period_totals(fact, [(F.col("sale_month") / 100).cast("int").alias("year"),
                                 (F.col("sale_month") % 100).cast("int").alias("month"),
                                 F.col("address_country").alias("country_code")])


def category_revenue(fact: DataFrame, paths: DataFrame) -> DataFrame:
    """Revenue and margin by year, month and top-level category of the sold product version."""
    roots = paths.select(F.col("category_id").alias("c_id"), "root_id")
    rooted = fact.join(roots, F.col("category_id") == F.col("c_id"), "left")
    return _period_totals(rooted, [(F.col("sale_month") / 100).cast("int").alias("year"),
                                   (F.col("sale_month") % 100).cast("int").alias("month"), F.col("root_id")])


def fact_line_reconciliation(lines: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per sale month: line count and revenue of the source lines against the fact table."""
    source = (lines.join(orders.select("order_id", "ordered_at"), "order_id", "inner")
              .groupBy((F.year("ordered_at") * 100 + F.month("ordered_at")).cast("int").alias("year_month"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("line_revenue")))
    loaded = fact.groupBy(F.col("sale_month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").cast("decimal(20,2)").alias("fact_revenue"))
    joined = source.join(loaded, "year_month", "full")
    return joined.select(
        "year_month", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("line_revenue", F.lit(0)).cast("decimal(20,2)").alias("line_revenue"),
        F.coalesce("fact_revenue", F.lit(0)).cast("decimal(20,2)").alias("fact_revenue"),
        (F.coalesce("fact_revenue", F.lit(0)) - F.coalesce("line_revenue", F.lit(0))).cast("decimal(20,2)").alias("diff"))
