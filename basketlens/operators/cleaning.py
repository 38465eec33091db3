"""Cleaning the order and line exports and pricing each line in EUR.

The export repeats records: exact copies and altered re-exports that always come
later in the file.  Keep-first therefore orders by the row's file position.  It
is written as a grouped ``min`` over a struct led by the position, so Spark
combines rows map-side before the shuffle: a key repeated millions of times
still reaches the reducer as one row per map task, and no key is ever gathered
into a single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import numbers, postal
from basketlens.sources.readers import ROW_POSITION

ORDER_COLUMNS = ["pk_sales_order", "created_at", "country_code", "postal_code", "currency", "currency_rate"]
ITEM_COLUMNS = ["pk_sales_order_item", "fk_sales_order", "fk_item", "product_price_local_currency",
                "product_cost_eur", "sold_qty"]


def keep_first(df: DataFrame, keys: list[str], order_col: str = ROW_POSITION) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``, all columns kept."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_first")
    picked = df.groupBy(*keys).agg(first)
    return picked.select(*[F.col(c) for c in keys], F.col(f"_first.{order_col}").alias(order_col),
                         *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """First record per ``pk_sales_order`` in file order; values pass through unchanged."""
    return keep_first(orders, ["pk_sales_order"]).select(*ORDER_COLUMNS)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicated orders with ``postal_code_clean``, ``postal_code_valid`` and ``psc_fixed``.

    Adds the three postal columns to every column of the deduplicated orders.
    """
    return with_postal_columns(dedupe_orders(orders))


def with_postal_columns(deduped: DataFrame) -> DataFrame:
    """Add ``postal_code_clean``, ``postal_code_valid`` and ``psc_fixed`` to deduplicated orders."""
    clean = postal.clean_code(F.col("postal_code"))
    return (deduped
            .withColumn("postal_code_clean", clean)
            .withColumn("postal_code_valid", postal.is_valid_code(F.col("postal_code_clean")))
            .withColumn("psc_fixed", postal.repaired_code(F.col("postal_code_clean"),
                                                          F.col("postal_code_valid"), F.col("country_code"))))


def first_item_records(items: DataFrame) -> DataFrame:
    """First record per ``pk_sales_order_item`` in file order, before dropping anything."""
    return keep_first(items, ["pk_sales_order_item"]).select(*ITEM_COLUMNS)


def dedupe_items(items: DataFrame) -> DataFrame:
    """First record per line key; then lines whose kept record has no product are dropped."""
    return first_item_records(items).filter(F.col("fk_item").isNotNull())


def repeated_items(items: DataFrame) -> DataFrame:
    """Line keys with more than one record, and their number ``n``; a null key is always listed.

    ``scattered`` tells those that name several orders, or have so many records that one task should not get them all.
    """
    order = F.xxhash64("fk_sales_order")
    counted = items.groupBy("pk_sales_order_item").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("low"), F.max(order).alias("high"))
    return (counted.filter((F.col("n") > 1) | F.col("pk_sales_order_item").isNull())
            .select("pk_sales_order_item", "n", ((F.col("low") != F.col("high")) | (F.col("n") > 100)).alias("scattered")))


def first_item_records_by_order(items: DataFrame, scattered: DataFrame) -> DataFrame:
    """The same records as ``first_item_records``, laid out by order, so that they meet their orders without another shuffle.

    Records of a line nearly always name the same order, so they are compared where the order's lines lie.
    Only the keys in ``scattered`` are looked for everywhere.  Product keys of hexadecimal digits, which
    hardly compress, are shuffled as bytes.
    """
    key = "pk_sales_order_item"
    apart = F.col(key).eqNullSafe(F.col("scattered_item"))
    scattered = scattered.select(F.col(key).alias("scattered_item"))
    found = keep_first(items.join(scattered, apart, "left_semi"), [key])
    digits = F.when(F.col("fk_item").rlike("^([0-9a-f]{2})+\\z"), F.unhex("fk_item"))
    packed = (items.join(scattered, apart, "left_anti").unionByName(found).withColumn("item_bytes", digits)
              .withColumn("fk_item", F.when(F.col("item_bytes").isNull(), F.col("fk_item"))))
    by_order = (packed.repartition("fk_sales_order")
                .withColumn("fk_item", F.coalesce("fk_item", F.lower(F.hex("item_bytes")))).select(*items.columns))
    return keep_first(by_order, ["fk_sales_order", key]).select(*ITEM_COLUMNS)


def price_lines(lines: DataFrame) -> DataFrame:
    """EUR economics of each line.

    ``lines`` holds the line columns plus the order's ``currency_rate`` (text) and
    ``created_at``.  Unparseable numbers become 0, an unparseable rate 1.  An amount of more than
    14 digits before the point is null, and so is what follows from it.
    """
    price = numbers.parse_decimal("product_price_local_currency", 22, 8, 0)
    unit_cost = numbers.parse_decimal("product_cost_eur", 22, 8, 0)
    qty = numbers.parse_decimal("sold_qty", 12, 3, 0)
    rate = numbers.parse_decimal("currency_rate", 18, 8, 1)
    return (lines
            .withColumn("currency_rate", rate)
            .withColumn("sold_qty", qty)
            .withColumn("price_eur", numbers.round_to(price * F.col("currency_rate"), 4))
            .withColumn("revenue_eur", numbers.round_to(F.col("price_eur") * F.col("sold_qty"), 4))
            .withColumn("cost_eur", numbers.round_to(unit_cost * F.col("sold_qty"), 4))
            .withColumn("margin_eur", (F.col("revenue_eur") - F.col("cost_eur")).try_cast(numbers.dec(18, 4)))
            .withColumn("margin_pct", numbers.percent(F.col("margin_eur"), F.col("revenue_eur")))
            .withColumn("month", F.date_format(F.col("created_at"), "yyyy-MM")))


CLEAN_LINE_COLUMNS = ["pk_sales_order_item", "fk_sales_order", "fk_item", "currency", "currency_rate",
                      "sold_qty", "price_eur", "revenue_eur", "cost_eur", "margin_eur", "margin_pct", "month"]


def clean_lines(orders: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The items_clean table: deduplicated lines priced in EUR with their order's month.

    Lines are left-joined to the deduplicated orders, so orphan lines stay with a
    null currency and month and a rate of 1.  Only the three order columns the
    pricing needs cross the join.
    """
    # keep-first carries every column it keeps through its aggregate, so the
    # order side is narrowed to what pricing needs before deduplicating
    narrow = orders.select("pk_sales_order", "currency", "currency_rate", "created_at", ROW_POSITION)
    return lines_of_orders(keep_first(narrow, ["pk_sales_order"]).drop(ROW_POSITION), items, keep)


def lines_of_orders(orders: DataFrame, items: DataFrame, keep: list[str] | None = None,
                    scattered: DataFrame | None = None) -> DataFrame:
    """The clean lines for orders that are deduplicated already; ``keep`` adds columns of the order.

    With the ``scattered`` keys of ``repeated_items``, the lines are shuffled once instead of twice.
    """
    first = first_item_records(items) if scattered is None else first_item_records_by_order(items, scattered)
    joined = first.filter(F.col("fk_item").isNotNull()).join(orders, F.col("fk_sales_order") == F.col("pk_sales_order"), "left")
    columns = CLEAN_LINE_COLUMNS + [c for c in (keep or []) if c not in CLEAN_LINE_COLUMNS]
    return price_lines(joined).select(*columns)


def mark_order_products(lines: DataFrame) -> DataFrame:
    """Add ``first_in_order``: true for one line of each product in an order, a paid one if there is any.

    Counting these lines gives the distinct orders of a product.  Clean lines lie by order already
    when they have met their orders, so marking them there needs no shuffle.
    """
    paid_first = Window.partitionBy("fk_sales_order", "fk_item").orderBy(F.coalesce(F.col("price_eur") > 0, F.lit(False)).desc())
    return lines.withColumn("first_in_order", F.col("fk_sales_order").isNotNull() & (F.row_number().over(paid_first) == 1))


def paid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a positive EUR price: the base of AOV, monthly margin and alerts."""
    return lines.filter(F.col("price_eur") > 0)


def is_numeric_text(col: Column) -> Column:
    """True when trimmed text parses as a decimal number."""
    return numbers.strip_blanks(col).try_cast("decimal(38,10)").isNotNull()
