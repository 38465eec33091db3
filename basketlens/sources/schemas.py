"""Declared schemas of every input table.

Raw exports are text by design: the shop's export tool writes everything as text
and inference would turn postal codes such as ``01001`` into numbers.  Only the
order timestamp is typed, because the parquet export stores it as a timestamp.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(10, 2)


def struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDER = struct(
    ("pk_sales_order", S), ("created_at", TS), ("country_code", S), ("postal_code", S),
    ("currency", S), ("currency_rate", S))

# The same export when it arrives as CSV: every column text, timestamps parsed later.
SALES_ORDER_TEXT = struct(*[(f.name, S) for f in SALES_ORDER.fields])

SALES_ORDER_ITEM = struct(
    ("pk_sales_order_item", S), ("fk_sales_order", S), ("fk_item", S),
    ("product_price_local_currency", S), ("product_cost_eur", S), ("sold_qty", S))

GAZETTEER = struct(
    ("postal_code", S), ("country_code", S), ("place_name", S), ("state_name", S),
    ("latitude", D), ("longitude", D))

GEOCODER_RESPONSES = struct(("country_code", S), ("psc_fixed", S), ("body", S), ("fetched_at", TS))

PRODUCT_CATALOG = struct(
    ("fk_item", S), ("name", S), ("category", S), ("grams", I), ("price", MONEY),
    ("is_volatile", B), ("last_reviewed_on", DT))

COMPETITOR_OFFERS = struct(
    ("competitor", S), ("name", S), ("grams", I), ("price", MONEY), ("is_promo", B), ("observed_on", DT))

CATEGORIES = struct(("category_id", L), ("name", S), ("parent_id", L), ("created_at", TS))

PRODUCT_CHANGES = struct(
    ("product_id", L), ("product_name", S), ("category_id", L), ("price", MONEY), ("changed_at", TS))

CUSTOMERS = struct(("customer_id", L), ("full_name", S), ("email", S), ("registered_at", DT))

ADDRESS_CHANGES = struct(
    ("address_id", L), ("customer_id", L), ("street", S), ("city", S), ("postal_code", S),
    ("region", S), ("country_code", S), ("is_default", B), ("changed_at", TS))

SHOP_ORDERS = struct(
    ("order_id", L), ("customer_id", L), ("address_id", L), ("ordered_at", TS), ("status", S),
    ("updated_at", TS), ("loaded_at", TS))

ORDER_LINES = struct(
    ("item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", MONEY),
    ("unit_cost", MONEY))

OFFER_LISTINGS = struct(("offer_id", L), ("competitor", S), ("name", S), ("grams", I))

OFFER_REVIEWS = struct(("offer_id", L), ("fk_item", S), ("is_match", B), ("split", S))

TABLES = {
    "sales_order": SALES_ORDER,
    "sales_order_item": SALES_ORDER_ITEM,
    "gazetteer": GAZETTEER,
    "geocoder_responses": GEOCODER_RESPONSES,
    "product_catalog": PRODUCT_CATALOG,
    "competitor_offers": COMPETITOR_OFFERS,
    "categories": CATEGORIES,
    "product_changes": PRODUCT_CHANGES,
    "customers": CUSTOMERS,
    "address_changes": ADDRESS_CHANGES,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "offer_listings": OFFER_LISTINGS,
    "offer_reviews": OFFER_REVIEWS,
}
