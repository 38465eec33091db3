"""Resolving postal codes to places.

Each distinct lookup key is resolved once (an e-shop has far fewer postal codes
than orders), then the answers are joined back to the orders.  The lookup table
is bounded by the postal code domain - a valid code is 3 to 5 digits, so there
are at most 111,000 codes per country - which is what makes it safe to
broadcast to every task that enriches orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import geocoder

PLACE_FIELDS = ["city", "region", "latitude", "longitude"]


def distinct_postal_keys(cleaned_orders: DataFrame) -> DataFrame:
    """Distinct (postal_code_clean, psc_fixed, country_code) over orders with a valid code."""
    return (cleaned_orders.filter(F.col("postal_code_valid"))
            .select("postal_code_clean", "psc_fixed", "country_code").distinct())


def gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    """One usable entry per (country_code, postal_code): exact copies collapse, nameless entries drop."""
    return (gazetteer.filter(F.col("place_name").isNotNull())
            .select("country_code", "postal_code", "place_name", "state_name", "latitude", "longitude")
            .dropDuplicates(["country_code", "postal_code"]))


def gazetteer_lookup(keys: DataFrame, gazetteer: DataFrame, countries=("HU",)) -> DataFrame:
    """Offline lookup of ``psc_fixed`` for keys of the given countries; misses get nulls."""
    wanted = keys.filter(F.col("country_code").isin(list(countries)))
    entries = gazetteer_entries(gazetteer).withColumnRenamed("country_code", "g_country")
    hit = (F.col("country_code") == F.col("g_country")) & (F.col("psc_fixed") == F.col("postal_code"))
    joined = wanted.join(entries, hit, "left")
    found = F.col("g_country").isNotNull()
    return joined.select(
        "postal_code_clean", "country_code", "psc_fixed",
        F.col("place_name").alias("city"), F.col("state_name").alias("region"),
        "latitude", "longitude", F.when(found, F.lit("pgeocode")).alias("source"))


def parse_geocoder_responses(responses: DataFrame) -> DataFrame:
    """One parsed place per (country_code, psc_fixed) of the stored answers."""
    distinct = responses.dropDuplicates(["country_code", "psc_fixed"])
    place = geocoder.parsed_place(F.col("body")).alias("place")
    return distinct.select("country_code", "psc_fixed", place).select(
        "country_code", "psc_fixed", *[F.col(f"place.{c}").alias(c) for c in PLACE_FIELDS + ["source"]])


def geo_waterfall(keys: DataFrame, gazetteer: DataFrame, responses: DataFrame,
                  gazetteer_countries=("HU",)) -> DataFrame:
    """Resolve every key with a country: gazetteer first where it is used, else the stored answer.

    The four place values are chosen as one struct, so a key never mixes a city from
    one source with coordinates from another.
    """
    keyed = keys.filter(F.col("country_code").isNotNull())
    offline = (gazetteer_lookup(keyed, gazetteer, gazetteer_countries)
               .filter(F.col("source").isNotNull())
               .select("postal_code_clean", "country_code",
                       F.struct(*PLACE_FIELDS, "source").alias("offline")))
    online = (parse_geocoder_responses(responses)
              .select(F.col("country_code").alias("r_country"), F.col("psc_fixed").alias("r_psc"),
                      F.struct(*PLACE_FIELDS, "source").alias("online")))
    joined = (keyed.join(offline, ["postal_code_clean", "country_code"], "left")
              .join(online, (F.col("country_code") == F.col("r_country")) & (F.col("psc_fixed") == F.col("r_psc")),
                    "left"))
    place = F.coalesce(F.col("offline"), F.col("online"), geocoder.not_found_place())
    return joined.select("postal_code_clean", "country_code", place.alias("p")).select(
        "postal_code_clean", "country_code", *[F.col(f"p.{c}").alias(c) for c in PLACE_FIELDS + ["source"]])


def enrich_orders(cleaned_orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """The orders_enriched table: every cleaned order with its resolved place.

    ``lookup`` is the geo_waterfall result (one row per key).  It is small unless country
    codes are dirty, so adaptive execution decides by its measured size how to join it.
    """
    places = lookup.select(
        F.col("postal_code_clean").alias("l_code"), F.col("country_code").alias("l_country"),
        *PLACE_FIELDS, "source")
    match = ((F.col("postal_code_clean") == F.col("l_code")) & (F.col("country_code") == F.col("l_country"))
             & F.col("postal_code_valid"))
    return cleaned_orders.join(places, match, "left").drop("l_code", "l_country")


ENRICHED_COLUMNS = ["pk_sales_order", "created_at", "country_code", "postal_code_clean", "postal_code_valid",
                    "city", "region", "latitude", "longitude", "source"]


def geo_cache_misses(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """Keys with a country that the cache does not hold yet; only these need resolving."""
    held = cache.select("postal_code_clean", "country_code")
    return (keys.filter(F.col("country_code").isNotNull())
            .join(held, ["postal_code_clean", "country_code"], "left_anti")
            .select("postal_code_clean", "psc_fixed", "country_code"))


def geo_coverage(enriched: DataFrame) -> DataFrame:
    """Orders with and without a city, per country and overall ('ALL')."""
    found = F.count_if(F.col("city").isNotNull())
    per = (enriched.rollup("country_code")
           .agg(F.count(F.lit(1)).alias("orders"), found.alias("found"), F.grouping("country_code").alias("g"))
           .filter((F.col("g") == 1) | F.col("country_code").isNotNull()))
    def pct(c):
        share = F.col(c).cast("decimal(20,0)") * F.lit(100) / F.col("orders").cast("decimal(20,0)")
        return F.round(share, 1).cast("decimal(5,1)")

    return (per.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("country_code")).alias("scope"),
                       "orders", "found", (F.col("orders") - F.col("found")).alias("not_found"))
            .select("scope", "orders", "found", "not_found",
                    pct("found").alias("found_pct"), pct("not_found").alias("not_found_pct")))


def geo_source_mix(lookup: DataFrame) -> DataFrame:
    """Number of lookup keys per source."""
    return lookup.groupBy("source").agg(F.count(F.lit(1)).alias("keys"))


def top_cities_by_orders(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k city names with most orders, regardless of country; ties by name."""
    return (enriched.filter(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("orders").desc(), F.col("city").asc()).limit(k))
