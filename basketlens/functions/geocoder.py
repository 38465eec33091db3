"""Turning a stored web geocoder answer (JSON text) into a place.

Only the first result counts.  The city is the first non-empty of the address's
city, town, village and municipality, else the part of ``display_name`` before
its first comma.  Any failure (bad JSON, no result, coordinates missing or not
numeric, no name at all) gives a null place with source ``not_found``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS = T.StructType([T.StructField(n, T.StringType()) for n in
                        ("city", "town", "village", "municipality", "state")])
RESULT = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("address", ADDRESS),
])
BODY = T.ArrayType(RESULT)

PLACE = "struct<city:string,region:string,latitude:double,longitude:double,source:string>"


def _non_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def _coordinate(text: Column) -> Column:
    # 'NaN', 'Infinity' and '1d' parse as doubles but are not coordinates
    return F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast(T.DoubleType()))


def parsed_place(body: Column) -> Column:
    """A struct(city, region, latitude, longitude, source) for one answer body."""
    # as the field of an object, text after the array makes the answer invalid
    wrapped = F.from_json(F.concat(F.lit('{"results":'), body, F.lit("}")), T.StructType([T.StructField("results", BODY)]), {"mode": "PERMISSIVE"})
    first = F.try_element_at(wrapped["results"], F.lit(1))
    address = first["address"]
    display = first["display_name"]
    head = F.regexp_replace(F.substring_index(display, ",", 1), r"(?U)^\s+|\s+$", "")
    city = F.coalesce(_non_empty(address["city"]), _non_empty(address["town"]),
                      _non_empty(address["village"]), _non_empty(address["municipality"]), head)
    region = F.coalesce(address["state"], F.lit(""))
    lat, lon = _coordinate(first["lat"]), _coordinate(first["lon"])
    ok = first.isNotNull() & lat.isNotNull() & lon.isNotNull() & city.isNotNull()
    found = F.struct(city.alias("city"), region.alias("region"), lat.alias("latitude"),
                     lon.alias("longitude"), F.lit("nominatim").alias("source"))
    return F.when(ok, found).otherwise(not_found_place())


def not_found_place() -> Column:
    return F.struct(F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("region"),
                    F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
                    F.lit("not_found").alias("source"))
