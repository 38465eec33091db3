"""Small made-up shop tables for tests."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import types as T

from basketlens.sources import schemas

CAST = {T.TimestampNTZType: datetime.fromisoformat, T.DateType: date.fromisoformat, T.DecimalType: Decimal}


def table(spark, name, rows):
    """A table in its declared schema; times, dates and money are given as text."""
    schema = schemas.TABLES[name]
    kinds = [CAST.get(type(field.dataType), lambda value: value) for field in schema.fields]
    return spark.createDataFrame([tuple(None if v is None else kind(v) for kind, v in zip(kinds, row)) for row in rows], schema)


def write_tables(spark, folder, **tables):
    """Write the given tables, and all others without rows."""
    for name in schemas.TABLES:
        table(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
