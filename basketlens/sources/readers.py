"""Reading the raw exports and the shop tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import table_path
from basketlens.sources import schemas

ROW_POSITION = "row_position"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named parquet table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a raw export and record each row's 0-based position within its file.

    The position is what keep-first rules order by.  For parquet it is the hidden
    ``_metadata.row_index`` column, which stays correct however the file is split
    across tasks.  CSV files carry no row index, so there the position is the file's
    path and a number that rises along the file.  Fields may hold line breaks, so a CSV
    file is read whole by one task; large exports should come as many files, named in order.
    An empty field is null and a quoted empty one is empty text.
    """
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        return df.select(*df.columns, F.col("_metadata.row_index").alias(ROW_POSITION))
    if fmt == "csv":
        text_schema = schemas.struct(*[(f.name, schemas.S) for f in schema.fields])
        # a null marker that no text holds keeps empty text apart from null
        df = (spark.read.schema(text_schema).option("header", True).option("multiLine", True).option("escape", '"')
              .option("emptyValue", "").option("nullValue", "\0").csv(path))
        position = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
        casts = [F.col(f.name).cast(f.dataType).alias(f.name) if f.dataType != schemas.S else F.col(f.name)
                 for f in schema.fields]
        return df.select(*casts, position.alias(ROW_POSITION))
    raise ValueError(f"unsupported export format: {fmt}")


def read_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "sales_order"), schemas.SALES_ORDER)


def read_sales_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "sales_order_item"), schemas.SALES_ORDER_ITEM)
