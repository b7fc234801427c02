"""Loading of the raw marketplace tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables of one daily export, as the load receives them.
RAW_TABLES = ("hubs", "channels", "stores", "drivers", "food_orders",
              "deliveries", "payments", "places")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
