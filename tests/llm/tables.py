"""Small tables for the tests, written where the jobs look for them."""

from __future__ import annotations


def write_tables(spark, folder, **tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
