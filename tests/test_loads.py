"""Loads keep working on an export without orders."""

from __future__ import annotations

from orderhouse.sources.store import TableStore


def test_partitioned_table_without_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "empty_loads")
    none = spark.createDataFrame([], "order_id long, day date")
    assert store.publish("orders", none, partition_by=["day"]) == 0
    assert store.table("orders").columns == ["order_id", "day"] and store.count("orders") == 0
    some = spark.sql("select 1L as order_id, date'2021-01-02' as day")
    assert store.publish("orders", some, partition_by=["day"]) == 1 and store.count("orders") == 1
