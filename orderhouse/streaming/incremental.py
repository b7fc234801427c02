"""Incremental loads of order exports and new stores with Structured Streaming.

Sources are folders of Parquet files that grow as exports arrive; every run
is ``trigger(availableNow=True)`` with a checkpoint location, so a stopped
run resumes after the last committed file.

Orders have no lateness bound and a re-sent order replaces its earlier
version whenever it arrives.  Each micro-batch therefore only adds its latest
row per key to a ``SnapshotTable``, at the cost of its own size, and a run ends
by merging the batches into a new snapshot once there are enough of them.

Deliveries and payments arrive on streams of their own, before or after their
orders.  Both sides are kept current, and the fact takes day and store from the
order's current version when it is read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from orderhouse.operators import cleaning
from orderhouse.operators.geocode import enrich_geography
from orderhouse.plans import warehouse as wh
from orderhouse.plans.loads import FACT_ORDERS_SQL
from orderhouse.streaming.snapshots import MERGE_AFTER, SnapshotTable, VersionTable

log = logging.getLogger(__name__)

def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder yet; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def order_stream(spark: SparkSession, source: str, schema: StructType, max_files: int = 8) -> DataFrame:
    """Order export rows as a stream from a folder of Parquet files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


VERSION = "__version"


def fact_rows(orders: DataFrame) -> DataFrame:
    """Per-row part of the order fact load, with a key that ranks versions as the batch cleaning does."""
    rules = cleaning.FOOD_DELIVERY_RULES["food_orders"]
    versions = cleaning.order_versions(orders)
    others = [c for c in versions.columns if c not in ("order_id", rules.dedup_order)]
    versioned = versions.withColumn(VERSION, F.struct(rules.dedup_order, *others))
    row_rules = cleaning.TableRules(mode=rules.mode, columns=rules.columns + (VERSION,), fill=rules.fill, bands=rules.bands)
    return cleaning.clean_table(versioned, row_rules).select(
        F.col("order_id").alias("id_order"), F.to_date("order_moment_created").alias("id_date"), *wh.FACT_ORDER_COLUMNS[2:], VERSION)


def take_in(spark: SparkSession, source: str, schema: StructType, table: SnapshotTable,
            prepare: Callable[[DataFrame], DataFrame], checkpoint: str, max_files: int,
            columns: Collection[str] | None = None) -> DataFrame:
    """Add the prepared rows of all files not yet taken in to ``table``, and return its current rows.

    ``columns``, if given, must name the keys and the columns that rank rows;
    no others are read back.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(prepare(batch))
        log.info("%s: added batch %d", table.path, batch_id)

    run_available(order_stream(spark, source, schema, max_files), handle, checkpoint)
    stored = prepare(spark.createDataFrame([], schema)).schema
    table.merge(spark, stored, MERGE_AFTER)
    return table.read(spark, stored if columns is None else StructType([f for f in stored if f.name in columns]))


def order_fact_stream(spark: SparkSession, source: str, schema: StructType, state: str, checkpoint: str,
                      max_files: int = 8, columns: Collection[str] = wh.FACT_ORDER_COLUMNS) -> DataFrame:
    """Keep the order fact current from an export stream; returns ``columns`` of the current fact, ``id_order`` among them."""
    table = VersionTable(state, ["id_order"], VERSION)
    return take_in(spark, source, schema, table, fact_rows, checkpoint, max_files, (*columns, VERSION)).select(*columns)


class Feed(NamedTuple):
    """A folder of Parquet files that exports arrive in, and their schema."""

    source: str
    schema: StructType


def _child_fact_stream(spark: SparkSession, orders: Feed, children: Feed, key: str, prepare: Callable[[DataFrame], DataFrame],
                       fact: Callable[[DataFrame, DataFrame], DataFrame], state: str, checkpoint: str, max_files: int) -> DataFrame:
    # Rows that share a key are copies, so any order among them will do.
    rows = take_in(spark, *children, VersionTable(f"{state}/rows", [key], key), prepare, f"{checkpoint}/rows", max_files)
    # The stored fact is whole; only what a child row takes from its order is read and shuffled.
    facts = order_fact_stream(spark, *orders, f"{state}/orders", f"{checkpoint}/orders", max_files, ("id_order", "id_date", "store_id"))
    return fact(rows, facts)


def delivery_fact_stream(spark: SparkSession, orders: Feed, deliveries: Feed, state: str, checkpoint: str,
                         max_files: int = 8) -> DataFrame:
    """Keep the delivery fact current from exports of orders and deliveries that arrive in any order; returns it.

    A delivery whose order has not arrived has no day and store -1.
    """
    return _child_fact_stream(spark, orders, deliveries, "delivery_id", cleaning.clean_deliveries, wh.fact_deliveries, state,
                              checkpoint, max_files)


def payment_fact_stream(spark: SparkSession, orders: Feed, payments: Feed, state: str, checkpoint: str,
                        max_files: int = 8) -> DataFrame:
    """Keep the payment fact current, as ``delivery_fact_stream`` does for deliveries."""
    return _child_fact_stream(spark, orders, payments, "payment_id", lambda batch: batch, wh.fact_payments, state, checkpoint,
                              max_files)


class OrderHistory(SnapshotTable):
    """Each order's current fact row, how often it was exported and when last."""

    def combine(self, rows: DataFrame) -> DataFrame:
        packed = F.struct(VERSION, *(c for c in rows.columns if c not in (VERSION, "id_order", "n_rows", "last_exported_at")))
        found = rows.groupBy("id_order").agg(F.max(packed).alias("current"), F.sum("n_rows").alias("n_rows"),
                                             F.max("last_exported_at").alias("last_exported_at"))
        return found.select("id_order", "current.*", "n_rows", "last_exported_at").select(*rows.columns)


def history_rows(orders: DataFrame) -> DataFrame:
    return fact_rows(orders).withColumns({"n_rows": F.lit(1).cast("long"), "last_exported_at": F.col(VERSION)["exported_at"]})


def order_history_stream(spark: SparkSession, source: str, schema: StructType, state: str, checkpoint: str,
                         max_files: int = 8, merge_after: int = 1) -> DataFrame:
    """Count order exports into a snapshot with one row per order; returns its current rows.

    Batches are known by their number, so a repeated one counts once.  A run
    merges when at least ``merge_after`` batches are newer than the snapshot.
    """
    table = OrderHistory(state, ["id_order"])
    run_available(order_stream(spark, source, schema, max_files),
                  lambda batch, batch_id: table.add(history_rows(batch), batch_id), checkpoint)
    stored = history_rows(spark.createDataFrame([], schema)).schema
    table.merge(spark, stored, merge_after)
    return table.read(spark, stored)


def daily_history(history: DataFrame) -> DataFrame:
    """Orders and export rows by the order's current day, with the last export among them."""
    return history.groupBy("id_date").agg(F.count("*").alias("n_orders"), F.sum("n_rows").alias("n_rows"),
                                          F.max("last_exported_at").alias("last_exported_at"))


ORDER_HISTORY_SQL = f"""
SELECT f.id_date, count(*) AS n_orders, CAST(sum(r.n_rows) AS BIGINT) AS n_rows, max(r.last_exported_at) AS last_exported_at
FROM ({FACT_ORDERS_SQL}) f JOIN (
    SELECT order_id, count(*) AS n_rows, max(exported_at) AS last_exported_at FROM food_orders GROUP BY order_id
) r ON r.order_id = f.id_order
GROUP BY f.id_date"""


def order_dedup_stream(spark: SparkSession, source: str, schema: StructType, state: str, checkpoint: str,
                       max_files: int = 8) -> DataFrame:
    """Keep every whole export row that may be an order's latest; returns the latest ones."""
    table = VersionTable(state, ["order_id"], "exported_at")
    return take_in(spark, source, schema, table, lambda batch: batch, checkpoint, max_files).select(*schema.fieldNames())


def daily_count_stream(spark: SparkSession, source: str, schema: StructType, state: str, checkpoint: str,
                       max_files: int = 8) -> DataFrame:
    """Daily counts of current order versions.

    A late or re-sent order counts on the day of its latest version only.
    """
    table = VersionTable(state, ["order_id"], "exported_at")
    current = take_in(spark, source, schema, table, cleaning.order_versions, checkpoint, max_files)
    day = F.to_date("order_moment_created")
    return current.where(day.isNotNull()).groupBy(day.alias("ds")).agg(F.count(F.lit(1)).alias("y"))


def store_geocode_stream(spark: SparkSession, source: str, schema: StructType, hubs: DataFrame,
                         places: DataFrame, target: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Clean and geocode stores as they arrive; stores already stored are skipped.

    The target is append-only: a replayed batch finds its stores present and
    adds nothing, so no store is geocoded twice.
    """
    def handle(batch: DataFrame, _id: int) -> None:
        incoming = batch.dropDuplicates(["store_id"])
        stored = read_or_none(batch.sparkSession, target)
        if stored is not None:
            incoming = incoming.join(stored.select("store_id"), "store_id", "left_anti")
        enriched = enrich_geography(cleaning.clean_stores(incoming, hubs), places)
        enriched.write.mode("append").parquet(target)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
    run_available(stream, handle, checkpoint)
    return spark.read.parquet(target)
