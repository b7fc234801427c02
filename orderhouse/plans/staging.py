"""Named staging jobs: cleaning, deduplication, profiling of the raw tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
Parquet, and returns a DataFrame.  Jobs that the daily load depends on also
publish their table to the session's table store.  ``*_SQL`` constants are
DuckDB statements over the raw tables (registered as views under their
names) that state the same result; the tests compare both.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions.moments import is_moment_column, moment_sql, parse_moment
from orderhouse.operators import cleaning
from orderhouse.operators.columns import drop_columns, keep_columns
from orderhouse.operators.dedup import duplicate_count as count_duplicates
from orderhouse.operators.dedup import first_in_file_order, latest_per_key
from orderhouse.plans.warehouse import clean_staging_tables as clean_and_audit
from orderhouse.sources.store import TableStore
from orderhouse.sources.tables import RAW_TABLES, read_table, read_tables

log = logging.getLogger(__name__)

_M = moment_sql

_AMOUNT_BAND_SQL = ("CASE WHEN order_amount < 200 THEN 'Low' WHEN order_amount < 1000 THEN 'Medium' "
                    "WHEN order_amount < 2000 THEN 'High' ELSE 'Very High' END")
_RANGE_BAND_SQL = ("CASE WHEN delivery_distance_meters < 5000 THEN 'Small' "
                   "WHEN delivery_distance_meters < 10000 THEN 'Medium' "
                   "WHEN delivery_distance_meters < 20000 THEN 'Large' ELSE 'Very Large' END")

# Rows tied on exported_at are told apart like the library does: the greatest
# row wins, comparing the other columns in table order with nulls lowest.
_ORDER_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "store_id", "channel_id", "payment_order_id", "delivery_order_id", "order_status", "order_amount",
    "order_delivery_fee", "order_delivery_cost", "order_created_hour", "order_moment_created",
    "order_moment_accepted", "order_moment_ready", "order_moment_collected", "order_moment_finished",
    "order_metric_cycle_time"))

LATEST_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, {_ORDER_TIE_BREAK}) AS rn
  FROM food_orders) WHERE rn = 1"""

# Cleaning ranks tied versions by the columns it keeps, in table order.
_KEPT_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "store_id", "channel_id", "order_status", "order_amount", "order_delivery_fee", "order_delivery_cost",
    *map(_M, ("order_moment_created", "order_moment_collected", "order_moment_finished"))))

CURRENT_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, {_KEPT_TIE_BREAK}) AS rn
  FROM food_orders) WHERE rn = 1"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, store_id, channel_id, order_status, order_amount, order_delivery_fee,
       coalesce(order_delivery_cost, 0.0) AS order_delivery_cost,
       {_M('order_moment_created')} AS order_moment_created,
       {_M('order_moment_collected')} AS order_moment_collected,
       {_M('order_moment_finished')} AS order_moment_finished,
       {_AMOUNT_BAND_SQL} AS order_amount_value
FROM ({CURRENT_ORDERS_SQL})"""

CLEAN_DELIVERIES_SQL = f"""
SELECT delivery_id, delivery_order_id, coalesce(driver_id, -1) AS driver_id,
       delivery_distance_meters, delivery_status, {_RANGE_BAND_SQL} AS delivery_range
FROM deliveries"""

CLEAN_PAYMENTS_SQL = """
SELECT payment_id, payment_order_id, payment_method, payment_status FROM payments"""

CLEAN_HUBS_SQL = """
SELECT hub_id, hub_name, hub_city,
       CASE hub_state WHEN 'RS' THEN 'Rio Grande do Sul' WHEN 'RJ' THEN 'Rio de Janeiro'
            WHEN 'SP' THEN 'São Paulo' WHEN 'PR' THEN 'Paraná' WHEN 'MG' THEN 'Minas Gerais'
            WHEN 'DF' THEN 'Distrito Federal' ELSE hub_state END AS hub_state,
       hub_latitude, hub_longitude
FROM hubs"""

BACKFILLED_STORES_SQL = """
SELECT s.*, (s.store_latitude IS NULL OR s.store_longitude IS NULL) AND h.hub_id IS NOT NULL AS backfilled,
       h.hub_latitude, h.hub_longitude
FROM stores s LEFT JOIN hubs h ON s.hub_id = h.hub_id"""

CLEAN_STORES_SQL = f"""
SELECT store_id, hub_id, store_name, store_segment,
       CASE WHEN backfilled THEN hub_latitude ELSE store_latitude END AS store_latitude,
       CASE WHEN backfilled THEN hub_longitude ELSE store_longitude END AS store_longitude,
       store_city, store_state
FROM ({BACKFILLED_STORES_SQL})"""

BACKFILL_STORE_COORDINATES_SQL = f"""
SELECT store_id,
       CASE WHEN backfilled THEN hub_latitude ELSE store_latitude END AS store_latitude,
       CASE WHEN backfilled THEN hub_longitude ELSE store_longitude END AS store_longitude,
       backfilled
FROM ({BACKFILLED_STORES_SQL})"""

CLEAN_STAGING_TABLES_SQL = """
SELECT 'food_orders' AS table_name, 'dedup' AS step, 'order_id' AS column_name,
       (SELECT count(*) FROM food_orders) - (SELECT count(DISTINCT order_id) FROM food_orders) AS rows_affected
UNION ALL SELECT 'food_orders', 'fill', 'order_delivery_cost',
       (SELECT count(*) FILTER (WHERE order_delivery_cost IS NULL) FROM (""" + CURRENT_ORDERS_SQL + """))
UNION ALL SELECT 'food_orders', 'band', 'order_amount_value', (SELECT count(DISTINCT order_id) FROM food_orders)
UNION ALL SELECT 'deliveries', 'fill', 'driver_id', (SELECT count(*) FILTER (WHERE driver_id IS NULL) FROM deliveries)
UNION ALL SELECT 'deliveries', 'band', 'delivery_range', (SELECT count(*) FROM deliveries)
UNION ALL SELECT 'hubs', 'recode', 'hub_state',
       (SELECT count(*) FILTER (WHERE hub_state IN ('RS', 'RJ', 'SP', 'PR', 'MG', 'DF')) FROM hubs)
UNION ALL SELECT 'stores', 'backfill', 'store_latitude',
       (SELECT count(*) FILTER (WHERE backfilled) FROM (""" + BACKFILLED_STORES_SQL + """))"""

COERCE_ORDER_MOMENTS_SQL = f"""
SELECT order_id, exported_at,
       {_M('order_created_hour')} AS order_created_hour,
       {_M('order_moment_created')} AS order_moment_created,
       {_M('order_moment_accepted')} AS order_moment_accepted,
       {_M('order_moment_ready')} AS order_moment_ready,
       {_M('order_moment_collected')} AS order_moment_collected,
       {_M('order_moment_finished')} AS order_moment_finished
FROM food_orders"""

DEDUP_BY_ORDER_ID_SQL = LATEST_ORDERS_SQL

DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn, pos) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM food_orders)) WHERE rn = 1"""

KEEP_COLUMNS_SQL = "SELECT order_id, store_id, order_status FROM food_orders"

DROP_COLUMNS_SQL = """
SELECT store_id, hub_id, store_name, store_segment, store_latitude, store_longitude,
       store_city, store_state FROM stores"""

DUPLICATE_COUNT_SQL = """
SELECT 'food_orders' AS table_name, 'order_id' AS key_columns, count(*) AS n_rows,
       count(*) - count(DISTINCT order_id) AS duplicates FROM food_orders
UNION ALL SELECT 'deliveries', 'delivery_order_id', count(*), count(*) - count(DISTINCT delivery_order_id) FROM deliveries
UNION ALL SELECT 'payments', 'payment_id', count(*), count(*) - count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'stores', 'store_id', count(*), count(*) - count(DISTINCT store_id) FROM stores
UNION ALL SELECT 'places', 'latitude, longitude', count(*),
       count(*) - count(DISTINCT (latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
       FROM places"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id, exported_at) AS INTEGER) AS pos,
       order_id, store_id, channel_id, order_status, order_amount, order_moment_created, exported_at
FROM food_orders ORDER BY order_id, exported_at LIMIT 10"""

TABLE_REWRITE_SWAP_SQL = """
SELECT 'food_orders' AS table_name, count(*) AS rows_before, count(DISTINCT order_id) AS rows_after,
       count(*) - count(DISTINCT order_id) AS duplicates FROM food_orders"""

FIRST_VALID_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       f.first_row, f.first_row IS NULL AS all_null
FROM information_schema.columns c LEFT JOIN (
  SELECT name, min(rn) AS first_row FROM (
    UNPIVOT (SELECT row_number() OVER () - 1 AS rn, COLUMNS(*)::VARCHAR FROM {t})
    ON COLUMNS(* EXCLUDE rn) INTO NAME name VALUE val) GROUP BY name) f ON f.name = c.column_name
WHERE c.table_name = '{t}'""" for t in RAW_TABLES)

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS n_columns FROM {t}"
    for t in RAW_TABLES)


def _store(spark: SparkSession) -> TableStore:
    return TableStore.default(spark)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order exports into one current row per order and publish them.

    Logs how many duplicate rows the deduplication removed.
    """
    raw = read_table(spark, folder, "food_orders")
    obs = Observation("orders_in")
    n_out = _store(spark).publish(
        "clean_orders", cleaning.clean_orders(raw.observe(obs, F.count(F.lit(1)).alias("n"))))
    log.info("clean_orders: %d duplicate rows removed", obs.get["n"] - n_out)
    return _store(spark).table("clean_orders")


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Null couriers become -1 and every delivery gets a distance band."""
    store = _store(spark)
    store.publish("clean_deliveries", cleaning.clean_deliveries(read_table(spark, folder, "deliveries")))
    return store.table("clean_deliveries")


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments without their amount and fee columns."""
    store = _store(spark)
    store.publish("clean_payments", cleaning.clean_payments(read_table(spark, folder, "payments")))
    return store.table("clean_payments")


def clean_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Hubs with two-letter state codes replaced by state names."""
    store = _store(spark)
    store.publish("clean_hubs", cleaning.clean_hubs(read_table(spark, folder, "hubs")))
    return store.table("clean_hubs")


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores without plan price, incomplete coordinates taken from the hub."""
    t = read_tables(spark, folder, "stores", "hubs")
    obs = Observation("stores_backfilled")
    cleaned = cleaning.clean_stores(t["stores"], t["hubs"], flag="__backfilled")
    cleaned = cleaned.observe(obs, F.count_if(F.col("__backfilled")).alias("n")).drop("__backfilled")
    store = _store(spark)
    store.publish("clean_stores", cleaned)
    log.info("clean_stores: %d stores took their hub's coordinates", obs.get["n"])
    return store.table("clean_stores")


def clean_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all five staging tables and report rows affected per rule."""
    raw = read_tables(spark, folder, "food_orders", "deliveries", "payments", "stores", "hubs")
    return clean_and_audit(raw, _store(spark))


def backfill_store_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose coordinate pair was replaced by their hub's, with a flag."""
    t = read_tables(spark, folder, "stores", "hubs")
    out = cleaning.backfill_pair(t["stores"], t["hubs"], "hub_id",
                                 ("store_latitude", "store_longitude"),
                                 ("hub_latitude", "hub_longitude"), flag="backfilled")
    return out.select("store_id", "store_latitude", "store_longitude", "backfilled")


def coerce_order_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every order column chosen by the moment name rule."""
    raw = read_table(spark, folder, "food_orders")
    moments = [c for c in raw.columns if is_moment_column(c)]
    return raw.select("order_id", "exported_at", *[parse_moment(c).alias(c) for c in moments])


def dedup_by_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per order: its latest exported version."""
    return latest_per_key(read_table(spark, folder, "food_orders"), ["order_id"], "exported_at")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per order: the first in file order."""
    return first_in_file_order(read_table(spark, folder, "food_orders"), ["order_id"])


def keep_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids, stores and statuses, pruned by a list holding an absent name."""
    return keep_columns(read_table(spark, folder, "food_orders"),
                        ["order_notes", "order_status", "order_id", "store_id"])


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores without plan price, pruned by a list holding an absent name."""
    return drop_columns(read_table(spark, folder, "stores"), ["store_plan_price", "store_rating"])


DUPLICATE_KEYS = {
    "food_orders": ["order_id"],
    "deliveries": ["delivery_order_id"],
    "payments": ["payment_id"],
    "stores": ["store_id"],
    "places": ["latitude", "longitude"],
}


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows minus distinct keys for each raw table, in one job."""
    parts = [count_duplicates(read_table(spark, folder, t), keys).select(
        F.lit(t).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
        "n_rows", "duplicates") for t, keys in DUPLICATE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten orders by order id (a top-k, not a full sort)."""
    cols = ["order_id", "store_id", "channel_id", "order_status", "order_amount",
            "order_moment_created", "exported_at"]
    top = read_table(spark, folder, "food_orders").select(*cols) \
        .orderBy("order_id", "exported_at").limit(10)
    w = Window.orderBy("order_id", "exported_at")
    return top.select(F.row_number().over(w).alias("pos"), *cols)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and top-level column count of every raw table."""
    parts = []
    for t in RAW_TABLES:
        df = read_table(spark, folder, t)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)


def first_valid_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Per column, the 0-based file-order index of the first non-null value.

    One aggregate per (file) finds each column's first row; a cumulative sum
    of file sizes turns per-file positions into positions across files.
    """
    cols = df.columns
    row = F.col("_metadata.row_index")
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.min(F.when(F.col(c).isNotNull(), row)).alias(f"__c{i}") for i, c in enumerate(cols)])
    w = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offs = per_file.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    firsts = offs.agg(*[F.min(F.col(f"__c{i}") + F.col("__off")).alias(f"__c{i}")
                        for i in range(len(cols))])
    stacked = firsts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"__c{i}").cast("bigint").alias("first_row"))
        for i, c in enumerate(cols)])).alias("s"))
    return stacked.select(F.lit(table_name).alias("table_name"), "s.column_name", "s.position",
                          "s.first_row", F.col("s.first_row").isNull().alias("all_null"))


def first_valid_profile(spark: SparkSession, folder: str) -> DataFrame:
    """First row holding a value, per column of every raw table."""
    return reduce(DataFrame.unionByName,
                  [first_valid_rows(read_table(spark, folder, t), t) for t in RAW_TABLES])


def table_rewrite_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged order table through a temporary table and a swap."""
    store = TableStore.default(spark, database="staging")
    rows_before = store.publish("food_orders", read_table(spark, folder, "food_orders"))
    rows_after = store.publish(
        "food_orders", latest_per_key(store.table("food_orders"), ["order_id"], "exported_at"))
    return spark.createDataFrame(
        [("food_orders", rows_before, rows_after, rows_before - rows_after)],
        "table_name string, rows_before bigint, rows_after bigint, duplicates bigint")
