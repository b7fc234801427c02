"""Named warehouse load jobs over a folder of raw tables.

Each job derives its inputs lazily from the raw tables (clean, then build),
publishes the table it loads, and returns it.  ``*_SQL`` constants state the
same tables in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import cleaning
from orderhouse.operators.geocode import enrich_geography
from orderhouse.plans import warehouse as wh
from orderhouse.plans.geography import ENRICH_STORE_GEOGRAPHY_SQL
from orderhouse.plans.staging import CLEAN_DELIVERIES_SQL, CLEAN_HUBS_SQL, CLEAN_ORDERS_SQL
from orderhouse.sources.store import TableStore
from orderhouse.sources.tables import read_table, read_tables

FACT_ORDERS_SQL = f"""
SELECT order_id AS id_order, CAST(order_moment_created AS DATE) AS id_date, store_id, channel_id,
       order_status, order_amount, order_delivery_fee, order_delivery_cost, order_amount_value
FROM ({CLEAN_ORDERS_SQL})"""

DIM_DATE_SQL = f"""
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(id_date), max(id_date), INTERVAL 1 DAY)) AS d
      FROM ({FACT_ORDERS_SQL}) WHERE id_date IS NOT NULL)"""

FACT_DELIVERIES_SQL = f"""
SELECT d.delivery_id, d.delivery_order_id AS id_order, f.id_date, coalesce(f.store_id, -1) AS store_key,
       d.driver_id, d.delivery_distance_meters, d.delivery_range, d.delivery_status
FROM ({CLEAN_DELIVERIES_SQL}) d LEFT JOIN ({FACT_ORDERS_SQL}) f ON d.delivery_order_id = f.id_order"""

FACT_PAYMENTS_SQL = f"""
SELECT p.payment_id, p.payment_order_id AS id_order, f.id_date, coalesce(f.store_id, -1) AS store_key,
       p.payment_amount, p.payment_fee, p.payment_method, p.payment_status
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN ({FACT_ORDERS_SQL}) f ON p.payment_order_id = f.id_order"""


DIM_STORE_SQL = f"""
SELECT s.store_id AS store_key, s.store_name, s.store_segment, s.hub_id, h.hub_name, h.hub_state,
       s.store_city, s.store_state, s.store_latitude, s.store_longitude
FROM ({ENRICH_STORE_GEOGRAPHY_SQL}) s LEFT JOIN ({CLEAN_HUBS_SQL}) h ON h.hub_id = s.hub_id
UNION ALL
SELECT -1, 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"""

WAREHOUSE_REFRESH_SQL = f"""
SELECT 'clean_orders' AS table_name, count(DISTINCT order_id) AS n_rows FROM food_orders
UNION ALL SELECT 'clean_deliveries', count(*) FROM deliveries
UNION ALL SELECT 'clean_payments', count(*) FROM payments
UNION ALL SELECT 'clean_stores', count(*) FROM stores
UNION ALL SELECT 'clean_hubs', count(*) FROM hubs
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM ({DIM_DATE_SQL}))
UNION ALL SELECT 'dim_store', count(*) + 1 FROM stores
UNION ALL SELECT 'dim_channel', count(*) FROM channels
UNION ALL SELECT 'dim_driver', count(*) FROM drivers
UNION ALL SELECT 'fact_orders', count(DISTINCT order_id) FROM food_orders
UNION ALL SELECT 'fact_deliveries', count(*) FROM deliveries
UNION ALL SELECT 'fact_payments', count(DISTINCT payment_id) FROM payments"""


def _store(spark: SparkSession) -> TableStore:
    return TableStore.default(spark)


def facts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy order fact: clean the raw orders and project the fact columns."""
    return wh.fact_orders(cleaning.clean_orders(read_table(spark, folder, "food_orders")))


def enriched_stores_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, "stores", "hubs", "places")
    return enrich_geography(cleaning.clean_stores(t["stores"], t["hubs"]), t["places"])


def dim_store_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    hubs = cleaning.clean_hubs(read_table(spark, folder, "hubs"))
    return wh.dim_store(enriched_stores_from_raw(spark, folder), hubs)


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order fact, partitioned by order day."""
    store = _store(spark)
    store.publish("fact_orders", facts_from_raw(spark, folder), partition_by=["id_date"])
    return store.table("fact_orders").select(*wh.FACT_ORDER_COLUMNS)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension from the first to the last order day."""
    store = _store(spark)
    store.publish("dim_date", wh.dim_date(facts_from_raw(spark, folder)))
    return store.table("dim_date")


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store dimension with hub and geography plus the unknown member."""
    store = _store(spark)
    store.publish("dim_store", dim_store_from_raw(spark, folder))
    return store.table("dim_store")


def build_fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery fact tied to each order's day and store."""
    store = _store(spark)
    d = cleaning.clean_deliveries(read_table(spark, folder, "deliveries"))
    store.publish("fact_deliveries", wh.fact_deliveries(d, facts_from_raw(spark, folder)))
    return store.table("fact_deliveries")


def build_fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment fact: one row per distinct payment."""
    store = _store(spark)
    p = read_table(spark, folder, "payments")
    store.publish("fact_payments", wh.fact_payments(p, facts_from_raw(spark, folder)))
    return store.table("fact_payments")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily batch: clean, geocode, load dimensions and facts; report sizes."""
    raw = read_tables(spark, folder, "food_orders", "deliveries", "payments", "stores", "hubs",
                      "channels", "drivers", "places")
    return wh.warehouse_refresh(raw, _store(spark))

