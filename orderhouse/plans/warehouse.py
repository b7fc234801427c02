"""The dimensional warehouse: date and store dimensions, order, delivery and
payment facts, and the daily refresh that writes them.

Facts keep their natural grain (one row per order, delivery or distinct
payment) and carry ``id_date`` and ``store_key`` so that reports join
dimensions only after aggregating facts to the shared grain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.cleaning import (
    FOOD_DELIVERY_RULES, TableRules, clean_deliveries, clean_hubs, clean_orders, clean_payments,
    clean_stores, clean_table, hub_state_changed, order_versions)
from orderhouse.operators.dedup import latest_per_key
from orderhouse.operators.geocode import enrich_geography
from orderhouse.sources.store import TableStore

UNKNOWN_KEY = -1

FACT_ORDER_COLUMNS = ("id_order", "id_date", "store_id", "channel_id", "order_status",
                      "order_amount", "order_delivery_fee", "order_delivery_cost",
                      "order_amount_value")


def fact_orders(cleaned_orders: DataFrame) -> DataFrame:
    """One row per cleaned order, keyed by order and order day."""
    return cleaned_orders.select(
        F.col("order_id").alias("id_order"),
        F.to_date("order_moment_created").alias("id_date"),
        "store_id", "channel_id", "order_status", "order_amount",
        "order_delivery_fee", "order_delivery_cost", "order_amount_value")


def dim_date_between(bounds: DataFrame, first: str = "first_day", last: str = "last_day") -> DataFrame:
    """One row per calendar day between two dates of a one-row frame."""
    days = bounds.select(F.explode(F.sequence(F.col(first), F.col(last))).alias("date_key"))
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        (F.weekday("date_key") + 1).alias("day_of_week"),
        (F.weekday("date_key") >= 5).alias("is_weekend"))


def dim_date(facts: DataFrame, day_col: str = "id_date") -> DataFrame:
    """Every day from the first to the last order day, gaps included."""
    bounds = facts.agg(F.min(day_col).alias("first_day"), F.max(day_col).alias("last_day")) \
        .where(F.col("first_day").isNotNull())
    return dim_date_between(bounds)


def dim_store(enriched_stores: DataFrame, cleaned_hubs: DataFrame) -> DataFrame:
    """Stores with their hub's name and state, plus the unknown member -1."""
    hubs = cleaned_hubs.select(F.col("hub_id").alias("__hub"), "hub_name", "hub_state")
    known = enriched_stores.join(hubs, F.col("hub_id") == F.col("__hub"), "left").select(
        F.col("store_id").alias("store_key"), "store_name", "store_segment", "hub_id",
        "hub_name", "hub_state", "store_city", "store_state", "store_latitude", "store_longitude")
    unknown = known.sparkSession.range(1).select(
        F.lit(UNKNOWN_KEY).cast("bigint").alias("store_key"), F.lit("Unknown").alias("store_name"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("store_segment", "string"), ("hub_id", "bigint"), ("hub_name", "string"),
            ("hub_state", "string"), ("store_city", "string"), ("store_state", "string"),
            ("store_latitude", "double"), ("store_longitude", "double")]])
    return known.unionByName(unknown)


def _order_keys(facts: DataFrame) -> DataFrame:
    return facts.select(F.col("id_order").alias("__order"), F.col("id_date").alias("__date"),
                        F.col("store_id").alias("__store"))


def fact_deliveries(cleaned_deliveries: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per delivery with its order's day and store (-1 if no order)."""
    j = cleaned_deliveries.join(_order_keys(facts), F.col("delivery_order_id") == F.col("__order"), "left")
    return j.select("delivery_id", F.col("delivery_order_id").alias("id_order"),
                    F.col("__date").alias("id_date"),
                    F.coalesce(F.col("__store"), F.lit(UNKNOWN_KEY).cast("bigint")).alias("store_key"),
                    "driver_id", "delivery_distance_meters", "delivery_range", "delivery_status")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Rows equal in payment_id are copies: keep one per payment_id."""
    return payments.dropDuplicates(["payment_id"])


def fact_payments(payments: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per distinct payment with its order's day and store."""
    pay = distinct_payments(payments)
    j = pay.join(_order_keys(facts), F.col("payment_order_id") == F.col("__order"), "left")
    return j.select("payment_id", F.col("payment_order_id").alias("id_order"),
                    F.col("__date").alias("id_date"),
                    F.coalesce(F.col("__store"), F.lit(UNKNOWN_KEY).cast("bigint")).alias("store_key"),
                    "payment_amount", "payment_fee", "payment_method", "payment_status")


def store_hub(facts: DataFrame, stores: DataFrame, store_col: str = "store_id") -> DataFrame:
    """Attach ``hub_id`` of each row's store: -1 for unknown stores or null hubs."""
    s = stores.select(F.col("store_id").alias("__sid"), F.col("hub_id").alias("__hub"))
    j = facts.join(s, F.col(store_col) == F.col("__sid"), "left")
    return j.withColumn("hub_id", F.coalesce(F.col("__hub"), F.lit(UNKNOWN_KEY).cast("bigint"))) \
        .drop("__sid", "__hub")


@dataclass
class CleanedTables:
    orders: DataFrame
    deliveries: DataFrame
    payments: DataFrame
    hubs: DataFrame
    stores: DataFrame


def clean_all(raw: dict[str, DataFrame]) -> CleanedTables:
    """Lazy cleaned views of the five staging tables."""
    hubs = clean_hubs(raw["hubs"])
    return CleanedTables(
        orders=clean_orders(raw["food_orders"]),
        deliveries=clean_deliveries(raw["deliveries"]),
        payments=clean_payments(raw["payments"]),
        hubs=hubs,
        stores=clean_stores(raw["stores"], raw["hubs"]),
    )


def clean_staging_tables(raw: dict[str, DataFrame], store: TableStore,
                         sizes: dict[str, int] | None = None) -> DataFrame:
    """Write the five cleaned tables and report rows affected per rule.

    Other counts are gathered while the tables are written (observed metrics).  ``sizes``, when given, receives the row count
    of each written table.  Any failure raises and stops the job.
    """
    spark = store.spark
    written: dict[str, int] = {} if sizes is None else sizes
    # Rows ahead of a shuffle are counted on their own, since its tasks may run again and would count twice.
    n_orders = raw["food_orders"].count()
    rules = FOOD_DELIVERY_RULES["food_orders"]
    deduped = latest_per_key(order_versions(raw["food_orders"]), list(rules.dedup_keys), rules.dedup_order)
    o_kept = Observation("orders_kept")
    deduped = deduped.observe(o_kept, F.count(F.lit(1)).alias("kept"),
                              F.count_if(F.col("order_delivery_cost").isNull()).alias("null_cost"))
    no_dedup = TableRules(mode=rules.mode, columns=rules.columns, fill=rules.fill, bands=rules.bands)
    orders = clean_table(deduped, no_dedup)

    d_obs = Observation("deliveries")
    deliveries = raw["deliveries"].observe(
        d_obs, F.count(F.lit(1)).alias("n"), F.count_if(F.col("driver_id").isNull()).alias("null_driver"))

    h_obs = Observation("hubs")
    hubs = raw["hubs"].observe(h_obs, F.count_if(hub_state_changed()).alias("changed"))

    s_obs = Observation("stores")
    stores = clean_stores(raw["stores"], raw["hubs"], flag="__backfilled")
    stores = stores.observe(s_obs, F.count_if(F.col("__backfilled")).alias("replaced")).drop("__backfilled")

    # The five tables are cleaned from the raw tables alone, so they are written side by side.
    written.update(store.publish_many({
        "clean_orders": orders,
        "clean_deliveries": clean_deliveries(deliveries),
        "clean_payments": clean_payments(raw["payments"]),
        "clean_hubs": clean_hubs(hubs),
        "clean_stores": stores,
    }))

    rows = [
        ("food_orders", "dedup", "order_id", n_orders - o_kept.get["kept"]),
        ("food_orders", "fill", "order_delivery_cost", o_kept.get["null_cost"]),
        ("food_orders", "band", "order_amount_value", o_kept.get["kept"]),
        ("deliveries", "fill", "driver_id", d_obs.get["null_driver"]),
        ("deliveries", "band", "delivery_range", d_obs.get["n"]),
        ("hubs", "recode", "hub_state", h_obs.get["changed"]),
        ("stores", "backfill", "store_latitude", s_obs.get["replaced"]),
    ]
    return spark.createDataFrame(
        [(t, s, c, int(n)) for t, s, c, n in rows],
        "table_name string, step string, column_name string, rows_affected bigint")


WAREHOUSE_TABLES = ("clean_orders", "clean_deliveries", "clean_payments", "clean_stores",
                    "clean_hubs", "dim_date", "dim_store", "dim_channel", "dim_driver",
                    "fact_orders", "fact_deliveries", "fact_payments")


def warehouse_refresh(raw: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Clean, geocode, then load dimensions and facts, each from the last step's output.

    Every table is published by swap, so a failed step leaves the previous
    version in place; rerunning on the same input writes identical tables.
    """
    sizes: dict[str, int] = {}
    clean_staging_tables(raw, store, sizes)
    enriched = enrich_geography(store.table("clean_stores"), raw["places"])
    sizes["clean_stores"] = store.publish("clean_stores", enriched)
    facts = fact_orders(store.table("clean_orders"))
    sizes["fact_orders"] = store.publish("fact_orders", facts, partition_by=["id_date"])
    fo = store.table("fact_orders")
    # The dimensions and the other facts depend only on tables published above.
    sizes.update(store.publish_many({
        "dim_date": dim_date(fo),
        "dim_store": dim_store(store.table("clean_stores"), store.table("clean_hubs")),
        "dim_channel": raw["channels"],
        "dim_driver": raw["drivers"],
        "fact_deliveries": fact_deliveries(store.table("clean_deliveries"), fo),
        "fact_payments": fact_payments(raw["payments"], fo),
    }))
    spark: SparkSession = store.spark
    return spark.createDataFrame([(n, int(sizes[n])) for n in WAREHOUSE_TABLES],
                                 "table_name string, n_rows bigint")
