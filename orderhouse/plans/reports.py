"""Reporting jobs over the warehouse facts.

Each report aggregates its fact to the finest grain it needs (for example
store and day) before joining a dimension, so joins see one row per group
instead of one per fact row, and a hot store or channel is absorbed by the
partial aggregation ahead of the shuffle.  ``*_SQL`` constants give the same
reports in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions.moments import moment_sql, parse_moment
from orderhouse.operators import cleaning
from orderhouse.plans import warehouse as wh
from orderhouse.plans.geography import ENRICH_STORE_GEOGRAPHY_SQL
from orderhouse.plans.loads import enriched_stores_from_raw, facts_from_raw
from orderhouse.plans.staging import CLEAN_DELIVERIES_SQL, CLEAN_ORDERS_SQL
from orderhouse.plans.loads import FACT_DELIVERIES_SQL, FACT_ORDERS_SQL
from orderhouse.sources.tables import read_table

HUB_DAILY_REVENUE_SQL = f"""
SELECT coalesce(s.hub_id, -1) AS hub_id, f.id_date, count(*) AS n_orders,
       count(*) FILTER (WHERE f.order_status = 'FINISHED') AS n_finished,
       coalesce(sum(f.order_amount), 0.0) AS revenue
FROM ({FACT_ORDERS_SQL}) f LEFT JOIN stores s ON f.store_id = s.store_id
WHERE f.id_date IS NOT NULL GROUP BY 1, 2"""

CHANNEL_DAILY_ORDERS_SQL = f"""
SELECT f.channel_id, f.id_date, any_value(c.channel_type) AS channel_type, count(*) AS n_orders,
       count(*) FILTER (WHERE f.order_status = 'CANCELED') AS n_canceled,
       coalesce(sum(f.order_amount), 0.0) AS revenue
FROM ({FACT_ORDERS_SQL}) f LEFT JOIN channels c ON f.channel_id = c.channel_id
WHERE f.id_date IS NOT NULL GROUP BY 1, 2"""

DELIVERY_RANGE_MIX_SQL = f"""
WITH d AS (SELECT coalesce(s.hub_id, -1) AS hub_id, f.delivery_range
           FROM ({FACT_DELIVERIES_SQL}) f LEFT JOIN stores s ON f.store_key = s.store_id),
g AS (SELECT hub_id, delivery_range, count(*) AS n_deliveries FROM d GROUP BY 1, 2)
SELECT hub_id, delivery_range, n_deliveries,
       n_deliveries / sum(n_deliveries) OVER (PARTITION BY hub_id) AS share FROM g"""

CITY_ORDER_VOLUME_SQL = f"""
WITH s AS ({ENRICH_STORE_GEOGRAPHY_SQL}),
o AS (SELECT store_id, count(*) AS n FROM ({FACT_ORDERS_SQL}) GROUP BY store_id)
SELECT s.store_state, s.store_city, count(*) AS n_stores, coalesce(sum(o.n), 0) AS n_orders
FROM s LEFT JOIN o ON s.store_id = o.store_id GROUP BY 1, 2"""

DRIVER_DELIVERY_STATS_SQL = f"""
SELECT d.driver_id, any_value(r.driver_modal) AS driver_modal, any_value(r.driver_type) AS driver_type,
       count(*) AS n_deliveries, count(DISTINCT d.delivery_order_id) AS n_orders,
       coalesce(sum(d.delivery_distance_meters), 0.0) AS total_distance_m,
       avg(d.delivery_distance_meters) AS avg_distance_m
FROM ({CLEAN_DELIVERIES_SQL}) d LEFT JOIN drivers r ON d.driver_id = r.driver_id GROUP BY d.driver_id"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, count(*) AS n_payments, count(DISTINCT payment_order_id) AS n_orders,
       coalesce(sum(payment_amount), 0.0) AS total_amount,
       count(*) FILTER (WHERE payment_status = 'CHARGEBACK') AS n_chargebacks
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_method"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
p AS (SELECT payment_order_id, count(*) AS n, sum(payment_amount) AS amt
      FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
d AS (SELECT delivery_order_id, count(*) AS n FROM deliveries GROUP BY 1)
SELECT o.order_id, o.order_amount, coalesce(p.n, 0) AS n_payments, p.amt AS paid_amount,
       p.amt - o.order_amount AS difference, coalesce(d.n, 0) AS n_deliveries
FROM o LEFT JOIN p ON p.payment_order_id = o.order_id LEFT JOIN d ON d.delivery_order_id = o.order_id"""

ORDER_FULFILMENT_TIMES_SQL = f"""
SELECT coalesce(s.hub_id, -1) AS hub_id, count(*) AS n_orders,
       avg(date_diff('second', o.order_moment_created, o.order_moment_collected) / 60.0) AS avg_minutes_to_collect,
       avg(date_diff('second', o.order_moment_created, o.order_moment_finished) / 60.0) AS avg_minutes_to_finish
FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN stores s ON o.store_id = s.store_id
WHERE o.order_status = 'FINISHED' GROUP BY 1"""

LATE_EXPORT_REPORT_SQL = f"""
WITH r AS (SELECT order_id, CAST(exported_at AS DATE) AS export_day,
                  CAST({moment_sql('order_moment_created')} AS DATE) AS created_day FROM food_orders)
SELECT export_day, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(*) FILTER (WHERE created_day < export_day - INTERVAL 1 DAY) AS n_late,
       count(*) FILTER (WHERE created_day IS NULL) AS n_unparsed
FROM r GROUP BY export_day"""

RESENT_ORDER_CHANGES_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM food_orders GROUP BY ALL),
g AS (SELECT order_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions,
             arg_min({'s': order_status}, (exported_at, order_status IS NOT NULL, coalesce(order_status, ''))).s
               AS first_status,
             arg_max({'s': order_status}, (exported_at, order_status IS NOT NULL, coalesce(order_status, ''))).s
               AS last_status
      FROM v GROUP BY order_id HAVING count(*) >= 2)
SELECT *, first_status IS DISTINCT FROM last_status AS status_changed FROM g"""


CHANNEL_DAILY_PAYMENTS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
p AS (SELECT payment_order_id, count(*) AS n_pay,
             sum(payment_amount) FILTER (WHERE payment_status = 'PAID') AS paid,
             sum(payment_amount) FILTER (WHERE payment_status = 'CHARGEBACK') AS cb,
             sum(payment_amount) FILTER (WHERE payment_status = 'AWAITING') AS aw,
             sum(payment_fee) AS fee
      FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
j AS (SELECT coalesce(f.channel_id, -1) AS channel_id, f.id_date, f.id_order, f.order_amount,
             p.n_pay, p.paid, p.cb, p.aw, p.fee
      FROM f FULL OUTER JOIN p ON p.payment_order_id = f.id_order)
SELECT channel_id, id_date, count(id_order) AS n_orders, coalesce(sum(order_amount), 0.0) AS order_amount,
       coalesce(sum(n_pay), 0) AS n_payments, coalesce(sum(paid), 0.0) AS paid_amount,
       coalesce(sum(cb), 0.0) AS chargeback_amount, coalesce(sum(aw), 0.0) AS awaiting_amount,
       coalesce(sum(fee), 0.0) AS fee_amount,
       coalesce(sum(paid), 0.0) - coalesce(sum(order_amount), 0.0) AS balance
FROM j GROUP BY 1, 2"""

COURIER_DAILY_LOAD_SQL = f"""
WITH d AS (SELECT coalesce(s.hub_id, -1) AS hub_id, f.id_date, f.driver_id, f.delivery_status,
                  f.delivery_distance_meters
           FROM ({FACT_DELIVERIES_SQL}) f LEFT JOIN stores s ON f.store_key = s.store_id)
SELECT hub_id, id_date, count(*) AS n_deliveries,
       count(*) FILTER (WHERE delivery_status = 'DELIVERED') AS n_delivered,
       count(DISTINCT driver_id) FILTER (WHERE driver_id <> -1) AS n_couriers,
       coalesce(sum(delivery_distance_meters), 0.0) / 1000.0 AS total_distance_km,
       count(*) / nullif(count(DISTINCT driver_id) FILTER (WHERE driver_id <> -1), 0) AS deliveries_per_courier
FROM d GROUP BY 1, 2"""

def _hub_of_store(stores: DataFrame) -> DataFrame:
    return stores.select(F.col("store_id").alias("__sid"), F.col("hub_id").alias("__hub"))


def _with_hub(grouped: DataFrame, stores: DataFrame, store_col: str) -> DataFrame:
    j = grouped.join(_hub_of_store(stores), F.col(store_col) == F.col("__sid"), "left")
    return j.withColumn("hub_id", F.coalesce(F.col("__hub"), F.lit(wh.UNKNOWN_KEY).cast("bigint")))


def hub_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, finished orders and order value per hub and order day."""
    facts = facts_from_raw(spark, folder).where(F.col("id_date").isNotNull())
    per_store = facts.groupBy("store_id", "id_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_status") == "FINISHED").alias("fin"),
        F.sum("order_amount").alias("amt"))
    j = _with_hub(per_store, read_table(spark, folder, "stores"), "store_id")
    return j.groupBy("hub_id", "id_date").agg(
        F.sum("n").alias("n_orders"), F.sum("fin").alias("n_finished"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("revenue"))


def channel_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, cancellations and order value per channel and order day."""
    facts = facts_from_raw(spark, folder).where(F.col("id_date").isNotNull())
    per = facts.groupBy("channel_id", "id_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("order_status") == "CANCELED").alias("n_canceled"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"))
    ch = read_table(spark, folder, "channels").select(F.col("channel_id").alias("__cid"), "channel_type")
    return per.join(ch, F.col("channel_id") == F.col("__cid"), "left").select(
        "channel_id", "id_date", "channel_type", "n_orders", "n_canceled", "revenue")


def delivery_range_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of deliveries per distance band within each hub."""
    deliveries = cleaning.clean_deliveries(read_table(spark, folder, "deliveries"))
    fd = wh.fact_deliveries(deliveries, facts_from_raw(spark, folder))
    per_store = fd.groupBy("store_key", "delivery_range").agg(F.count(F.lit(1)).alias("n"))
    j = _with_hub(per_store, read_table(spark, folder, "stores"), "store_key")
    per_hub = j.groupBy("hub_id", "delivery_range").agg(F.sum("n").alias("n_deliveries"))
    w = Window.partitionBy("hub_id")
    return per_hub.withColumn("share", F.col("n_deliveries") / F.sum("n_deliveries").over(w))


def city_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and orders per geocoded (state, city)."""
    stores = enriched_stores_from_raw(spark, folder)
    per_store = facts_from_raw(spark, folder).groupBy("store_id").agg(F.count(F.lit(1)).alias("__n"))
    j = stores.join(per_store, "store_id", "left")
    return j.groupBy("store_state", "store_city").agg(
        F.count(F.lit(1)).alias("n_stores"), F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_orders"))


def driver_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, orders served and distance per courier (-1 for unknown)."""
    d = cleaning.clean_deliveries(read_table(spark, folder, "deliveries"))
    per = d.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("delivery_order_id").alias("n_orders"),
        F.coalesce(F.sum("delivery_distance_meters"), F.lit(0.0)).alias("total_distance_m"),
        F.avg("delivery_distance_meters").alias("avg_distance_m"))
    drivers = read_table(spark, folder, "drivers").select(
        F.col("driver_id").alias("__did"), "driver_modal", "driver_type")
    return per.join(drivers, F.col("driver_id") == F.col("__did"), "left").select(
        "driver_id", "driver_modal", "driver_type", "n_deliveries", "n_orders",
        "total_distance_m", "avg_distance_m")


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, orders, amounts and chargebacks per payment method.

    The order day and store of the payment fact are not needed here, so the
    distinct payments are aggregated directly, with no join to the orders.
    """
    pay = wh.distinct_payments(read_table(spark, folder, "payments"))
    return pay.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("payment_order_id").alias("n_orders"),
        F.coalesce(F.sum("payment_amount"), F.lit(0.0)).alias("total_amount"),
        F.count_if(F.col("payment_status") == "CHARGEBACK").alias("n_chargebacks"))


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's amount against its distinct payments, and its delivery count.

    Payments and deliveries are aggregated per order before the joins, so
    neither multiplies the other.
    """
    orders = cleaning.clean_orders(read_table(spark, folder, "food_orders")) \
        .select("order_id", "order_amount")
    pay = wh.distinct_payments(read_table(spark, folder, "payments")).groupBy(
        F.col("payment_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("__np"), F.sum("payment_amount").alias("paid_amount"))
    dl = read_table(spark, folder, "deliveries").groupBy(
        F.col("delivery_order_id").alias("order_id")).agg(F.count(F.lit(1)).alias("__nd"))
    j = orders.join(pay, "order_id", "left").join(dl, "order_id", "left")
    return j.select("order_id", "order_amount",
                    F.coalesce("__np", F.lit(0)).cast("bigint").alias("n_payments"), "paid_amount",
                    (F.col("paid_amount") - F.col("order_amount")).alias("difference"),
                    F.coalesce("__nd", F.lit(0)).cast("bigint").alias("n_deliveries"))


def _minutes(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(60_000_000.0)


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minutes from creation to collection and to finish, per hub."""
    orders = cleaning.clean_orders(read_table(spark, folder, "food_orders")) \
        .where(F.col("order_status") == "FINISHED")
    to_collect = _minutes("order_moment_created", "order_moment_collected")
    to_finish = _minutes("order_moment_created", "order_moment_finished")
    per_store = orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_collect).alias("sc"), F.count(to_collect).alias("nc"),
        F.sum(to_finish).alias("sf"), F.count(to_finish).alias("nf"))
    j = _with_hub(per_store, read_table(spark, folder, "stores"), "store_id")
    g = j.groupBy("hub_id").agg(F.sum("n").alias("n_orders"), F.sum("sc").alias("sc"),
                                F.sum("nc").alias("nc"), F.sum("sf").alias("sf"), F.sum("nf").alias("nf"))
    return g.select("hub_id", "n_orders",
                    F.try_divide("sc", F.nullif("nc", F.lit(0))).alias("avg_minutes_to_collect"),
                    F.try_divide("sf", F.nullif("nf", F.lit(0))).alias("avg_minutes_to_finish"))


def late_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, orders, late rows and unparseable rows per export day."""
    raw = read_table(spark, folder, "food_orders")
    created = F.to_date(parse_moment("order_moment_created"))
    day = F.to_date("exported_at")
    return raw.select("order_id", day.alias("export_day"), created.alias("__c")).groupBy("export_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders"),
        F.count_if(F.datediff("export_day", "__c") > 1).alias("n_late"),
        F.count_if(F.col("__c").isNull()).alias("n_unparsed"))


def resent_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders exported more than once with different contents.

    Versions are distinct whole rows; a first or last status comes from the
    version with the earliest or latest ``exported_at``.
    """
    raw = read_table(spark, folder, "food_orders")
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__c"))
    # Versions exported at the same moment are ordered by status (null first).
    when = F.struct("exported_at", F.col("order_status").isNotNull(), F.coalesce("order_status", F.lit("")))
    per = versions.groupBy("order_id").agg(
        F.sum("__c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min_by("order_status", when).alias("first_status"),
        F.max_by("order_status", when).alias("last_status"))
    return per.where(F.col("n_versions") >= 2).withColumn(
        "status_changed", ~F.col("first_status").eqNullSafe(F.col("last_status")))


def channel_daily_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Order value against paid, charged-back and awaiting payments per channel and order day.

    Payments are deduplicated and summed per order in one shuffle by order
    id (copies of a payment share its order), which the join to the order
    fact - itself grouped by order id - reuses.  The join is full, so
    payments of orders missing from the fact stay in the totals, under
    channel -1 and no day.
    """
    facts = facts_from_raw(spark, folder).select(
        "id_order", "id_date", "channel_id", "order_amount", F.lit(1).alias("__fact"))
    pay = read_table(spark, folder, "payments").repartition("payment_order_id") \
        .dropDuplicates(["payment_order_id", "payment_id"])

    def amount(status: str):
        return F.sum(F.when(F.col("payment_status") == status, F.col("payment_amount")))

    per_order = pay.groupBy(F.col("payment_order_id").alias("id_order")).agg(
        F.count(F.lit(1)).alias("__np"), amount("PAID").alias("__paid"), amount("CHARGEBACK").alias("__cb"),
        amount("AWAITING").alias("__aw"), F.sum("payment_fee").alias("__fee"))
    j = facts.join(per_order, "id_order", "full")
    g = j.groupBy(F.coalesce("channel_id", F.lit(wh.UNKNOWN_KEY).cast("bigint")).alias("channel_id"),
                  "id_date").agg(
        F.count("__fact").alias("n_orders"), F.sum("order_amount").alias("__amt"),
        F.sum("__np").alias("__np"), F.sum("__paid").alias("__paid"), F.sum("__cb").alias("__cb"),
        F.sum("__aw").alias("__aw"), F.sum("__fee").alias("__fee"))

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    return g.select("channel_id", "id_date", "n_orders", zero("__amt").alias("order_amount"),
                    F.coalesce("__np", F.lit(0)).cast("bigint").alias("n_payments"),
                    zero("__paid").alias("paid_amount"), zero("__cb").alias("chargeback_amount"),
                    zero("__aw").alias("awaiting_amount"), zero("__fee").alias("fee_amount"),
                    (zero("__paid") - zero("__amt")).alias("balance"))


def courier_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, active couriers and distance per hub and order day, to size courier supply.

    Deliveries take their order's day and store from the order fact and
    their hub from the (size-checked) store table, then collapse to one row
    per (hub, day, courier) with map-side combining: the courier key spreads
    a busy hub's day over many tasks, and distinct couriers are counted
    exactly from those small rows.  Unknown couriers (-1) count as
    deliveries but not as couriers; deliveries of missing orders fall under
    hub -1 and no day.
    """
    deliveries = cleaning.clean_deliveries(read_table(spark, folder, "deliveries"))
    fd = wh.fact_deliveries(deliveries, facts_from_raw(spark, folder))
    j = wh.store_hub(fd, read_table(spark, folder, "stores"), "store_key")
    per_courier = j.groupBy("hub_id", "id_date", "driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delivery_status") == "DELIVERED").alias("ok"),
        F.sum("delivery_distance_meters").alias("m"))
    g = per_courier.groupBy("hub_id", "id_date").agg(
        F.sum("n").alias("n_deliveries"), F.sum("ok").alias("n_delivered"),
        F.count_if(F.col("driver_id") != wh.UNKNOWN_KEY).alias("n_couriers"),
        (F.coalesce(F.sum("m"), F.lit(0.0)) / 1000.0).alias("total_distance_km"))
    return g.withColumn("deliveries_per_courier",
                        F.try_divide(F.col("n_deliveries").cast("double"),
                                     F.nullif("n_couriers", F.lit(0)).cast("double")))
