"""Figures for BI tools: one cube with every subtotal, and how daily figures changed after they were printed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.operators import cleaning
from orderhouse.plans import warehouse as wh
from orderhouse.plans.loads import FACT_ORDERS_SQL, facts_from_raw
from orderhouse.plans.staging import CLEAN_DELIVERIES_SQL
from orderhouse.sources.store import TableStore
from orderhouse.sources.tables import read_table

SALES_CUBE_SQL = f"""
WITH o AS (SELECT f.*, CAST(date_trunc('month', f.id_date) AS DATE) AS month, coalesce(s.hub_id, -1) AS hub_id
           FROM ({FACT_ORDERS_SQL}) f LEFT JOIN stores s ON s.store_id = f.store_id WHERE f.id_date IS NOT NULL),
p AS (SELECT payment_order_id, sum(payment_amount) AS paid FROM (SELECT DISTINCT * FROM payments)
      WHERE payment_status = 'PAID' GROUP BY 1),
a AS (SELECT month, hub_id, channel_id, grouping_id(month, hub_id, channel_id) AS level, count(*) AS n_orders,
             count(DISTINCT store_id) AS n_stores, coalesce(sum(order_amount), 0.0) AS order_amount, coalesce(sum(paid), 0.0) AS paid_amount
      FROM o LEFT JOIN p ON p.payment_order_id = o.id_order GROUP BY CUBE (month, hub_id, channel_id)),
b AS (SELECT month, hub_id, channel_id, grouping_id(month, hub_id, channel_id) AS level, count(*) AS n_deliveries,
             count(DISTINCT driver_id) FILTER (WHERE driver_id <> -1) AS n_couriers
      FROM o JOIN ({CLEAN_DELIVERIES_SQL}) d ON d.delivery_order_id = o.id_order GROUP BY CUBE (month, hub_id, channel_id))
SELECT a.month, a.hub_id, a.channel_id, a.n_orders, a.n_stores, a.order_amount, a.paid_amount,
       coalesce(b.n_deliveries, 0) AS n_deliveries, coalesce(b.n_couriers, 0) AS n_couriers
FROM a LEFT JOIN b ON a.level = b.level AND a.month IS NOT DISTINCT FROM b.month AND a.hub_id IS NOT DISTINCT FROM b.hub_id
                  AND a.channel_id IS NOT DISTINCT FROM b.channel_id"""


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, payments and deliveries by month, hub and channel, with every subtotal; published as ``sales_cube``.

    Orders are summed up per store and deliveries per courier before they meet,
    as rows of one table and not by a join, so neither multiplies the other and
    the cube expands only sums.
    """
    orders = facts_from_raw(spark, folder).where("id_date is not null").select(
        "id_order", F.trunc("id_date", "month").alias("month"), "store_id", "channel_id", "order_amount")
    paid = wh.distinct_payments(read_table(spark, folder, "payments")).where("payment_status = 'PAID'").groupBy(
        F.col("payment_order_id").alias("id_order")).agg(F.sum("payment_amount").alias("paid"))
    sold = orders.join(paid, "id_order", "left").groupBy("month", "store_id", "channel_id").agg(
        F.count("*").alias("orders"), F.sum("order_amount").alias("amount"), F.sum("paid").alias("paid"))
    trips = cleaning.clean_deliveries(read_table(spark, folder, "deliveries")).select(
        F.col("delivery_order_id").alias("id_order"), F.when(F.col("driver_id") != -1, F.col("driver_id")).alias("driver_id"))
    carried = orders.join(trips, "id_order").groupBy("month", "store_id", "channel_id", "driver_id").agg(F.count("*").alias("deliveries"))

    facts = wh.store_hub(sold.unionByName(carried, allowMissingColumns=True), read_table(spark, folder, "stores"))

    def total(column: str, zero: float | int):
        return F.coalesce(F.sum(column), F.lit(zero))

    cube = facts.cube("month", "hub_id", "channel_id").agg(
        total("orders", 0).alias("n_orders"), F.count_distinct("store_id").alias("n_stores"), total("amount", 0.0).alias("order_amount"),
        total("paid", 0.0).alias("paid_amount"), total("deliveries", 0).alias("n_deliveries"), F.count_distinct("driver_id").alias("n_couriers"))
    store = TableStore.default(spark)
    store.publish("sales_cube", cube)
    return store.table("sales_cube")


def restatements(orders: DataFrame) -> DataFrame:
    """How each export day changed the figures of the order days before it.

    ``id_date, known_on, n_changed, n_orders, n_finished, order_amount``: the
    figures of ``id_date`` as they were known on ``known_on``, for each export
    day that changed any of its orders.  An order's latest row of an export day
    is what was known of it from then on, so it is compared only with the one
    before, and the changes are summed up along the calendar.
    """
    day = F.to_date("exported_at").alias("known_on")
    rules = cleaning.FOOD_DELIVERY_RULES["food_orders"]
    per_day = cleaning.TableRules(mode="keep", columns=(*rules.columns, "known_on"), dedup_keys=("order_id", "known_on"),
                                  dedup_order=rules.dedup_order, fill=rules.fill, bands=rules.bands, parse_moments=rules.parse_moments)
    known = cleaning.clean_table(orders.select("*", day), per_day)
    facts = known.select("order_id", "known_on", F.struct(*wh.fact_orders(known).columns[2:], F.to_date("order_moment_created").alias("id_date")).alias("now"))
    versions = facts.withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("known_on")))
    changed = versions.where(~F.col("now").eqNullSafe(F.col("before")))

    def side(name: str, sign: int):
        return F.struct(F.col(f"{name}.id_date").alias("id_date"), F.lit(sign).alias("orders"),
                        F.when(F.col(f"{name}.order_status") == "FINISHED", sign).otherwise(0).alias("finished"),
                        (F.coalesce(f"{name}.order_amount", F.lit(0.0)) * sign).alias("amount"))

    sides = changed.select("order_id", "known_on", F.inline(F.array(side("now", 1), side("before", -1)))).where("id_date is not null")
    # An order that stays on its day has two sides there but is one change.
    per_order = sides.groupBy("order_id", "id_date", "known_on").agg(*(F.sum(c).alias(c) for c in ("orders", "finished", "amount")))
    daily = per_order.groupBy("id_date", "known_on").agg(F.count("*").alias("n_changed"), *(F.sum(c).alias(c) for c in ("orders", "finished", "amount")))
    so_far = Window.partitionBy("id_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("id_date", "known_on", "n_changed", F.sum("orders").over(so_far).alias("n_orders"),
                        F.sum("finished").over(so_far).alias("n_finished"), F.sum("amount").over(so_far).alias("order_amount"))


def restated_daily_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Each order day's figures as they were known after every export that changed them."""
    return restatements(read_table(spark, folder, "food_orders"))
