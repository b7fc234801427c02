"""What stores are owed and how couriers worked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.operators import cleaning
from orderhouse.plans import warehouse as wh
from orderhouse.plans.loads import FACT_ORDERS_SQL, facts_from_raw
from orderhouse.plans.staging import CLEAN_DELIVERIES_SQL, CLEAN_ORDERS_SQL
from orderhouse.sources.tables import read_table

# Trips with at most this long between them belong to one shift.
SHIFT_GAP_SECONDS = 3600

STORE_SETTLEMENT_SQL = f"""
WITH p AS (SELECT payment_order_id, sum(payment_amount) AS paid, sum(payment_fee) AS fees
           FROM (SELECT DISTINCT * FROM payments) WHERE payment_status = 'PAID' GROUP BY 1),
m AS (SELECT f.store_id, CAST(date_trunc('month', f.id_date) AS DATE) AS month, count(*) AS n_orders, coalesce(sum(p.paid), 0.0) AS paid_amount,
             coalesce(sum(p.fees), 0.0) AS payment_fees, coalesce(sum(f.order_delivery_cost), 0.0) AS delivery_cost
      FROM ({FACT_ORDERS_SQL}) f LEFT JOIN p ON p.payment_order_id = f.id_order WHERE f.id_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, coalesce(s.store_plan_price, 0.0) AS plan_price,
       paid_amount - payment_fees - delivery_cost - coalesce(s.store_plan_price, 0.0) AS payout
FROM m LEFT JOIN stores s ON s.store_id = m.store_id"""

COURIER_SHIFTS_SQL = f"""
WITH t AS (SELECT d.driver_id, o.order_moment_collected AS a, o.order_moment_finished AS b,
                  row_number() OVER (PARTITION BY d.driver_id ORDER BY a, b, d.delivery_id) AS k
           FROM ({CLEAN_DELIVERIES_SQL}) d JOIN ({CLEAN_ORDERS_SQL}) o ON o.order_id = d.delivery_order_id
           WHERE d.driver_id <> -1 AND d.delivery_status = 'DELIVERED' AND a <= b),
e AS (SELECT *, max(b) OVER (PARTITION BY driver_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR a > before + INTERVAL 1 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY k) AS shift,
             CASE WHEN a > before THEN date_diff('second', before, a) ELSE 0 END AS idle,
             before IS NULL OR a > before + INTERVAL 1 HOUR AS opens FROM e),
g AS (SELECT driver_id, min(a) AS shift_start, max(b) AS shift_end, count(*) AS n_trips,
             CAST(coalesce(sum(idle) FILTER (WHERE NOT opens), 0) AS BIGINT) AS waiting FROM s GROUP BY driver_id, shift)
SELECT driver_id, shift_start, shift_end, n_trips, date_diff('second', shift_start, shift_end) - waiting AS riding_seconds,
       waiting AS waiting_seconds FROM g"""


def store_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's month: what customers paid, less payment fees, delivery costs and the store's plan."""
    paid = wh.distinct_payments(read_table(spark, folder, "payments")).where("payment_status = 'PAID'").groupBy(
        F.col("payment_order_id").alias("id_order")).agg(F.sum("payment_amount").alias("paid"), F.sum("payment_fee").alias("fees"))
    orders = facts_from_raw(spark, folder).where("id_date is not null").join(paid, "id_order", "left")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0.0))

    months = orders.groupBy("store_id", F.trunc("id_date", "month").alias("month")).agg(
        F.count("*").alias("n_orders"), total("paid").alias("paid_amount"), total("fees").alias("payment_fees"),
        total("order_delivery_cost").alias("delivery_cost"))
    plans = read_table(spark, folder, "stores").select("store_id", F.col("store_plan_price").alias("plan_price"))
    settled = months.join(plans, "store_id", "left").withColumn("plan_price", F.coalesce("plan_price", F.lit(0.0)))
    return settled.withColumn("payout", F.expr("paid_amount - payment_fees - delivery_cost - plan_price"))


def _seconds(moment: str) -> Column:
    """Seconds since 1970 by the clock on the wall, whatever the session's time zone."""
    return F.unix_date(F.to_date(moment)) * F.lit(86400).cast("long") + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def shifts(trips: DataFrame, key: str, start: str, end: str, gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Join trips that overlap or nearly touch: ``key, shift_start, shift_end, n_trips, riding_seconds, waiting_seconds``.

    Trips that start in the same second are counted together first, so one
    key's rows are bounded by time and not by the number of trips.
    """
    starts = trips.groupBy(key, start).agg(F.max(end).alias(end), F.count("*").alias("n"))
    in_order = Window.partitionBy(key).orderBy(start)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    idle = starts.withColumn("before", before).withColumn(
        "idle", F.greatest(_seconds(start) - _seconds("before"), F.when(F.col("before").isNotNull(), 0)))
    opens = F.coalesce(F.col("idle") > gap_seconds, F.lit(True))
    numbered = idle.withColumn("opens", opens).withColumn("shift", F.count_if("opens").over(in_order))
    found = numbered.groupBy(key, "shift").agg(
        F.min(start).alias("shift_start"), F.max(end).alias("shift_end"), F.sum("n").alias("n_trips"),
        F.sum(F.when(F.col("opens"), 0).otherwise(F.col("idle"))).alias("waiting_seconds"))
    riding = _seconds("shift_end") - _seconds("shift_start") - F.col("waiting_seconds")
    return found.select(key, "shift_start", "shift_end", "n_trips", riding.alias("riding_seconds"), "waiting_seconds")


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers' shifts from the orders they delivered, with riding and waiting time."""
    deliveries = cleaning.clean_deliveries(read_table(spark, folder, "deliveries")).where(
        "driver_id <> -1 and delivery_status = 'DELIVERED'").select("driver_id", F.col("delivery_order_id").alias("order_id"))
    orders = cleaning.clean_orders(read_table(spark, folder, "food_orders")).select(
        "order_id", "order_moment_collected", "order_moment_finished").where("order_moment_collected <= order_moment_finished")
    return shifts(deliveries.join(orders, "order_id"), "driver_id", "order_moment_collected", "order_moment_finished")
