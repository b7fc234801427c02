"""How busy hubs are, and when they fail.

Both jobs count orders per hub and instant or day before anything is sorted,
so a window never holds more rows than a day has seconds or a calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.operators import cleaning
from orderhouse.plans import warehouse as wh
from orderhouse.plans.loads import FACT_ORDERS_SQL, facts_from_raw
from orderhouse.plans.staging import CLEAN_ORDERS_SQL
from orderhouse.sources.tables import read_table

HUB_PEAK_LOAD_SQL = f"""
WITH o AS (SELECT coalesce(s.hub_id, -1) AS hub_id, order_moment_created AS a, order_moment_collected AS b
           FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN stores s ON o.store_id = s.store_id WHERE a < b),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day FROM o),
p AS (SELECT hub_id, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d),
c AS (SELECT p.hub_id, p.day, p.a AS moment, count(*) AS n
      FROM (SELECT DISTINCT hub_id, day, a FROM p) p JOIN p q ON p.hub_id = q.hub_id AND p.day = q.day AND q.a <= p.a AND p.a < q.b
      GROUP BY ALL),
m AS (SELECT hub_id, day, sum(date_diff('second', a, b)) / 60.0 AS minutes FROM p GROUP BY ALL)
SELECT c.hub_id, CAST(c.day AS DATE) AS day, max(n) AS peak_open, arg_min(moment, (-n, moment)) AS peak_at, any_value(minutes) AS open_minutes
FROM c JOIN m ON c.hub_id = m.hub_id AND c.day = m.day GROUP BY c.hub_id, c.day"""

HUB_OUTAGES_SQL = f"""
WITH d AS (SELECT coalesce(s.hub_id, -1) AS hub_id, f.id_date AS day, count(*) AS n
           FROM ({FACT_ORDERS_SQL}) f LEFT JOIN stores s ON f.store_id = s.store_id WHERE f.id_date IS NOT NULL GROUP BY ALL),
h AS (SELECT hub_id, avg(n) AS m, min(day) AS a, max(day) AS b FROM d GROUP BY hub_id),
c AS (SELECT hub_id, m, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM h),
low AS (SELECT c.*, coalesce(d.n, 0) AS n, c.day - CAST(row_number() OVER (PARTITION BY c.hub_id ORDER BY c.day) AS INTEGER) AS run
        FROM c LEFT JOIN d ON d.hub_id = c.hub_id AND d.day = c.day WHERE coalesce(d.n, 0) <= 0.1 * m)
SELECT hub_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, CAST(sum(n) AS BIGINT) AS n_orders,
       any_value(m) * count(*) - sum(n) AS lost_orders
FROM low GROUP BY hub_id, run"""

# A day with at most this share of a hub's mean orders is an outage.
OUTAGE_SHARE = 0.1


def _second_of_day(moment: str):
    return F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def peak_load(spans: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Most spans open at once per day: ``keys, day, peak_open, peak_at, open_minutes``.

    A span is open from ``start``, included, to ``end``, excluded; both are
    whole seconds without a time zone.  Spans are cut at midnight.  One sweep
    over the moments where spans open or close finds the peak, so no span is
    compared with another.
    """
    whole = spans.where(F.col(start) < F.col(end))
    first, last = F.to_date(start), F.to_date(F.col(end) - F.expr("interval 1 second"))
    days = whole.select(*keys, start, end, F.explode(F.sequence(first, last)).alias("day"))
    opened = F.when(F.to_date(start) == F.col("day"), _second_of_day(start)).otherwise(0)
    closed = F.when(F.to_date(end) == F.col("day"), _second_of_day(end)).otherwise(86400)
    moments = days.select(*keys, "day", F.inline(F.array(F.struct(opened.alias("second"), F.lit(1).alias("change")),
                                                         F.struct(closed.alias("second"), F.lit(-1).alias("change")))))
    changes = moments.groupBy(*keys, "day", "second").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(*keys, "day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = changes.withColumn("open", F.sum("change").over(so_far))
    peak = F.max(F.struct("open", (-F.col("second")).alias("less"))).alias("peak")
    found = load.groupBy(*keys, "day").agg(peak, (-F.sum(F.col("change") * F.col("second")) / 60).alias("open_minutes"))
    peak_at = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=(-F.col("peak.less")).cast("decimal(18,6)"))
    return found.select(*keys, "day", F.col("peak.open").alias("peak_open"), peak_at.alias("peak_at"), "open_minutes")


def hub_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each hub's busiest instant of the day: the most orders between creation and collection at once."""
    orders = cleaning.clean_orders(read_table(spark, folder, "food_orders")).select(
        "store_id", "order_moment_created", "order_moment_collected")
    placed = wh.store_hub(orders, read_table(spark, folder, "stores"))
    return peak_load(placed, ["hub_id"], "order_moment_created", "order_moment_collected")


def outages(daily: DataFrame, key: str, share: float = OUTAGE_SHARE) -> DataFrame:
    """Runs of days with almost no orders, from ``key, day, n`` with one row for each day that has any.

    Days without a row, between a key's first and last, count 0.  The orders
    lost are those of as many mean days, less the ones that came in.
    """
    hubs = daily.groupBy(key).agg(F.avg("n").alias("mean"), F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = hubs.select(key, "mean", F.explode(F.sequence("first", "last")).alias("day"))
    low = calendar.join(daily, [key, "day"], "left").withColumn("n", F.coalesce("n", F.lit(0))).where(F.col("n") <= share * F.col("mean"))
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(key).orderBy("day")))
    return low.withColumn("run", run).groupBy(key, "mean", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("n_days"),
        F.sum("n").alias("n_orders")).select(
            key, "first_day", "last_day", "n_days", "n_orders", (F.col("mean") * F.col("n_days") - F.col("n_orders")).alias("lost_orders"))


def hub_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Each hub's outages and the orders lost in them."""
    facts = facts_from_raw(spark, folder).where("id_date is not null")
    per_store = facts.groupBy("store_id", F.col("id_date").alias("day")).agg(F.count("*").alias("n"))
    placed = wh.store_hub(per_store, read_table(spark, folder, "stores"))
    return outages(placed.groupBy("hub_id", "day").agg(F.sum("n").alias("n")), "hub_id")
