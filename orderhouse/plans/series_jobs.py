"""Named jobs for the daily order series that the forecasts consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.plans import warehouse as wh
from orderhouse.plans.loads import FACT_ORDERS_SQL, facts_from_raw
from orderhouse.operators.series import (
    daily_measure, drop_low_volume, flag_low_volume, number_days, series_summary)

DAILY_ORDER_COUNTS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
d AS (SELECT unnest(generate_series(min(id_date), max(id_date), INTERVAL 1 DAY))::DATE AS date_key
      FROM f WHERE id_date IS NOT NULL)
SELECT d.date_key AS ds, count(f.id_order) AS y FROM f JOIN d ON f.id_date = d.date_key GROUP BY d.date_key"""

DAILY_ORDER_SERIES_SQL = f"""
WITH c AS ({DAILY_ORDER_COUNTS_SQL}),
k AS (SELECT * FROM c WHERE y > 0.1 * (SELECT avg(y) FROM c))
SELECT ds, y, CAST(row_number() OVER (ORDER BY ds) AS INTEGER) AS seq FROM k"""

SERIES_SUMMARY_SQL = f"""
WITH c AS ({DAILY_ORDER_COUNTS_SQL}),
k AS (SELECT * FROM c WHERE y > 0.1 * (SELECT avg(y) FROM c))
SELECT (SELECT avg(y) FROM c) AS mean_y_all, (SELECT count(*) FROM c) AS n_days_all,
       count(*) AS n_days_kept, min(ds) AS first_day, max(ds) AS last_day,
       CAST(max(ds) - min(ds) AS INTEGER) AS span_days,
       (SELECT count(*) FROM c) - count(*) AS n_dropped
FROM k"""


def order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per order day, matched to the date dimension."""
    facts = facts_from_raw(spark, folder)
    return daily_measure(facts, wh.dim_date(facts))


def kept_order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts without outage days: ``(ds, y)``."""
    return drop_low_volume(order_counts(spark, folder))


def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day with no filtering; days without orders are absent."""
    return order_counts(spark, folder)


def daily_order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day, outage days dropped, days numbered by date."""
    return number_days(kept_order_series(spark, folder)).select("ds", "y", "seq")


def series_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily series before and after dropping low-volume days."""
    return series_summary(flag_low_volume(order_counts(spark, folder)))
