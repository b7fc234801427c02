"""Named forecasting jobs: the order-volume model, its parts and backtests.

The history is the daily order series without outage days.  Multi-series
jobs (per channel, per hub) run the same operators with a key column, so all
series are fitted in one Spark stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.holidays import FIXED_HOLIDAYS, holidays_for_years
from orderhouse.operators import backtest as bt
from orderhouse.operators import cleaning
from orderhouse.operators import forecast as fc
from orderhouse.operators.series import daily_measure, drop_low_volume
from orderhouse.plans import warehouse as wh
from orderhouse.plans.loads import facts_from_raw
from orderhouse.plans.series_jobs import DAILY_ORDER_SERIES_SQL, kept_order_series
from orderhouse.sources.store import TableStore, materialize
from orderhouse.sources.tables import read_table

log = logging.getLogger(__name__)

SPEC = fc.DEFAULT_SPEC
HORIZON = SPEC.horizon_days

FUTURE_CALENDAR_SQL = f"""
WITH k AS ({DAILY_ORDER_SERIES_SQL})
SELECT ds, false AS is_future FROM k
UNION ALL
SELECT CAST(unnest(generate_series((SELECT max(ds) FROM k) + INTERVAL 1 DAY,
                                   (SELECT max(ds) FROM k) + INTERVAL {HORIZON} DAY, INTERVAL 1 DAY)) AS DATE), true"""

BACKTEST_FOLDS_SQL = f"""
WITH RECURSIVE k AS ({DAILY_ORDER_SERIES_SQL}),
b AS (SELECT min(ds) AS first_day, max(ds) AS last_day FROM k),
c(cutoff, step) AS (
  SELECT CAST(last_day - INTERVAL 15 DAY AS DATE), 0 FROM b
  UNION ALL
  SELECT CAST(CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.ds > c.cutoff - INTERVAL 15 DAY AND k.ds <= c.cutoff)
                   THEN c.cutoff - INTERVAL 15 DAY
                   ELSE (SELECT max(ds) FROM k WHERE k.ds <= c.cutoff - INTERVAL 15 DAY) - INTERVAL 15 DAY END AS DATE),
         step + 1
  FROM c, b WHERE c.cutoff >= b.first_day + INTERVAL 60 DAY),
kept AS (SELECT cutoff FROM c, b WHERE cutoff >= b.first_day + INTERVAL 60 DAY),
f AS (SELECT cutoff, CAST(row_number() OVER (ORDER BY cutoff) AS INTEGER) AS fold FROM kept)
SELECT f.cutoff, k.ds, k.y, CAST(k.ds - f.cutoff AS INTEGER) AS horizon_days, f.fold
FROM f JOIN k ON k.ds > f.cutoff AND k.ds <= f.cutoff + INTERVAL 15 DAY"""


_FIXED_HOLIDAY_ROWS = ", ".join(
    f"({m}, {d}, '{name}', {since if since is not None else 'NULL'})" for m, d, name, since in FIXED_HOLIDAYS)

HOLIDAY_CALENDAR_SQL = f"""
WITH k AS ({DAILY_ORDER_SERIES_SQL}),
yrs AS (SELECT unnest(range(year(min(ds)), year(max(ds) + INTERVAL {HORIZON} DAY) + 1)) AS y FROM k),
e1 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM yrs),
e2 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f FROM e1),
e3 AS (SELECT *, (b - f + 1) // 3 AS g, c // 4 AS i, c % 4 AS kk FROM e2),
e4 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM e3),
e5 AS (SELECT *, (32 + 2 * e + 2 * i - h - kk) % 7 AS l FROM e4),
e6 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e5),
fixed(mo, dy, name, since) AS (VALUES {_FIXED_HOLIDAY_ROWS})
SELECT make_date(CAST(y AS INTEGER), mo, dy) AS ds, name AS holiday FROM yrs, fixed
WHERE since IS NULL OR y >= since
UNION ALL
SELECT CAST(make_date(CAST(y AS INTEGER), CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
                      CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) - INTERVAL 2 DAY AS DATE), 'Good Friday'
FROM e6"""

HOLIDAY_FEATURES_SQL = f"""
SELECT c.ds, h.holiday IS NOT NULL AS is_holiday, h.holiday
FROM ({FUTURE_CALENDAR_SQL}) c LEFT JOIN (
    SELECT ds, string_agg(holiday, ', ' ORDER BY holiday) AS holiday FROM ({HOLIDAY_CALENDAR_SQL}) GROUP BY ds
) h ON h.ds = c.ds"""

SEASONAL_FEATURES_SQL = f"""
SELECT ds,
       flatten(list_transform(range(1, {SPEC.weekly_order + 1}), lambda n:
               [sin(2 * pi() * n * x / 7.0), cos(2 * pi() * n * x / 7.0)])) AS weekly,
       flatten(list_transform(range(1, {SPEC.yearly_order + 1}), lambda n:
               [sin(2 * pi() * n * x / 365.25), cos(2 * pi() * n * x / 365.25)])) AS yearly
FROM (SELECT ds, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS x FROM ({FUTURE_CALENDAR_SQL}))"""

TREND_FEATURES_SQL = f"""
WITH k AS ({DAILY_ORDER_SERIES_SQL}),
b AS (SELECT min(ds) AS f, max(ds) AS l, CAST(floor(0.8 * count(*)) AS INTEGER) AS hh FROM k),
b2 AS (SELECT *, least(25, hh - 1) AS s FROM b),
r AS (SELECT k.ds, CAST(k.ds - b2.f AS DOUBLE) / CAST(b2.l - b2.f AS DOUBLE) AS t,
             row_number() OVER (ORDER BY k.ds) AS rn FROM k, b2),
tl AS (SELECT list(t ORDER BY rn) AS ts FROM r),
kn AS (SELECT CASE WHEN s >= 1 THEN list_transform(range(1, s + 1), lambda j:
                   ts[CAST(round_even(j * (hh - 1) / s, 0) AS INTEGER) + 1]) ELSE [] END AS knots FROM b2, tl)
SELECT r.ds, r.t, list_transform(kn.knots, lambda q: greatest(r.t - q, 0.0)) AS hinges FROM r, kn"""

HORIZON_METRICS_SQL = f"""
WITH f AS ({BACKTEST_FOLDS_SQL}),
k AS ({DAILY_ORDER_SERIES_SQL}),
m AS (SELECT c.cutoff, avg(k.y) AS yhat FROM (SELECT DISTINCT cutoff FROM f) c
      JOIN k ON k.ds > c.cutoff - INTERVAL 7 DAY AND k.ds <= c.cutoff GROUP BY c.cutoff),
e AS (SELECT f.horizon_days AS h, pow(f.y - m.yhat, 2) AS se, abs(f.y - m.yhat) AS ae,
             abs(f.y - m.yhat) / f.y AS ape FROM f LEFT JOIN m ON m.cutoff = f.cutoff),
w AS (SELECT CAST(greatest(1, floor(0.1 * count(*))) AS BIGINT) AS w FROM e),
g AS (SELECT h, count(*) AS cnt, sum(se) AS se, sum(ae) AS ae, sum(ape) AS ape FROM e GROUP BY h),
cum AS (SELECT a.h, b.h AS h2,
               sum(b.cnt) OVER (PARTITION BY a.h ORDER BY b.h DESC) AS c,
               sum(b.se) OVER (PARTITION BY a.h ORDER BY b.h DESC) AS sse,
               sum(b.ae) OVER (PARTITION BY a.h ORDER BY b.h DESC) AS sae,
               sum(b.ape) OVER (PARTITION BY a.h ORDER BY b.h DESC) AS sape
        FROM g a JOIN g b ON b.h <= a.h),
pick AS (SELECT cum.h, max(cum.h2) FILTER (WHERE cum.c >= w.w) AS stop FROM cum, w GROUP BY cum.h),
out AS (SELECT cum.h AS horizon_days,
               (cum.sse - (cum.c - w.w) * g.se / g.cnt) / w.w AS mse,
               (cum.sae - (cum.c - w.w) * g.ae / g.cnt) / w.w AS mae,
               (cum.sape - (cum.c - w.w) * g.ape / g.cnt) / w.w AS mape
        FROM pick JOIN cum ON cum.h = pick.h AND cum.h2 = pick.stop JOIN g ON g.h = pick.stop, w)
SELECT CAST(horizon_days AS INTEGER) AS horizon_days, mse, sqrt(mse) AS rmse, mae, mape FROM out"""

ACCURACY_VERDICT_SQL = f"""
SELECT avg(mae) AS mean_mae, avg(mape) AS mean_mape, count(*) AS n_horizons,
       CASE WHEN count(*) = 0 THEN 'too short' WHEN avg(mape) < 0.15 THEN 'good'
            ELSE 'needs improvement' END AS verdict
FROM ({HORIZON_METRICS_SQL})"""

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(kept_order_series(spark, folder))


def _years_frame(history: DataFrame) -> DataFrame:
    b = history.agg(F.min("ds").alias("a"), F.date_add(F.max("ds"), HORIZON).alias("b"))
    return b.select(F.explode(F.sequence(F.year("a"), F.year("b"))).alias("year"))


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Brazilian national holidays for the years of the history and horizon."""
    return holidays_for_years(_years_frame(_history(spark, folder)))


def future_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """History days and the 30 days after the last one."""
    h = _history(spark, folder)
    models = h.agg(F.max("ds").alias("last_day"))
    past = h.select("ds", F.lit(False).alias("is_future"))
    fut = fc.future_days(models, [], HORIZON).withColumn("is_future", F.lit(True))
    return past.unionByName(fut)


def _model_rows(spark: SparkSession, folder: str):
    h, k = fc.with_series_key(_history(spark, folder), [])
    return h, k, fc.series_models(h, k, SPEC)


def trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled time and changepoint hinges of each kept history day."""
    h, k, models = _model_rows(spark, folder)
    return fc.design(h.select(*k, "ds"), models, k, SPEC).select("ds", "t", "hinges")


def seasonal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and yearly Fourier terms of every history and forecast day."""
    days = future_calendar(spark, folder)
    x = fc.epoch_days(F.col("ds"))
    return days.select("ds", fc.fourier(x, 7.0, SPEC.weekly_order).alias("weekly"),
                       fc.fourier(x, 365.25, SPEC.yearly_order).alias("yearly"))


def holiday_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each history and forecast day with the holiday falling on it, or the names of all of them."""
    days = future_calendar(spark, folder)
    hol = holiday_calendar(spark, folder).groupBy("ds").agg(
        F.array_join(F.array_sort(F.collect_list("holiday")), ", ").alias("holiday"))
    j = days.join(hol, "ds", "left")
    return j.select("ds", F.col("holiday").isNotNull().alias("is_holiday"), "holiday")


def _fitted(spark: SparkSession, folder: str):
    h, k = fc.with_series_key(_history(spark, folder), [])
    return h, k, fc.fit_models(h, k, SPEC)


def forecast_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable parameters of the order-volume model."""
    _, k, fitted = _fitted(spark, folder)
    return fc.parameter_rows(fitted, k, SPEC).drop(*k)


def _predicted(spark: SparkSession, folder: str) -> DataFrame:
    h, k, fitted = _fitted(spark, folder)
    days = fc.calendar(h, fitted, k, HORIZON)
    return fc.predict(days, fitted, k, SPEC)


def forecast_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Point forecast for every history and future day."""
    return _predicted(spark, folder).select("ds", "yhat")


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """80% band around every daily forecast."""
    return _predicted(spark, folder).select("ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, weekly, yearly and holiday parts of every daily forecast."""
    return _predicted(spark, folder).select(
        "ds", "trend", F.col("weekly_part").alias("weekly"), F.col("yearly_part").alias("yearly"),
        F.col("holidays_part").alias("holidays"), "yhat")


def backtest_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin test rows: 60 days initial, 15-day period and horizon."""
    return bt.folds(_history(spark, folder).withColumn(fc.SERIES_KEY, F.lit(0)), [fc.SERIES_KEY]) \
        .drop(fc.SERIES_KEY)


def backtest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Model refitted at every cutoff, predicting that fold's test days."""
    return bt.backtest_forecast(_history(spark, folder), [], SPEC) \
        .select("cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def horizon_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed errors by horizon of the last-week-mean stand-in forecast."""
    return bt.horizon_metrics(bt.naive_predictions(_history(spark, folder)))


def accuracy_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MAE and MAPE over the stand-in's horizons, and the verdict."""
    return bt.accuracy_verdict(horizon_metrics(spark, folder))


def published_backtest(history: DataFrame) -> DataFrame:
    """Smoothed errors by horizon; publishes their means and the verdict as table ``forecast_accuracy``.

    A history without any fold gives no errors and the verdict 'too short'.
    """
    metrics = materialize(bt.horizon_metrics(bt.backtest_forecast(history, [], SPEC)))
    TableStore.default(history.sparkSession).publish("forecast_accuracy", bt.accuracy_verdict(metrics))
    return metrics


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed errors by horizon of the refitted order-volume model; a history too short for it is reported as such."""
    return published_backtest(_history(spark, folder))


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How far off the backtest's typical day is, and how often its 80% band holds the actual count, by horizon."""
    return bt.calibration(bt.backtest_forecast(_history(spark, folder), [], SPEC))


def event_calendar_forecast(spark: SparkSession, folder: str, events: DataFrame) -> DataFrame:
    """Forecast with the effects of ``events`` (``ds, event``) in place of national holidays.

    One row per history and future day: ``ds, events, event_effect, yhat``.
    Each event name has one effect, on its own days only; repeated rows
    change nothing.
    """
    named = materialize(events.where("ds is not null and event is not null").groupBy("ds").agg(
        F.array_sort(F.collect_set("event")).alias(fc.EVENTS)))

    def marked(days: DataFrame) -> DataFrame:
        return days.join(named, "ds", "left").withColumn(fc.EVENTS, F.coalesce(fc.EVENTS, F.array().cast("array<string>")))

    history, k = fc.with_series_key(_history(spark, folder), [])
    fitted = fc.fit_models(marked(history), k, SPEC)
    days = fc.predict(marked(fc.calendar(history, fitted, k, HORIZON)), fitted, k, SPEC)
    return days.select("ds", F.nullif(F.array_join(fc.EVENTS, ", "), F.lit("")).alias("events"),
                       F.col("holidays_part").alias("event_effect"), "yhat")


def order_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 days after the history with whole-number forecasts.

    The model is tested on the past first.  Table ``forecast_accuracy`` then
    says how good it is, or that the history is too short to tell.
    """
    history = _history(spark, folder)
    published_backtest(history)
    out = fc.forecast(history, [], SPEC)
    return out.select(F.col("ds").alias("forecast_date"),
                      F.bround("yhat", 0).cast("bigint").alias("expected_orders"))


def revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    facts = facts_from_raw(spark, folder)
    return materialize(drop_low_volume(daily_measure(facts, None, (), F.sum("order_amount"))))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order value for the 30 days after the history."""
    out = fc.forecast(revenue_series(spark, folder), [], SPEC)
    return out.select(F.col("ds").alias("forecast_date"), F.col("yhat").alias("expected_revenue"))


def _keyed_series(facts: DataFrame, key: str) -> DataFrame:
    counts = daily_measure(facts, None, [key])
    return materialize(drop_low_volume(counts, [key]))


def series_status(history: DataFrame, key: str, min_days: int = 2) -> DataFrame:
    """Per series: kept days and whether it is long enough to forecast."""
    return history.groupBy(key).agg(F.count(F.lit(1)).alias("n_days")).withColumn(
        "status", F.when(F.col("n_days") >= min_days, F.lit("ok")).otherwise(F.lit("too short")))


def _forecast_by(history: DataFrame, key: str, min_days: int = 2) -> DataFrame:
    """Forecast every series of ``key`` with at least ``min_days`` kept days.

    The status of every series is published first; the forecast then reads
    the published keys of the series long enough to fit.
    """
    store = TableStore.default(history.sparkSession)
    name = f"{key.removesuffix('_id')}_forecast_status"
    store.publish(name, series_status(history, key, min_days))
    status = store.table(name)
    n_short = status.where("status = 'too short'").count()
    log.info("%s forecasts: %d series too short to forecast", key, n_short)
    fit = history.join(status.where("status = 'ok'").select(key), key, "left_semi")
    out = fc.forecast(fit, [key], SPEC)
    return out.select(key, F.col("ds").alias("forecast_date"),
                      F.bround("yhat", 0).cast("bigint").alias("expected_orders"))


def channel_series(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_series(facts_from_raw(spark, folder), "channel_id")


def hub_series(spark: SparkSession, folder: str) -> DataFrame:
    stores = cleaning.clean_stores(read_table(spark, folder, "stores"), read_table(spark, folder, "hubs"))
    per_store = daily_measure(facts_from_raw(spark, folder), None, ["store_id"])
    with_hub = wh.store_hub(per_store, stores)
    counts = with_hub.groupBy("hub_id", "ds").agg(F.sum("y").alias("y"))
    return materialize(drop_low_volume(counts, ["hub_id"]))


def store_series(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_series(facts_from_raw(spark, folder), "store_id")


def store_order_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """30-day order forecasts for every store with at least two kept days, fitted together.

    Each store's series is one bounded group (its kept days), so a store
    with a large share of all orders costs no more to fit than any other.
    """
    return _forecast_by(store_series(spark, folder), "store_id")


def channel_order_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """30-day order forecasts for every sales channel, fitted together."""
    return _forecast_by(channel_series(spark, folder), "channel_id")


def hub_order_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """30-day order forecasts for every hub, fitted together."""
    return _forecast_by(hub_series(spark, folder), "hub_id")


def channel_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: folds, status, and mean errors of the refitted model."""
    series = channel_series(spark, folder)
    n_folds = bt.cutoffs(series, ["channel_id"]).select("channel_id", F.size("cutoffs").alias("n_folds"))
    metrics = bt.horizon_metrics(bt.backtest_forecast(series, ["channel_id"], SPEC), ["channel_id"])
    means = metrics.groupBy("channel_id").agg(F.avg("mae").alias("mean_mae"), F.avg("mape").alias("mean_mape"))
    j = n_folds.join(means, "channel_id", "left")
    return j.select("channel_id", F.col("n_folds").cast("int").alias("n_folds"),
                    F.when(F.col("n_folds") > 0, F.lit("ok")).otherwise(F.lit("too short")).alias("status"),
                    "mean_mae", "mean_mape")
