"""Forecast features, fit, prediction laws and backtest bookkeeping."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from orderhouse.functions.holidays import easter_sunday, holiday_names, holidays_for_years
from orderhouse.operators import backtest as bt
from orderhouse.operators import forecast as fc
from orderhouse.operators.solver import map_solve
from orderhouse.plans import forecasting
from orderhouse.plans.series_jobs import kept_order_series
from orderhouse.sources.store import TableStore


def test_easter_and_good_friday(spark):
    years = spark.createDataFrame([(y,) for y in (2000, 2019, 2021, 2024, 2038)], "year int")
    got = {r[0]: r[1] for r in years.select("year", easter_sunday(F.col("year"))).collect()}
    assert got == {2000: dt.date(2000, 4, 23), 2019: dt.date(2019, 4, 21), 2021: dt.date(2021, 4, 4),
                   2024: dt.date(2024, 3, 31), 2038: dt.date(2038, 4, 25)}
    cal = holidays_for_years(spark.createDataFrame([(2023,), (2024,)], "year int")).collect()
    names = {(r["ds"], r["holiday"]) for r in cal}
    assert (dt.date(2024, 3, 29), "Good Friday") in names
    assert (dt.date(2024, 11, 20), "Black Consciousness") in names
    assert (dt.date(2023, 11, 20), "Black Consciousness") not in names
    assert len(cal) == 9 + 10


def test_holiday_names_expression_handles_shared_days(spark):
    df = spark.createDataFrame([(dt.date(2000, 4, 21),), (dt.date(2021, 3, 9),)], "ds date")
    got = [sorted(r[0]) for r in df.select(holiday_names(F.col("ds"))).collect()]
    assert got == [["Good Friday", "Tiradentes"], []]


def _series(spark, days, f, start=dt.date(2021, 1, 1), gaps=()):
    rows = [(start + dt.timedelta(days=i), float(f(i))) for i in range(days) if i not in gaps]
    return spark.createDataFrame(rows, "ds date, y double")


def test_knots_follow_the_first_80_percent(spark):
    h = _series(spark, 120, lambda i: 100 + i).withColumn(fc.SERIES_KEY, F.lit(0))
    m = fc.series_models(h, [fc.SERIES_KEY]).first()
    H, S = math.floor(0.8 * 120), 25
    ts = [i / 119 for i in range(120)]
    want = [ts[int(np.round(j * (H - 1) / S))] for j in range(1, S + 1)]
    assert np.allclose(m["knots"], want)


def test_solver_recovers_planted_coefficients():
    rng = np.random.default_rng(0)
    n = 400
    t = np.linspace(0, 1, n)
    X = np.column_stack([t, np.ones(n), np.maximum(t - 0.5, 0), np.sin(2 * np.pi * 7 * t), np.cos(2 * np.pi * 7 * t)])
    theta = np.array([0.4, 0.2, -0.6, 0.1, -0.05])
    y = X @ theta + rng.normal(0, 0.01, n)
    sd = np.array([5.0, 5.0, 0.1, 10.0, 10.0])
    lap = np.array([False, False, True, False, False])
    est, sigma = map_solve(X, y, sd, lap, 0.1, 0.5)
    assert np.allclose(est, theta, atol=0.02)
    assert 0.005 < sigma < 0.02


def test_components_add_up_and_bands_widen(spark):
    h = _series(spark, 120, lambda i: 200 + 0.5 * i + 30 * math.sin(2 * math.pi * i / 7), gaps={40, 41})
    out = fc.forecast(h, [], include_history=True).orderBy("ds").collect()
    assert len(out) == 118 + 30
    for r in out:
        parts = r["trend"] + r["weekly_part"] + r["yearly_part"] + r["holidays_part"]
        assert abs(parts - r["yhat"]) <= 1e-9 * max(1.0, abs(r["yhat"]))
        assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
    fut = [r for r in out if r["is_future"]]
    widths = [r["yhat_upper"] - r["yhat_lower"] for r in fut]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
    weekly = [r["weekly_part"] for r in out]
    days = [r["ds"] for r in out]
    by_day = dict(zip(days, weekly))
    for d, w in by_day.items():
        nxt = d + dt.timedelta(days=7)
        if nxt in by_day:
            assert abs(by_day[nxt] - w) < 1e-9
    fitted = [r["yhat"] for r in out if not r["is_future"]]
    actual = [200 + 0.5 * i + 30 * math.sin(2 * math.pi * i / 7) for i in range(120) if i not in (40, 41)]
    assert np.mean(np.abs(np.array(fitted) - np.array(actual))) < 3.0


def test_many_series_fit_independently(spark):
    a = _series(spark, 60, lambda i: 50 + i).withColumn("key", F.lit(1))
    b = _series(spark, 60, lambda i: 500 - 2 * i).withColumn("key", F.lit(2))
    c = _series(spark, 1, lambda i: 5).withColumn("key", F.lit(3))
    out = fc.forecast(a.unionByName(b).unionByName(c), ["key"]).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.avg("yhat").alias("m")).collect()
    got = {r["key"]: r for r in out}
    assert set(got) == {1, 2} and got[1]["n"] == 30 and got[2]["n"] == 30
    assert abs(got[1]["m"] - (50 + 74.5)) < 5 and abs(got[2]["m"] - (500 - 149)) < 10


def _python_cutoffs(days, initial=60, period=15, horizon=15):
    days = sorted(days)
    first, last = days[0], days[-1]
    h, p = dt.timedelta(days=horizon), dt.timedelta(days=period)
    cut = last - h
    out = [cut]
    while out[-1] >= first + dt.timedelta(days=initial):
        cut = cut - p
        if not any(cut < d <= cut + h for d in days) and cut > first:
            cut = max(d for d in days if d <= cut) - h
        out.append(cut)
    return sorted(out[:-1])


def test_cutoffs_follow_the_rolling_origin_rule(spark):
    start = dt.date(2021, 1, 1)
    gaps = set(range(95, 112))
    h = _series(spark, 130, lambda i: 10, gaps=gaps)
    days = [start + dt.timedelta(days=i) for i in range(130) if i not in gaps]
    (r,) = bt.cutoffs(h.withColumn("k", F.lit(1)), ["k"]).collect()
    assert r["cutoffs"] == _python_cutoffs(days)
    short = _series(spark, 50, lambda i: 10).withColumn("k", F.lit(1))
    assert bt.cutoffs(short, ["k"]).first()["cutoffs"] == []
    assert bt.folds(short, ["k"]).count() == 0


def test_120_gapless_days_give_three_folds(spark):
    h = _series(spark, 120, lambda i: 100 + (i % 7))
    folds = bt.folds(h.withColumn("k", F.lit(0)), ["k"]).collect()
    assert len(folds) == 45 and {r["fold"] for r in folds} == {1, 2, 3}
    metrics = bt.horizon_metrics(bt.naive_predictions(h)).collect()
    assert len(metrics) == 14


def _python_smoothing(rows, window=0.1):
    """Trailing-window smoothing of errors by horizon, written out directly."""
    n = len(rows)
    w = max(1, int(math.floor(window * n)))
    groups = {}
    for h, e in rows:
        groups.setdefault(h, []).append(e)
    hs = sorted(groups)
    out = {}
    for i, h in enumerate(hs):
        c, s = 0, 0.0
        for j in range(i, -1, -1):
            c += len(groups[hs[j]])
            s += sum(groups[hs[j]])
            if c >= w:
                last = groups[hs[j]]
                out[h] = (s - (c - w) * sum(last) / len(last)) / w
                break
    return out


def test_horizon_smoothing_matches_direct_computation(spark):
    rows = []
    for fold in range(4):
        for h in range(1, 16):
            if (fold + h) % 5 == 0:
                continue
            y = 100 + fold * 3 + h
            rows.append((dt.date(2021, 3, 1) + dt.timedelta(days=15 * fold), h, y, y + (h % 4) - 1.5 * fold))
    df = spark.createDataFrame(rows, "cutoff date, horizon_days int, y long, yhat double")
    got = {r["horizon_days"]: r for r in bt.horizon_metrics(df).collect()}
    want_ae = _python_smoothing([(h, abs(y - p)) for _, h, y, p in rows])
    want_ape = _python_smoothing([(h, abs(y - p) / y) for _, h, y, p in rows])
    assert set(got) == set(want_ae)
    for h in want_ae:
        assert abs(got[h]["mae"] - want_ae[h]) < 1e-9 and abs(got[h]["mape"] - want_ape[h]) < 1e-12
        assert abs(got[h]["rmse"] - math.sqrt(got[h]["mse"])) < 1e-9


def test_verdict_thresholds(spark):
    m = spark.createDataFrame([(1, 2.0, 0.10), (2, 4.0, 0.20)], "horizon_days int, mae double, mape double")
    r = bt.accuracy_verdict(m).first()
    assert (r["mean_mae"], r["mean_mape"], r["n_horizons"], r["verdict"]) == (3.0, 0.15000000000000002,
                                                                             2, "needs improvement")
    none = bt.accuracy_verdict(m.limit(0)).first()
    assert none["verdict"] == "too short" and none["mean_mae"] is None
    good = bt.accuracy_verdict(m.where("horizon_days = 1")).first()
    assert good["verdict"] == "good"


def test_store_forecasts_cover_long_series_and_match_a_lone_fit(spark, sf01):
    out = forecasting.store_order_forecasts(spark, sf01)
    series = forecasting.store_series(spark, sf01)
    days = {r["store_id"]: r["n"] for r in series.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {k for k, n in days.items() if n >= 2}
    got = {r["store_id"]: r["count"] for r in out.groupBy("store_id").count().collect()}
    assert want and set(got) == want and set(got.values()) == {30}
    # Fitting the longest store on its own gives the same forecast.
    top = max(want, key=lambda k: (days[k], k))
    alone = fc.forecast(series.where(F.col("store_id") == top).select("ds", "y"), [], forecasting.SPEC)
    lone = {r["ds"]: r["e"] for r in alone.select("ds", F.bround("yhat", 0).cast("bigint").alias("e")).collect()}
    together = {r["forecast_date"]: r["expected_orders"]
                for r in out.where(F.col("store_id") == top).collect()}
    assert together == lone


def test_calibration_matches_direct_computation(spark):
    rows = []
    for fold in range(5):
        for h in range(1, 16):
            if (fold * h) % 4 != 3:
                y = 90 + 7 * fold + h
                yhat = y + (h * fold) % 9 - 4.5
                rows.append((dt.date(2021, 3, 1) + dt.timedelta(days=15 * fold), h, y, yhat, yhat - 3, yhat + 2))
    df = spark.createDataFrame(rows, "cutoff date, horizon_days int, y long, yhat double, yhat_lower double, yhat_upper double")
    smape = _python_smoothing([(h, abs(y - p) / ((y + p) / 2)) for _, h, y, p, _, _ in rows])
    cover = _python_smoothing([(h, float(a <= y <= b)) for _, h, y, _, a, b in rows])
    w = int(0.1 * len(rows))
    got = {r["horizon_days"]: r for r in bt.calibration(df).collect()}
    assert set(got) == set(smape)
    for h, r in got.items():
        taken = [abs(y - p) / y for _, g, y, p, _, _ in rows if g == h]
        for _, g, y, p, _, _ in sorted((r for r in rows if r[1] < h), key=lambda r: (-r[1], -r[0].toordinal())):
            if len(taken) < w:
                taken.append(abs(y - p) / y)
        assert abs(r["mdape"] - statistics.median(taken)) < 1e-12
        assert abs(r["smape"] - smape[h]) < 1e-12 and abs(r["coverage"] - cover[h]) < 1e-12


def test_events_of_a_user_replace_holidays(spark, sf01):
    day = dt.date
    events = [(day(2021, 2, 16), "Carnival"), (day(2021, 1, 5), "Payday"), (day(2021, 2, 5), "Payday"), (day(2021, 3, 5), "Payday"),
              (day(2021, 2, 5), "Fair"), (day(2021, 5, 8), "Fair"), (day(2021, 5, 9), "New"), (None, "No day"), (day(2021, 4, 5), None)]
    calendar = spark.createDataFrame(events + events[:3], "ds date, event string")
    rows = {r["ds"]: r for r in forecasting.event_calendar_forecast(spark, sf01, calendar).collect()}
    assert rows[day(2021, 2, 5)]["events"] == "Fair, Payday" and rows[day(2021, 5, 9)]["events"] == "New"
    assert rows[day(2021, 5, 9)]["event_effect"] == 0 and rows[day(2021, 3, 5)]["event_effect"] != 0
    assert rows[day(2021, 5, 8)]["event_effect"] != 0
    assert all(r["event_effect"] == 0 for r in rows.values() if r["events"] is None)
    again = forecasting.event_calendar_forecast(spark, sf01, calendar.distinct().orderBy(F.desc("event"))).collect()
    assert {r["ds"]: r for r in again} == rows


def test_order_forecast_rounds_the_model_and_publishes_its_accuracy(spark, sf01):
    future = {r["ds"]: r["yhat"] for r in forecasting.forecast_predict(spark, sf01).collect()}
    out = forecasting.order_volume_forecast(spark, sf01).collect()
    last = forecasting.future_calendar(spark, sf01).where("not is_future").agg(F.max("ds")).first()[0]
    assert sorted(r["forecast_date"] for r in out) == [last + dt.timedelta(days=i) for i in range(1, 31)]
    assert all(abs(r["expected_orders"] - future[r["forecast_date"]]) <= 0.5 + 1e-6 for r in out)
    accuracy = TableStore.default(spark).table("forecast_accuracy").first()
    assert accuracy["n_horizons"] > 0 and accuracy["verdict"] in ("good", "needs improvement")
    short = forecasting.published_backtest(_series(spark, 50, lambda i: 10))
    assert short.count() == 0 and TableStore.default(spark).table("forecast_accuracy").first()["verdict"] == "too short"


def test_revenue_forecast_follows_its_series(spark, sf01):
    last = forecasting.revenue_series(spark, sf01).agg(F.max("ds")).first()[0]
    out = forecasting.revenue_forecast(spark, sf01).collect()
    assert sorted(r["forecast_date"] for r in out) == [last + dt.timedelta(days=i) for i in range(1, 31)]
    assert all(math.isfinite(r["expected_revenue"]) for r in out)


def test_fitted_parameters_are_complete(spark, sf01):
    rows = {r["parameter"]: r["value"] for r in forecasting.forecast_fit(spark, sf01).collect()}
    assert rows["y_scale"] == kept_order_series(spark, sf01).agg(F.max("y")).first()[0]
    assert {"k", "m", "weekly_1", "yearly_20", "sigma_obs", "y_scale"} < set(rows) and rows["sigma_obs"] > 0
