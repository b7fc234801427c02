"""Rolling-origin backtests: cutoffs, folds, refits and smoothed errors.

Cutoffs run backwards from ``last day - horizon`` in steps of ``period``;
when a cutoff's horizon holds no data it moves to the latest day at or
before it, minus the horizon.  Cutoffs are kept while at or after ``first
day + initial``.  The recurrence runs per series as a Spark SQL
``aggregate`` over the series' sorted days, so no Python is involved.

Refits reuse the forecast operators with ``cutoff`` as one more series key:
every fold of every series is fitted in the same ``applyInPandas`` stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators import forecast as fc

# Share of the predictions in each trailing window of the error smoothing.
ROLLING_WINDOW = 0.1
# Forecast judged good when mean MAPE over horizons is below this.
MAPE_THRESHOLD = 0.15


@dataclass(frozen=True)
class BacktestSpec:
    initial_days: int = 60
    period_days: int = 15
    horizon_days: int = 15


DEFAULT_BACKTEST = BacktestSpec()


def cutoffs(history: DataFrame, keys: Sequence[str], bt: BacktestSpec = DEFAULT_BACKTEST) -> DataFrame:
    """``(keys..., cutoffs)``: each series' cutoffs, ascending; empty if too short."""
    per = history.groupBy(*keys).agg(F.min("ds").alias("__first"), F.max("ds").alias("__last"),
                                     F.array_sort(F.collect_list("ds")).alias("__days"))
    H, P = bt.horizon_days, bt.period_days
    days = F.col("__days")
    bound = F.date_add("__first", bt.initial_days)

    def step(cur: Column) -> Column:
        nxt = F.date_sub(cur, P)
        covered = F.exists(days, lambda d: (d > nxt) & (d <= F.date_add(nxt, H)))
        earlier = F.array_max(F.filter(days, lambda d: d <= nxt))
        moved = F.date_sub(earlier, H)
        return F.when(covered | (nxt <= F.col("__first")) | earlier.isNull(), nxt).otherwise(moved)

    n_steps = (F.datediff("__last", "__first") / P).cast("int") + 2
    init = F.struct(F.date_sub("__last", H).alias("cur"),
                    F.array().cast("array<date>").alias("out"),
                    F.lit(False).alias("stop"))

    def merge(acc: Column, _i: Column) -> Column:
        cur = acc["cur"]
        stop = acc["stop"] | (cur < bound)
        return F.when(stop, F.struct(cur.alias("cur"), acc["out"].alias("out"), F.lit(True).alias("stop"))) \
            .otherwise(F.struct(step(cur).alias("cur"), F.array_append(acc["out"], cur).alias("out"),
                                F.lit(False).alias("stop")))

    found = F.aggregate(F.sequence(F.lit(1), n_steps), init, merge)["out"]
    return per.select(*keys, F.array_sort(found).alias("cutoffs"))


def folds(history: DataFrame, keys: Sequence[str], bt: BacktestSpec = DEFAULT_BACKTEST) -> DataFrame:
    """Test rows ``(keys..., cutoff, ds, y, horizon_days, fold)`` of every series."""
    cuts = cutoffs(history, keys, bt).select(
        *keys, F.transform("cutoffs", lambda c, i: F.struct(c.alias("cutoff"), (i + 1).alias("fold")))
        .alias("__c"))
    j = history.join(cuts, list(keys), "inner")
    hit = F.filter("__c", lambda c: (F.col("ds") > c["cutoff"])
                   & (F.col("ds") <= F.date_add(c["cutoff"], bt.horizon_days)))
    ex = j.select(*keys, "ds", "y", F.explode(hit).alias("__f"))
    return ex.select(*keys, F.col("__f.cutoff").alias("cutoff"), "ds", "y",
                     F.datediff("ds", F.col("__f.cutoff")).alias("horizon_days"),
                     F.col("__f.fold").cast("int").alias("fold"))


def training_rows(history: DataFrame, keys: Sequence[str], bt: BacktestSpec = DEFAULT_BACKTEST) -> DataFrame:
    """``(keys..., cutoff, ds, y)``: each fold's history up to its cutoff."""
    cuts = cutoffs(history, keys, bt)
    j = history.join(cuts, list(keys), "inner")
    return j.select(*keys, F.explode(F.filter("cutoffs", lambda c: F.col("ds") <= c)).alias("cutoff"),
                    "ds", "y")


def backtest_forecast(history: DataFrame, keys: Sequence[str] = (), spec: fc.ModelSpec = fc.DEFAULT_SPEC,
                      bt: BacktestSpec = DEFAULT_BACKTEST) -> DataFrame:
    """Refit at every cutoff on days up to it and predict the fold's test days."""
    h, k = fc.with_series_key(history, keys)
    fold_keys = k + ["cutoff"]
    fitted = fc.fit_models(training_rows(h, k, bt), fold_keys, spec)
    tests = folds(h, k, bt)
    pred = fc.predict(tests, fitted, fold_keys, spec)
    out = pred.select(*k, "cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper", "horizon_days", "fold")
    return out.drop(fc.SERIES_KEY) if not keys else out


def naive_predictions(history: DataFrame, keys: Sequence[str] = (), bt: BacktestSpec = DEFAULT_BACKTEST,
                      window_days: int = 7) -> DataFrame:
    """Stand-in forecast: each fold predicts the mean of the last week before its cutoff."""
    h, k = fc.with_series_key(history, keys)
    cuts = cutoffs(h, k, bt)
    j = h.join(cuts, k, "inner")
    inwin = F.filter("cutoffs", lambda c: (F.col("ds") > F.date_sub(c, window_days)) & (F.col("ds") <= c))
    means = j.select(*k, "y", F.explode(inwin).alias("cutoff")).groupBy(*k, "cutoff") \
        .agg(F.avg("y").alias("yhat"))
    out = folds(h, k, bt).join(means, k + ["cutoff"], "left")
    return out.drop(fc.SERIES_KEY) if not keys else out


def smoothed_errors(rows: DataFrame, keys: Sequence[str], names: Sequence[str], window: float = ROLLING_WINDOW) -> DataFrame:
    """Mean errors ``names`` over a trailing window of horizons: ``keys, horizon_days, names``.

    With ``N`` rows and ``w = max(1, floor(window * N))``, horizon ``h`` takes
    its own group and then the next smaller horizons' groups until they hold
    ``C >= w`` rows; with ``S`` their error sum the mean is ``(S - (C - w) *
    e) / w``, where ``e`` is the mean error of the group taken last.  Horizons
    that cannot fill the window are omitted.  The per-series horizon list is
    bounded by the horizon length.
    """
    g = rows.groupBy(*keys, "horizon_days").agg(F.count("*").alias("cnt"), *(F.sum(c).alias(c) for c in names))
    per = g.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("horizon_days", "cnt", *names))).alias("A"), F.sum("cnt").alias("N"))
    per = per.withColumn("w", F.greatest(F.lit(1), F.floor(F.col("N") * window)).cast("long"))
    ex = per.select(*keys, "A", "w", F.posexplode("A").alias("pos", "e"))
    init = F.struct(F.lit(0).cast("long").alias("c"), *(F.lit(0.0).alias(n) for n in names), *(F.lit(0.0).alias(f"last_{n}") for n in names))

    def add(acc: Column, x: Column) -> Column:
        errors = {n: F.coalesce(x[n], F.lit(0.0)) for n in names}
        grown = F.struct((acc["c"] + x["cnt"]).alias("c"), *((acc[n] + e).alias(n) for n, e in errors.items()),
                         *((e / x["cnt"]).alias(f"last_{n}") for n, e in errors.items()))
        return F.when(acc["c"] >= F.col("w"), acc).otherwise(grown)

    found = ex.withColumn("acc", F.aggregate(F.reverse(F.slice("A", F.lit(1), F.col("pos") + 1)), init, add)).where("acc.c >= w")
    return found.select(*keys, F.col("e.horizon_days").cast("int").alias("horizon_days"), *(
        ((F.col(f"acc.{n}") - (F.col("acc.c") - F.col("w")) * F.col(f"acc.last_{n}")) / F.col("w")).alias(n) for n in names))


def horizon_metrics(predictions: DataFrame, keys: Sequence[str] = (), window: float = ROLLING_WINDOW) -> DataFrame:
    """Squared, absolute and relative errors by horizon, smoothed per series."""
    p, k = fc.with_series_key(predictions, keys)
    y = F.col("y").cast("double")
    error = y - F.col("yhat")
    rows = p.select(*k, "horizon_days", F.pow(error, 2).alias("mse"), F.abs(error).alias("mae"), F.try_divide(F.abs(error), y).alias("mape"))
    out = smoothed_errors(rows, k, ("mse", "mae", "mape"), window)
    out = out.select(*k, "horizon_days", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape")
    return out.drop(fc.SERIES_KEY) if not keys else out


def calibration(predictions: DataFrame, keys: Sequence[str] = (), window: float = ROLLING_WINDOW) -> DataFrame:
    """Median relative error, symmetric error and share of days within the band, by horizon.

    The last two are smoothed like the other errors.  The median is over all
    rows of the horizon and as many of the next smaller ones as a window
    lacks, the latest cutoffs first.  A series' test days are bounded by its
    calendar, so they fit in one array.
    """
    p, k = fc.with_series_key(predictions, keys)
    y, yhat = F.col("y").cast("double"), F.col("yhat")
    size = (F.abs(y) + F.abs(yhat)) / 2
    rows = p.select(*k, "horizon_days", "cutoff", F.try_divide(F.abs(y - yhat), y).alias("ape"),
                    F.when(size == 0, 0.0).otherwise(F.try_divide(F.abs(y - yhat), size)).alias("smape"),
                    F.when(y.between(F.col("yhat_lower"), F.col("yhat_upper")), 1.0).otherwise(0.0).alias("coverage"))
    smooth = smoothed_errors(rows, k, ("smape", "coverage"), window)
    # From the longest horizon and latest cutoff down, so that a window is a slice.
    tests = rows.groupBy(*k).agg(F.reverse(F.array_sort(F.collect_list(F.struct("horizon_days", "cutoff", "ape")))).alias("tests"))
    w = F.greatest(F.lit(1), F.floor(F.size("tests") * window)).cast("int")
    own = F.size(F.filter("tests", lambda t: t["horizon_days"] == F.col("horizon_days")))
    up_to = F.filter("tests", lambda t: t["horizon_days"] <= F.col("horizon_days"))
    errors = F.array_sort(F.transform(F.slice(up_to, F.lit(1), F.greatest(own, w)), lambda t: t["ape"]))
    joined = smooth.join(tests, k).withColumn("errors", errors)
    n = F.size("errors")
    middle = (F.element_at("errors", F.floor((n + 1) / 2).cast("int")) + F.element_at("errors", F.floor(n / 2).cast("int") + 1)) / 2
    out = joined.select(*k, "horizon_days", middle.alias("mdape"), "smape", "coverage")
    return out.drop(fc.SERIES_KEY) if not keys else out


def accuracy_verdict(metrics: DataFrame, keys: Sequence[str] = (),
                     threshold: float = MAPE_THRESHOLD) -> DataFrame:
    """Unweighted means of MAE and MAPE over horizons and a verdict."""
    agg = metrics.groupBy(*keys).agg(F.avg("mae").alias("mean_mae"), F.avg("mape").alias("mean_mape"),
                                     F.count(F.lit(1)).alias("n_horizons"))
    verdict = F.when(F.col("n_horizons") == 0, F.lit("too short")) \
        .when(F.col("mean_mape") < threshold, F.lit("good")).otherwise(F.lit("needs improvement"))
    return agg.withColumn("verdict", verdict)
