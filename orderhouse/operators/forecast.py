"""Additive trend + seasonality + holiday forecasting for many series at once.

The model is the additive decomposable model of Taylor and Letham,
"Forecasting at Scale" (2018):

    y / y_scale = k*t + m + sum_j delta_j * max(t - s_j, 0)
                  + weekly(ds) + yearly(ds) + holidays(ds) + noise

with ``t`` the day scaled to [0, 1] over the history, knots ``s_j`` at evenly
spaced rows of the first 80% of the history, Fourier terms for the seasons
and one indicator per holiday.  Priors: ``k, m ~ N(0, 5^2)``, ``delta ~
Laplace(0, tau)``, season and holiday coefficients ``~ N(0, 10^2)``, and
``sigma ~ half-N(0, 0.5^2)``; the fit returns the most probable parameters.

Everything that touches rows is Spark SQL: series statistics, knots,
feature arrays, predictions, components and bands.  Only the solve runs in
Python, one ``applyInPandas`` group per series holding that series' daily
rows (a group is bounded by the number of days, not by order volume).
Every function takes ``keys``, the columns naming a series; an empty list
means a single series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from orderhouse.functions.holidays import holiday_names
from orderhouse.operators.solver import solve_group
from orderhouse.sources.store import materialize

SERIES_KEY = "__series"

# Days may name their own events in this array column; without it, national holidays are used.
EVENTS = "__events"


def day_events(days: DataFrame) -> Column:
    return F.col(EVENTS) if EVENTS in days.columns else holiday_names(F.col("ds"))


@dataclass(frozen=True)
class ModelSpec:
    """Settings of the forecast model; defaults are the order-volume model."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.1
    weekly_order: int = 3
    yearly_order: int = 10
    seasonality_prior_scale: float = 10.0
    holidays_prior_scale: float = 10.0
    use_holidays: bool = True
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    interval_width: float = 0.8
    horizon_days: int = 30

    @property
    def n_weekly(self) -> int:
        return 2 * self.weekly_order

    @property
    def n_yearly(self) -> int:
        return 2 * self.yearly_order

    @property
    def z(self) -> float:
        from statistics import NormalDist
        return NormalDist().inv_cdf(0.5 + self.interval_width / 2)


DEFAULT_SPEC = ModelSpec()


def with_series_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """A non-empty key list: ``keys``, or a constant key for a single series."""
    if keys:
        return df, list(keys)
    return df.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def fourier(x: Column, period: float, order: int) -> Column:
    """``sin, cos`` of ``2 pi n x / period`` for ``n = 1..order``, interleaved."""
    terms = []
    for n in range(1, order + 1):
        arg = F.lit(2.0 * math.pi * n / period) * x
        terms += [F.sin(arg), F.cos(arg)]
    return F.array(*terms) if terms else F.array().cast("array<double>")


def epoch_days(ds: Column) -> Column:
    return F.datediff(ds, F.lit("1970-01-01").cast("date")).cast("double")


def series_models(history: DataFrame, keys: Sequence[str], spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per series: scaling, knots and holiday columns of its model.

    ``history`` holds ``(keys..., ds, y)``; series need at least two days.
    The list of days is aggregated per series to place the knots, which is
    bounded by the length of the calendar.
    """
    stats = history.groupBy(*keys).agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("y").cast("double"))).alias("__yabs"),
        F.array_sort(F.collect_list("ds")).alias("__days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(day_events(history)))))
        .alias("__hol"))
    span = F.datediff("last_day", "first_day").cast("double")
    h = F.floor(F.col("n") * spec.changepoint_range).cast("int")
    s = F.least(F.lit(spec.n_changepoints), h - 1)
    knot_row = lambda j: F.bround((j * (F.col("__h") - 1)).cast("double") / F.col("__s"), 0).cast("int")
    knots = F.when(F.col("__s") >= 1, F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("__s"), F.lit(1))),
        lambda j: F.datediff(F.element_at("__days", knot_row(j) + 1), F.col("first_day")).cast("double")
        / F.col("span"))).otherwise(F.array().cast("array<double>"))
    models = (stats.where(F.col("n") >= 2)
              .withColumns({"span": span, "__h": h, "__s": F.greatest(s, F.lit(0))})
              .withColumn("knots", knots)
              .withColumn("y_scale", F.when(F.col("__yabs") > 0, F.col("__yabs")).otherwise(F.lit(1.0))))
    models = models.withColumn("hol_names", F.col("__hol") if spec.use_holidays
                               else F.array().cast("array<string>"))
    return models.select(*keys, "first_day", "last_day", "n", "span", "y_scale", "knots", "hol_names")


def design(days: DataFrame, models: DataFrame, keys: Sequence[str],
           spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach the model's feature blocks to day rows ``(keys..., ds, ...)``.

    Adds ``t``, ``hinges``, ``weekly``, ``yearly``, ``hol`` and their
    concatenation ``x`` in parameter order ``k, m, deltas, weekly, yearly,
    holidays``.
    """
    j = days.join(models, list(keys), "inner")
    t = F.datediff("ds", "first_day").cast("double") / F.col("span")
    x = epoch_days(F.col("ds"))
    out = j.withColumn("t", t).withColumns({
        "hinges": F.transform("knots", lambda s: F.greatest(F.col("t") - s, F.lit(0.0))),
        "weekly": fourier(x, 7.0, spec.weekly_order),
        "yearly": fourier(x, 365.25, spec.yearly_order),
    })
    day_names = day_events(days)
    out = out.withColumn("hol", F.transform("hol_names", lambda nm: F.when(
        F.array_contains(day_names, nm), F.lit(1.0)).otherwise(F.lit(0.0))))
    return out.withColumn("x", F.concat(F.array(F.col("t"), F.lit(1.0)), F.col("hinges"),
                                        F.col("weekly"), F.col("yearly"), F.col("hol")))


def fit_models(history: DataFrame, keys: Sequence[str], spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit every series of ``history`` ``(keys..., ds, y)``.

    Returns the model rows of ``series_models`` plus ``theta`` (coefficients
    in parameter order) and ``sigma`` (noise scale, in scaled units).
    """
    models = materialize(series_models(history, keys, spec))
    rows = design(history.select(*keys, "ds", "y", *(c for c in history.columns if c == EVENTS)), models, keys, spec).select(
        *keys, (F.col("y").cast("double") / F.col("y_scale")).alias("y_s"), "x",
        F.size("knots").alias("n_knots"), F.size("hol_names").alias("n_hol"))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = StructType(key_fields + [StructField("theta", ArrayType(DoubleType())),
                                          StructField("sigma", DoubleType())])

    priors = dict(trend=spec.trend_prior_scale, tau=spec.changepoint_prior_scale,
                  season=spec.seasonality_prior_scale, holiday=spec.holidays_prior_scale,
                  sigma=spec.sigma_prior_scale, n_season=spec.n_weekly + spec.n_yearly)
    key_names = list(keys)

    def solve(pdf):
        return solve_group(pdf, key_names, priors)

    fitted = rows.groupBy(*keys).applyInPandas(solve, out_schema)
    return materialize(models.join(fitted, list(keys), "inner"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, z: acc + z)


def predict(days: DataFrame, fitted: DataFrame, keys: Sequence[str],
            spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Point forecast, components and an uncertainty band for day rows.

    Adds ``yhat``, ``trend``, ``weekly_part``, ``yearly_part``,
    ``holidays_part``, ``yhat_lower`` and ``yhat_upper`` (orders per day).
    The band covers observation noise and, beyond the history, the variance
    of future trend changes drawn at the historical rate and mean size:
    ``z * y_scale * sqrt(sigma^2 + 2 S b^2 h^3 / 3)`` with ``h = max(t - 1, 0)``.
    """
    d = design(days, fitted, keys, spec)
    nk = F.size("knots")
    theta = F.col("theta")
    trend_len = nk + 2
    theta_trend = F.slice(theta, F.lit(1), trend_len)
    x_trend = F.slice("x", F.lit(1), trend_len)
    wk_start = trend_len + 1
    theta_w = F.slice(theta, wk_start, F.lit(spec.n_weekly))
    theta_y = F.slice(theta, wk_start + spec.n_weekly, F.lit(spec.n_yearly))
    theta_h = F.slice(theta, wk_start + spec.n_weekly + spec.n_yearly, F.size("hol_names"))
    ys = F.col("y_scale")
    deltas = F.slice(theta, F.lit(3), F.greatest(nk, F.lit(0)))
    mean_abs_delta = F.when(nk > 0, F.aggregate(deltas, F.lit(0.0), lambda a, v: a + F.abs(v)) / nk) \
        .otherwise(F.lit(0.0))
    h = F.greatest(F.col("t") - 1.0, F.lit(0.0))
    var = F.pow(F.col("sigma"), 2) + 2.0 * nk * F.pow(mean_abs_delta, 2) * F.pow(h, 3) / 3.0
    width = F.lit(spec.z) * ys * F.sqrt(var)
    out = d.withColumns({
        "trend": ys * _dot(x_trend, theta_trend),
        "weekly_part": ys * _dot(F.col("weekly"), theta_w),
        "yearly_part": ys * _dot(F.col("yearly"), theta_y),
        "holidays_part": ys * _dot(F.col("hol"), theta_h),
    })
    out = out.withColumn("yhat", F.col("trend") + F.col("weekly_part") + F.col("yearly_part")
                         + F.col("holidays_part"))
    return out.withColumns({"yhat_lower": F.col("yhat") - width, "yhat_upper": F.col("yhat") + width})


def future_days(models: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """``(keys..., ds)`` for the ``horizon`` days after each series' last day."""
    return models.select(*keys, F.explode(F.sequence(F.date_add("last_day", 1),
                                                     F.date_add("last_day", horizon))).alias("ds"))


def calendar(history: DataFrame, models: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """History days (``is_future`` false) plus the horizon days after them."""
    past = history.join(models.select(*keys), list(keys), "left_semi") \
        .select(*keys, "ds", F.lit(False).alias("is_future"))
    fut = future_days(models, keys, horizon).withColumn("is_future", F.lit(True))
    return past.unionByName(fut)


def parameter_names(n_knots: int, hol_names: Sequence[str], spec: ModelSpec = DEFAULT_SPEC) -> list[str]:
    return (["k", "m"] + [f"delta_{j}" for j in range(1, n_knots + 1)]
            + [f"weekly_{j}" for j in range(1, spec.n_weekly + 1)]
            + [f"yearly_{j}" for j in range(1, spec.n_yearly + 1)]
            + [f"holiday:{h}" for h in hol_names])


def parameter_rows(fitted: DataFrame, keys: Sequence[str], spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """``(keys..., parameter, value)``: coefficients, ``sigma_obs`` and ``y_scale``."""
    nk = F.size("knots")
    delta_names = F.when(nk > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(nk, F.lit(1))),
        lambda j: F.concat(F.lit("delta_"), j.cast("string")))).otherwise(F.array().cast("array<string>"))
    names = F.concat(
        F.array(F.lit("k"), F.lit("m")), delta_names,
        F.array(*[F.lit(f"weekly_{j}") for j in range(1, spec.n_weekly + 1)]),
        F.array(*[F.lit(f"yearly_{j}") for j in range(1, spec.n_yearly + 1)]),
        F.transform("hol_names", lambda h: F.concat(F.lit("holiday:"), h)))
    pairs = F.arrays_zip(names.alias("parameter"), F.col("theta").alias("value"))
    coef = fitted.select(*keys, F.explode(pairs).alias("p")).select(
        *keys, F.col("p.parameter").alias("parameter"), F.col("p.value").alias("value"))
    extra = fitted.select(*keys, F.explode(F.array(
        F.struct(F.lit("sigma_obs").alias("parameter"), F.col("sigma").alias("value")),
        F.struct(F.lit("y_scale").alias("parameter"), F.col("y_scale").alias("value")))).alias("p")
    ).select(*keys, "p.parameter", "p.value")
    return coef.unionByName(extra)


def forecast(history: DataFrame, keys: Sequence[str] = (), spec: ModelSpec = DEFAULT_SPEC,
             include_history: bool = False) -> DataFrame:
    """Fit each series and predict the ``spec.horizon_days`` after its end."""
    h, k = with_series_key(history, keys)
    fitted = fit_models(h, k, spec)
    days = calendar(h, fitted, k, spec.horizon_days) if include_history \
        else future_days(fitted, k, spec.horizon_days).withColumn("is_future", F.lit(True))
    out = predict(days, fitted, k, spec)
    return out.drop(SERIES_KEY) if not keys else out
