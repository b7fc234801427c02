"""Daily series from the order fact: counting, low-volume filtering, numbering.

Every operator takes ``keys`` (the series identity, e.g. ``["channel_id"]``);
``keys=[]`` is one series for the whole marketplace.  Facts are aggregated to
(keys, day) before anything is joined, so the shuffle carries one partial
count per task and day instead of the fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A day is dropped when its value is at most this share of the series mean.
LOW_VOLUME_SHARE = 0.1


def daily_measure(facts: DataFrame, dates: DataFrame | None, keys: Sequence[str] = (),
                  measure: Column | None = None, day_col: str = "id_date") -> DataFrame:
    """``(keys..., ds, y)``: one row per day that has facts.

    ``measure`` defaults to ``count(id_order)``.  When ``dates`` (a date
    dimension) is given, days are matched to it by an inner join after the
    aggregation, so facts without a dimension day vanish.
    """
    m = measure if measure is not None else F.count("id_order")
    per_day = facts.where(F.col(day_col).isNotNull()) \
        .groupBy(*keys, F.col(day_col).alias("ds")).agg(m.alias("y"))
    if dates is None:
        return per_day
    return per_day.join(dates.select(F.col("date_key").alias("ds")), "ds", "inner") \
        .select(*keys, "ds", "y")


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def drop_low_volume(series: DataFrame, keys: Sequence[str] = (),
                    share: float = LOW_VOLUME_SHARE) -> DataFrame:
    """Keep days with ``y > share * mean(y)``, the mean taken over days present."""
    w = _series_window(keys)
    return series.withColumn("__mean", F.avg("y").over(w)) \
        .where(F.col("y") > F.lit(share) * F.col("__mean")).drop("__mean")


def number_days(series: DataFrame, keys: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """Number each series' days 1, 2, ... by ascending ``ds``."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("ds")
    return series.withColumn(name, F.row_number().over(w))


def flag_low_volume(series: DataFrame, keys: Sequence[str] = (),
                    share: float = LOW_VOLUME_SHARE, name: str = "kept") -> DataFrame:
    """Mark days kept by the low-volume rule instead of dropping them."""
    w = _series_window(keys)
    return series.withColumn(name, F.col("y") > F.lit(share) * F.avg("y").over(w))


def series_summary(flagged: DataFrame) -> DataFrame:
    """One row: mean over all days, day counts and span of the kept days.

    ``flagged`` is a daily series with the boolean ``kept`` column of
    ``flag_low_volume``; one aggregate computes every figure.
    """
    kept = F.col("kept")
    return flagged.agg(
        F.avg("y").alias("mean_y_all"),
        F.count(F.lit(1)).alias("n_days_all"),
        F.count_if(kept).alias("n_days_kept"),
        F.min(F.when(kept, F.col("ds"))).alias("first_day"),
        F.max(F.when(kept, F.col("ds"))).alias("last_day"),
    ).select("mean_y_all", "n_days_all", "n_days_kept", "first_day", "last_day",
             F.datediff("last_day", "first_day").alias("span_days"),
             (F.col("n_days_all") - F.col("n_days_kept")).alias("n_dropped"))
