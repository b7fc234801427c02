"""Brazilian national holidays as a Spark-generated calendar.

Fixed-date holidays come from ``make_date``; Good Friday is two days before
Gregorian Easter Sunday, computed with the anonymous Gregorian algorithm as
integer column arithmetic, so the calendar is built for any range of years
without a holiday library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Brazilian national holidays: (month, day, name, first year or None).
# Good Friday is movable and handled separately.
FIXED_HOLIDAYS = [
    (1, 1, "New Year", None),
    (4, 21, "Tiradentes", None),
    (5, 1, "Labour Day", None),
    (9, 7, "Independence Day", None),
    (10, 12, "Our Lady of Aparecida", None),
    (11, 2, "All Souls", None),
    (11, 15, "Republic Day", None),
    (11, 20, "Black Consciousness", 2024),
    (12, 25, "Christmas", None),
]
GOOD_FRIDAY = "Good Friday"


def easter_sunday(year: Column) -> Column:
    """Date of Gregorian Easter Sunday for an integer year column."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    n = h + l_ - 7 * m + 114
    month = F.floor(n / 31).cast("int")
    day = (n % 31) + 1
    return F.make_date(y, month, day)


def holidays_for_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Holiday rows ``(ds, holiday)`` for every year in ``years``."""
    spec = F.array(*[
        F.struct(F.lit(m).alias("m"), F.lit(d).alias("d"), F.lit(name).alias("name"),
                 F.lit(since).cast("int").alias("since"))
        for m, d, name, since in FIXED_HOLIDAYS
    ])
    y = F.col(year_col).cast("int")
    fixed = (years.select(y.alias("year"), F.explode(spec).alias("h"))
             .where(F.col("h.since").isNull() | (F.col("year") >= F.col("h.since")))
             .select(F.make_date("year", "h.m", "h.d").alias("ds"),
                     F.col("h.name").alias("holiday")))
    movable = years.select(F.date_sub(easter_sunday(y), 2).alias("ds"),
                           F.lit(GOOD_FRIDAY).alias("holiday"))
    return fixed.unionByName(movable)


def holiday_names(ds: Column) -> Column:
    """Names of the holidays falling on a date, as a (usually empty) array.

    A pure column expression: the calendar is evaluated per row, so marking
    days needs no join and no shuffle.
    """
    year = F.year(ds)
    month, day = F.month(ds), F.dayofmonth(ds)
    names = []
    for m, d, name, since in FIXED_HOLIDAYS:
        cond = (month == m) & (day == d)
        if since is not None:
            cond = cond & (year >= since)
        names.append(F.when(cond, F.lit(name)))
    names.append(F.when(ds == F.date_sub(easter_sunday(year), 2), F.lit(GOOD_FRIDAY)))
    return F.filter(F.array(*names), lambda x: x.isNotNull())
