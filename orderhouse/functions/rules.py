"""Rule-driven column rewrites: null filling, value recoding and banding.

Rules are plain data (lists of tuples) turned into one Catalyst expression,
so a whole cleaning spec compiles into a single projection with no extra
scans, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPARISONS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls per column with a constant; absent columns are skipped."""
    present = {c: v for c, v in values.items() if c in df.columns}
    if not present:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def compose_recode(pairs: Sequence[tuple[object, object]]) -> dict[object, object]:
    """Fold old->new pairs applied one after another into a single mapping.

    Applying ``a->b`` and then ``b->c`` sends ``a`` to ``c``; composing the
    pairs up front lets one CASE expression replace a sequence of updates.
    """
    starts = {old for old, _ in pairs}
    final = {}
    for start in starts:
        value = start
        for old, new in pairs:
            if value == old:
                value = new
        final[start] = value
    return final


def recode(col: str, pairs: Sequence[tuple[object, object]]) -> Column:
    """Exact-match recoding of a column; values without a pair pass through.

    A ``None`` old value matches null.
    """
    c = F.col(col)
    mapping = compose_recode(pairs)
    expr = None
    for old, new in mapping.items():
        cond = c.isNull() if old is None else (c == F.lit(old))
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return c if expr is None else expr.otherwise(c)


def recode_changed(col: str, pairs: Sequence[tuple[object, object]]) -> Column:
    """True for rows whose value the recoding changes."""
    new = recode(col, pairs)
    return ~F.col(col).eqNullSafe(new)


def band(col: str, rules: Iterable[tuple[str, object, str]], default: str,
         null_label: str | None = None) -> Column:
    """Label a column by ordered ``(op, value, label)`` rules; first match wins.

    A null source matches no comparison and falls to ``default`` unless a
    ``null_label`` is given.
    """
    c = F.col(col)
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for op, value, label in rules:
        if op not in _COMPARISONS:
            raise ValueError(f"unsupported comparison {op!r} in banding rule")
        cond = _COMPARISONS[op](c, F.lit(value))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
