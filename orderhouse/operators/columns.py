"""Column pruning by list, tolerant of names the table lacks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def keep_columns(df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Keep the listed columns that exist, in the table's own order."""
    wanted = set(keep)
    return df.select(*[c for c in df.columns if c in wanted])


def drop_columns(df: DataFrame, drop: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist; the rest keep their order."""
    present = [c for c in drop if c in df.columns]
    return df.drop(*present) if present else df
