"""Deduplication by key.

``latest_per_key`` keeps one whole row per key with a hash aggregate of
``max(struct(order, row...))``: it is partially aggregated before the
shuffle (map-side combine), needs no sort, and is deterministic even when
rows tie on the ordering column.  Null keys form one group, as in SQL
``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], agg) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others]).alias("__row")
    picked = df.groupBy(*keys).agg(agg(packed).alias("__row"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("__row").getField(c).alias(c) for c in others]
                         ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One whole input row per key: the one with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the result
    does not depend on partitioning.  An empty key list changes nothing.
    """
    if not keys:
        return df
    return _pick(df, keys, [F.col(order_col)], F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole input row per key: the one with the least ``order`` values."""
    if not keys:
        return df
    return _pick(df, keys, order, F.min)


def with_file_order(df: DataFrame, name: str = "file_row") -> DataFrame:
    """Attach a column that sorts rows in the order of their file.

    Parquet scans expose ``_metadata.row_index`` (the row's position in its
    file); the file path orders rows of different files.  Must be applied
    directly on a file scan.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def first_in_file_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in file order (a scan of Parquet files)."""
    ordered = with_file_order(df, "__file_row")
    return first_per_key(ordered, keys, [F.col("__file_row")]).drop("__file_row").select(*df.columns)


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows minus distinct keys; every row with a null key part is a duplicate.

    ``count(DISTINCT a, b)`` ignores tuples with a null part, which gives
    exactly that rule in one aggregate.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(*[F.col(k) for k in keys]).alias("n_keys")
                  ).select("n_rows", (F.col("n_rows") - F.col("n_keys")).alias("duplicates"))
