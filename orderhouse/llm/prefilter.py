"""Keeping rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of 64 bits that are broadcast at most, about 40 MB.
SLOTS = 1 << 20


def split_matches(table: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` whose ``column`` may occur in that of ``keys``, and rows whose does not.

    Each key sets one of ``64 * SLOTS`` bits, so the broadcast stays small
    however many keys there are; with very many of them, more rows without a
    partner count as possible matches.  An exact join follows.  Nulls match
    nothing.
    """
    place = F.xxhash64(column)
    slot, bit = F.pmod(place, F.lit(SLOTS)), F.shiftrightunsigned(place, 58).cast("int")
    masks = keys.where(F.col(column).isNotNull()).groupBy(slot.alias("_slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_mask"))
    marked = table.join(F.broadcast(masks), slot == F.col("_slot"), "left")
    may = F.col(column).isNotNull() & F.col("_mask").isNotNull() & (F.getbit("_mask", bit) == 1)
    return marked.where(may).drop("_slot", "_mask"), marked.where(~F.coalesce(may, F.lit(False))).drop("_slot", "_mask")


def may_match(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The possible matches alone."""
    return split_matches(table, keys, column)[0]
