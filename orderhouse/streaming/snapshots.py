"""Tables that streams add to, with a snapshot that newer rows are merged into from time to time.

Every batch is a folder of its own and every merge writes a new snapshot; a
folder counts once its write is complete.  Nothing stored is changed or
removed, so a run may stop at any moment: half a batch or half a merge is
ignored, and the next run does it again.  A read takes the newest snapshot as
it is, but for the keys that later batches have.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse.operators.dedup import latest_per_key
from orderhouse.sources.folders import completed_folders

# Batches after which a finished run merges them into the snapshot.
MERGE_AFTER = 8


def _folder(number: int, batch_id: int | str) -> str:
    """A name that sorts by ``number`` and that no stopped run has used."""
    return f"{number:09d}-{batch_id}-{uuid.uuid4().hex}"


def _number(folder: str) -> int:
    return int(folder.split("-")[0])


class SnapshotTable:
    """One row per key, combined from all rows added; a table has one writer at a time."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def combine(self, rows: DataFrame) -> DataFrame:
        """One row per key.  Combining rows in parts and in any order must give the same result."""
        raise NotImplementedError

    def _same_keys(self, a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, [a[k].eqNullSafe(b[f"__{k}"]) for k in self.keys])

    def _newer(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """The newest snapshot, and the batches that it lacks."""
        merged = completed_folders(spark, f"{self.path}/merged")
        last = merged[-1] if merged else None
        return last, [b for b in completed_folders(spark, f"{self.path}/batches") if last is None or _number(b) > _number(last)]

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add the rows of a batch, combined.  A batch whose id was added before is left out."""
        stored = completed_folders(rows.sparkSession, f"{self.path}/batches")
        if batch_id is not None and any(b.split("-")[1] == str(batch_id) for b in stored):
            return
        number = _number(stored[-1]) + 1 if stored else 0
        self.combine(rows).write.parquet(f"{self.path}/batches/{_folder(number, '' if batch_id is None else batch_id)}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The current row of each key; without any batch yet, no rows of ``schema``."""
        last, newer = self._newer(spark)
        merged = None if last is None else spark.read.schema(schema).parquet(f"{self.path}/merged/{last}")
        if not newer:
            return spark.createDataFrame([], schema) if merged is None else merged
        fresh = spark.read.schema(schema).parquet(*(f"{self.path}/batches/{b}" for b in newer))
        if merged is None:
            return self.combine(fresh)
        touched = fresh.select(*(F.col(k).alias(f"__{k}") for k in self.keys)).distinct()
        kept = merged.join(touched, self._same_keys(merged, touched), "left_anti")
        replaced = merged.join(touched, self._same_keys(merged, touched), "left_semi")
        return kept.unionByName(self.combine(replaced.unionByName(fresh)))

    def merge(self, spark: SparkSession, schema: StructType, after: int = 1) -> None:
        """Write a new snapshot if at least ``after`` batches are newer than the last one."""
        _, newer = self._newer(spark)
        if newer and len(newer) >= after:
            self.read(spark, schema).write.parquet(f"{self.path}/merged/{_folder(_number(newer[-1]), '')}")


class VersionTable(SnapshotTable):
    """All versions of rows as they arrived; the latest one per key counts."""

    def __init__(self, path: str, keys: Sequence[str], order_col: str):
        super().__init__(path, keys)
        self.order_col = order_col

    def combine(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order_col)
