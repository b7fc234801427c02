"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderhouse.sources.store import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder once and read it from there.

    Like a checkpoint this cuts the lineage, and lost executors take nothing
    with them; the files are columnar and compressed, and their sizes are known
    to the planner.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
