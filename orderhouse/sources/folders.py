"""Listing folders through Hadoop's file systems, so that any storage Spark can reach works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Path and size of the files that match a glob ``pattern``, empty ones too, sorted; none if there is no such folder."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return sorted((f.getPath().toString(), f.getLen()) for f in found or () if f.isFile())


def completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose write was completed, sorted."""
    return [path.split("/")[-2] for path, _ in matching_files(spark, f"{parent}/*/_SUCCESS")]
