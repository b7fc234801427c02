"""A versioned Parquet table store with swap-on-complete publishing.

Each publish writes a new version folder ``<root>/<name>/v<ns>-<id>``, counts
it by the footers of its files, registers it in the catalog under a temporary name, then drops the old catalog entry and renames
the new one into place.  Readers never see a half-written table, a failed
write leaves the old table untouched, and old versions are left on disk for
the operator's retention policy (the store deletes nothing).

The root must be a shared folder on a cluster.  ``default_root`` takes it
from the session's checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set here only when unset.

    A cluster names it in ``spark.checkpoint.dir``; a local-mode session
    without one (tests, a laptop) gets a fresh private folder.  On a cluster
    a machine-local folder would be invisible to other executors and lost
    with them, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                                   "so checkpoints and published tables survive executor loss")
            current = tempfile.mkdtemp(prefix="orderhouse-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def default_root(spark: SparkSession) -> str:
    return checkpoint_root(spark) + "/orderhouse-tables"


class TableStore:
    """Publish DataFrames as named tables in one catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "orderhouse"):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def default(cls, spark: SparkSession, database: str = "orderhouse") -> "TableStore":
        return cls(spark, default_root(spark) + f"/{database}", database)

    def qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.database}`.`{name}`"

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _register(self, name: str, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        """Point ``name`` at ``path``: register under a temporary name, then swap."""
        incoming = f"{name}__incoming"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(incoming)}")
        if not partition_by:
            self.spark.catalog.createTable(f"{self.database}.{incoming}", path=path, source="parquet", schema=schema)
        else:
            # The schema is stated, since a table without rows has no files to infer it from.
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            keys = ", ".join(f"`{c}`" for c in partition_by)
            self.spark.sql(f"CREATE TABLE {self.qualified(incoming)} ({columns}) USING parquet "
                           f"PARTITIONED BY ({keys}) LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {self.qualified(incoming)} RECOVER PARTITIONS")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(incoming)} RENAME TO {self.qualified(name)}")

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the new contents of ``name``; returns its row count.

        The count comes from the footers of the written files.
        """
        path, n_rows = self._write(name, df, partition_by)
        self._register(name, path, df.schema, partition_by)
        return n_rows

    def publish_many(self, tables: dict[str, DataFrame],
                     partition_by: dict[str, list[str]] | None = None,
                     parallelism: int = 4) -> dict[str, int]:
        """Publish independent tables together; returns their row counts.

        A small table (a dimension) cannot keep a cluster busy on its own, so
        the writes are submitted as concurrent jobs from a few driver threads
        and share the executors.  Tables are registered only once every write
        has succeeded: a failure leaves all previous versions in place.
        """
        parts = partition_by or {}

        def write(name: str) -> tuple[str, int]:
            return self._write(name, tables[name], parts.get(name))

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(write, name) for name in tables}
            written = {name: f.result() for name, f in futures.items()}
        for name, (path, _) in written.items():
            self._register(name, path, tables[name].schema, parts.get(name))
        return {name: n for name, (_, n) in written.items()}

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None) -> tuple[str, int]:
        """Write a new version folder of ``name``; returns its path and row count."""
        path = self.new_version_path(name)
        rows = df
        if partition_by:
            # Group rows of a partition value into few tasks before writing, so
            # that each writes few files; adaptive execution splits values that
            # are too big (a busy day) and coalesces small ones.
            rows = df.hint("rebalance", *partition_by)
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Counted from the committed files' footers: tasks that ran twice do not count twice.
        return path, self.spark.read.schema(df.schema).parquet(path).count()

    def create_empty(self, name: str, schema: StructType) -> str:
        """Replace ``name`` by an empty table of the given schema."""
        path = self.new_version_path(name)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.catalog.createTable(f"{self.database}.{name}", path=path,
                                       source="parquet", schema=schema)
        return path

    def count(self, name: str) -> int:
        return self.table(name).count()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small results that several later steps read (a daily series,
    fitted models), so their upstream scans and shuffles run only once.  The
    checkpoint lives in the session's shared checkpoint folder and survives
    the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
