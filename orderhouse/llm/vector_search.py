"""Exact nearest neighbours by inner product from an impact-ordered index.

A vector's components are its postings, and the size of a component is its
impact.  Scores build up segment by segment, highest impacts first.  What the
segments still to come can add is bounded by the norm of those components.
Work on a block stops as soon as the bounds leave few vectors that can be among
the best, and only these are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.llm.stored import stored
from orderhouse.sources.tables import read_table

NEIGHBOURS = 20
QUERY_BLOCK = 1024
INDEX_BLOCK = 4096
LEAST_BLOCKS = 48


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Places of queries and vectors, and their scores, that hold each query's ``k`` best.

    Vectors with the query's own id do not count; equal scores go to smaller ids.
    """
    scores, left = np.zeros((len(queries), len(vectors))), (vectors.astype(float) ** 2).sum(axis=1)
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
    own = query_ids[:, None] == ids[None, :]
    size = np.abs(vectors)
    level = 1 << max(0, int(size.max()).bit_length() - 1)
    while True:
        segment = np.where((size >= level) & (size < 2 * level), vectors, 0).astype(float)
        scores += queries.astype(float) @ segment.T
        left -= (segment ** 2).sum(axis=1)
        bound = norms * np.sqrt(np.maximum(left, 0)) + 1e-9 * norms * norms.max() + 0.5
        low = np.where(own, -np.inf, scores - bound)
        least = np.partition(low, -k, axis=1)[:, -k:].min(axis=1) if len(vectors) > k else np.full(len(queries), -np.inf)
        possible = (scores + bound >= least[:, None]) & ~own
        if level == 1 or possible.sum() <= 4 * k * len(queries):
            break
        level //= 2
    rows, columns = np.nonzero(possible)
    exact = np.concatenate([np.zeros(0, np.int64)] + [
        (queries[rows[i:i + 65536]] * vectors[columns[i:i + 65536]]).sum(axis=1) for i in range(0, len(rows), 65536)])
    order = np.lexsort((ids[columns], -exact, rows))
    rows, columns, exact = rows[order], columns[order], exact[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k], exact[place < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors with the highest inner product with each query.

    Both tables hold a ``vec_id`` and a ``vector`` of whole numbers.  A query's
    own id is no neighbour of it, ties go to the smaller id, and vectors are
    compared only with queries of as many components.  Fewer than ``k``
    candidates are all returned.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    shards = max(LEAST_BLOCKS, math.ceil(n_vectors / INDEX_BLOCK))
    blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))
    keys = ["dims", "shard", "block"]

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one part of its own table, for every part of the other one."""
        return table.select("vec_id", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    def search(asked: pa.Table, index: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not index.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (index, asked))
        matrix, wanted = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (index, asked))
        if not matrix.shape[1]:
            matrix, wanted = np.zeros((len(ids), 1), np.int64), np.zeros((len(query_ids), 1), np.int64)
        rows, columns, scores = best_of_block(query_ids, wanted, ids, matrix, k)
        return pa.table([query_ids[rows], ids[columns], scores], names=names)

    found = dealt(queries, "block", blocks, "shard", shards).groupBy(*keys).cogroup(
        dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale``, rounded down.

    Rows without an id and vectors that are null or hold a null or non-finite
    component are left out.  Rows that share an id count as one vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth vector of ``folder``, by id, among all others."""
    vectors = stored(quantized(read_table(spark, folder, "embeddings")))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
