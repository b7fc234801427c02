"""Exact and sampled Euclidean silhouettes of labelled points.

For a point, ``a`` is its mean distance to the other points of its label and
``b`` the least mean distance to another label's points; ``s = (b - a) /
max(a, b)``, 0 when both are 0 and 0 for a point alone in its label.

The exact score needs every pairwise distance.  Points are hashed into
blocks of at most ``block_size``; each pair of blocks is one cogroup task
that computes the block's distance matrix in NumPy and emits, per left point
and label, the sum of distances - never the pairs themselves.  Several
labelings share one distance matrix.  Work is quadratic in the number of
points; given a sample as ``left``, only its points are scored (still against
all points), for an unbiased estimate at linear cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators import cluster_kernels as kern

BLOCK_SIZE = 2048


def _blocks(points: DataFrame, n_blocks: int) -> DataFrame:
    return points.withColumn("__blk", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))


def distance_sums(points: DataFrame, labelings: Sequence[str], n_points: int,
                  left: DataFrame | None = None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(id, labeling, label, dist_sum)`` for each left point and label.

    ``points`` has ``id, lat, lon`` and one integer column per labeling;
    ``left`` (default: all points) are the points to score.
    """
    nb = max(1, math.ceil(n_points / block_size))
    right_b = _blocks(points, nb)
    # A sample has few blocks, so all points are sent out a few times only.  Without one, each pair of blocks meets once.
    left_blocks = nb if left is None else max(1, math.ceil(left.count() / block_size))
    left_b = _blocks(points if left is None else left, left_blocks)
    last = F.lit(nb - 1)
    lhs = left_b.select("id", "lat", "lon", *labelings, F.col("__blk").alias("__i"),
                        F.explode(F.sequence(F.col("__blk") if left is None else F.lit(0), last)).alias("__j"))
    # The right side carries its columns under fresh names: when both sides
    # derive from one frame, shared attribute ids let the optimizer prune the
    # right side's value columns out of the cogroup.
    names = list(labelings)
    value_cols = ["id", "lat", "lon", *names]
    rhs = right_b.select(*[F.col(c).alias(f"__r{n}") for n, c in enumerate(value_cols)],
                         F.explode(F.sequence(F.lit(0), F.col("__blk") if left is None else F.lit(left_blocks - 1))).alias("__i"),
                         F.col("__blk").alias("__j"))
    restore = {f"__r{n}": c for n, c in enumerate(value_cols)}

    whole = left is None

    def pair(blocks, lpdf, rpdf):
        return kern.block_distance_sums(lpdf, rpdf.rename(columns=restore), names, whole and blocks[0] != blocks[1])

    out = lhs.groupBy("__i", "__j").cogroup(rhs.groupBy("__i", "__j")).applyInPandas(
        pair, "id long, labeling int, label long, dist_sum double")
    return out.groupBy("id", "labeling", "label").agg(F.sum("dist_sum").alias("dist_sum"))


def silhouettes(points: DataFrame, labelings: Sequence[str], left: DataFrame | None = None,
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per scored point and labeling: its silhouette ``s``."""
    n_points = points.count()
    sums = distance_sums(points, labelings, n_points, left, block_size)
    sizes = points.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("labeling"), F.col(c).cast("long").alias("label"))
        for i, c in enumerate(labelings)])).alias("l")).where(F.col("l.label").isNotNull()) \
        .groupBy("l.labeling", "l.label").agg(F.count(F.lit(1)).alias("size"))
    scored = left if left is not None else points
    own = scored.select("id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("labeling"), F.col(c).cast("long").alias("own"))
        for i, c in enumerate(labelings)])).alias("o"))
    own = own.select("id", "o.labeling", "o.own").where(F.col("own").isNotNull())
    j = sums.join(sizes, ["labeling", "label"]).join(own, ["id", "labeling"])
    per = j.groupBy("id", "labeling").agg(
        F.max(F.when(F.col("label") == F.col("own"), F.col("size"))).alias("n_own"),
        F.max(F.when(F.col("label") == F.col("own"), F.col("dist_sum"))).alias("s_own"),
        F.min(F.when(F.col("label") != F.col("own"), F.col("dist_sum") / F.col("size"))).alias("b"))
    a = F.col("s_own") / (F.col("n_own") - 1)
    s = F.when(F.col("n_own") <= 1, F.lit(0.0)) \
        .when(F.col("b").isNull(), F.lit(0.0)) \
        .when((a == 0) & (F.col("b") == 0), F.lit(0.0)) \
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    return per.select("id", "labeling", s.alias("s"))


def mean_silhouette(points: DataFrame, labelings: Sequence[str], left: DataFrame | None = None,
                    block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(labeling, n_scored, silhouette)``: the mean over scored points."""
    return silhouettes(points, labelings, left, block_size).groupBy("labeling").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("s").alias("silhouette"))


def hash_sample(points: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Points kept by a hash of their id: independent of labels and positions."""
    if fraction >= 1.0:
        return points
    u = (F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)
    return points.where(u < fraction)
