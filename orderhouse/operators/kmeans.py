"""k-means on point coordinates with many restarts and many k at once.

All ``(k, start)`` runs advance together: each k-means++ seeding step and
each Lloyd iteration is one pass over the points (a ``mapInPandas`` that
emits per-partition sums per run and cluster) followed by a Spark aggregate.
Only centroids, at most ``sum(k) * starts`` rows, reach the driver.  Points
are materialised once and read by every pass.

Clusters are renumbered by ascending centroid latitude, then longitude, so
labels do not depend on the run that found them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators import cluster_kernels as kern
from orderhouse.sources.store import materialize

SEED = 42


@dataclass
class KMeansResult:
    k: int
    start: int
    centers: np.ndarray      # k x 2, renumbered by (lat, lon)
    cost: float              # sum of squared distances to the assigned centres


def points_frame(df: DataFrame, id_col: str, lat: str, lon: str) -> DataFrame:
    """``(id, lat, lon)`` of rows with both coordinates."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(lat).cast("double").alias("lat"),
        F.col(lon).cast("double").alias("lon"))


def _seed(points: DataFrame, runs: list[tuple[int, int]], seed: int) -> dict[int, list]:
    centers: dict[int, list] = {r: [] for r in range(len(runs))}
    for step in range(max(k for k, _ in runs)):
        needs = [r for r, (k, _) in enumerate(runs) if k > step]
        snap = {r: list(centers[r]) for r in needs}
        fn = partial(kern.seeding_candidates, centers=snap, needs=needs, seed=seed, step=step)
        cand = points.mapInPandas(fn, "run int, key double, id long, lat double, lon double")
        best = cand.groupBy("run").agg(F.min(F.struct("key", "id", "lat", "lon")).alias("b")).collect()
        for row in best:
            centers[row["run"]].append([row["b"]["lat"], row["b"]["lon"]])
    return centers


def _lloyd_pass(points: DataFrame, centers: dict[int, list]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    fn = partial(kern.lloyd_partials, centers=centers)
    part = points.mapInPandas(fn, "run int, cluster int, s_lat double, s_lon double, n long, cost double")
    rows = part.groupBy("run", "cluster").agg(
        F.sum("s_lat").alias("s_lat"), F.sum("s_lon").alias("s_lon"), F.sum("n").alias("n"),
        F.sum("cost").alias("cost")).collect()
    out: dict[int, tuple] = {}
    for run, c in centers.items():
        k = len(c)
        sums = np.zeros((k, 2))
        counts = np.zeros(k)
        cost = 0.0
        out[run] = [sums, counts, cost]
    for r in rows:
        o = out[r["run"]]
        o[0][r["cluster"]] = (r["s_lat"], r["s_lon"])
        o[1][r["cluster"]] = r["n"]
        o[2] += r["cost"]
    return {run: (o[0], o[1], o[2]) for run, o in out.items()}


def fit_runs(points: DataFrame, ks: Sequence[int], n_starts: int = 10, max_iter: int = 300,
             seed: int = SEED) -> list[KMeansResult]:
    """Fit every ``(k, start)`` run; returns the best run per k (lowest cost).

    Each run stops when an iteration leaves its centres unchanged, so the
    final centres are the means of their points and every point's centre
    is a nearest one.  An empty cluster keeps its previous centre.
    """
    pts = materialize(points.select("id", "lat", "lon"))
    runs = [(k, s) for k in ks for s in range(n_starts)]
    centers = {r: [list(p) for p in c] for r, c in _seed(pts, runs, seed).items()}
    active = set(centers)
    for _ in range(max_iter):
        if not active:
            break
        stats = _lloyd_pass(pts, {r: centers[r] for r in active})
        for r, (sums, counts, _) in stats.items():
            old = np.asarray(centers[r], dtype=float)
            new = old.copy()
            nz = counts > 0
            new[nz] = sums[nz] / counts[nz, None]
            if np.array_equal(new, old):
                active.discard(r)
            centers[r] = new.tolist()
    final = _lloyd_pass(pts, centers)
    best: dict[int, KMeansResult] = {}
    for r, (k, s) in enumerate(runs):
        cost = final[r][2]
        if k not in best or cost < best[k].cost:
            c = np.asarray(centers[r], dtype=float)
            order = np.lexsort((c[:, 1], c[:, 0]))
            best[k] = KMeansResult(k, s, c[order], cost)
    return [best[k] for k in ks]


def nearest_center(centers: np.ndarray, lat: str = "lat", lon: str = "lon") -> Column:
    """Index of the nearest centre (first on ties) as a column expression."""
    d = F.array(*[F.pow(F.col(lat) - float(a), 2) + F.pow(F.col(lon) - float(b), 2) for a, b in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def assign(points: DataFrame, result: KMeansResult, lat: str = "lat", lon: str = "lon",
           name: str = "cluster") -> DataFrame:
    return points.withColumn(name, nearest_center(result.centers, lat, lon))


def centroids(labelled: DataFrame, label: str, lat: str, lon: str) -> DataFrame:
    """Mean coordinates and size per label."""
    return labelled.groupBy(label).agg(F.avg(lat).alias("centroid_latitude"),
                                       F.avg(lon).alias("centroid_longitude"),
                                       F.count(F.lit(1)).alias("n_stores"))


def group_inertia(labelled: DataFrame, label: str, lat: str, lon: str) -> DataFrame:
    """Per label: size, centroid and sum of squared distances to it.

    ``n * (var_pop(lat) + var_pop(lon))`` is the same sum, computed in one
    numerically stable aggregate without joining centroids back.
    """
    n = F.count(F.lit(1))
    return labelled.groupBy(label).agg(
        n.alias("n_stores"), F.avg(lat).alias("centroid_latitude"), F.avg(lon).alias("centroid_longitude"),
        (n * (F.var_pop(lat) + F.var_pop(lon))).alias("inertia"))


def elbow_and_peak(sweep: DataFrame) -> DataFrame:
    """Elbow by the largest second difference of inertia, and the silhouette peak.

    ``sweep`` holds one row per k (a handful of rows).  The elbow is sought
    among k = 3..9 whose neighbours k - 1 and k + 1 are present; ties go to
    the smaller k.
    """
    w = Window.orderBy("k")
    d2 = F.lag("inertia").over(w) - 2 * F.col("inertia") + F.lead("inertia").over(w)
    consecutive = (F.lag("k").over(w) == F.col("k") - 1) & (F.lead("k").over(w) == F.col("k") + 1)
    scored = sweep.withColumns({"__d2": d2, "__ok": consecutive & F.col("k").between(3, 9)})
    return scored.agg(
        F.min_by("k", F.when(F.col("__ok"), F.struct(-F.col("__d2"), F.col("k")))).cast("int").alias("elbow_k"),
        F.min_by("k", F.struct(-F.col("silhouette"), F.col("k"))).cast("int").alias("silhouette_k"))
