"""k-means restarts, silhouettes and inertia against hand and brute-force values."""

from __future__ import annotations

import math
import random

import numpy as np

from orderhouse.operators import kmeans as km
from orderhouse.operators import silhouette as sil
from orderhouse.plans import segmentation
from orderhouse.sources.store import materialize


def _brute_silhouette(xy, labels):
    n = len(xy)
    s = []
    for i in range(n):
        own = [j for j in range(n) if labels[j] == labels[i] and j != i]
        if not own:
            s.append(0.0)
            continue
        a = sum(math.dist(xy[i], xy[j]) for j in own) / len(own)
        b = min(sum(math.dist(xy[i], xy[j]) for j in range(n) if labels[j] == lab) /
                sum(1 for j in range(n) if labels[j] == lab) for lab in set(labels) if lab != labels[i])
        s.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))
    return sum(s) / n


def test_silhouette_on_four_points(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 1.0, 0.0, 0), (3, 4.0, 0.0, 1), (4, 5.0, 0.0, 1)],
                                "id long, lat double, lon double, g long")
    (r,) = sil.mean_silhouette(pts, ["g"]).collect()
    assert abs(r["silhouette"] - 0.7460317460) < 1e-9


def test_silhouette_matches_brute_force_with_blocks(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.gauss(i % 3, 0.7), rnd.gauss(0, 1), i % 3 if i % 11 else 7) for i in range(90)]
    rows.append((1000, 50.0, 50.0, 99))           # a point alone in its label
    rows.append((1001, rows[0][1], rows[0][2], rows[0][3]))  # a duplicate point
    pts = spark.createDataFrame(rows, "id long, lat double, lon double, g long")
    want = _brute_silhouette([(r[1], r[2]) for r in rows], [r[3] for r in rows])
    (r,) = sil.mean_silhouette(pts, ["g"], block_size=17).collect()
    assert abs(r["silhouette"] - want) < 1e-9
    sample = sil.hash_sample(pts, 0.5)
    est = sil.mean_silhouette(pts, ["g"], left=sample, block_size=17).first()
    assert 0 < est["n_scored"] < len(rows)


def test_silhouette_of_checkpointed_points(spark):
    # Both sides of the block cogroup then share one source; the right side
    # must keep its coordinates and labels.
    rows = [(1, 0.0, 0.0, 0), (2, 1.0, 0.0, 0), (3, 4.0, 0.0, 1), (4, 5.0, 0.0, 1)]
    pts = materialize(spark.createDataFrame(rows, "id long, lat double, lon double, g long"))
    (r,) = sil.mean_silhouette(pts, ["g"]).collect()
    assert abs(r["silhouette"] - 0.7460317460) < 1e-9


def test_kmeans_recovers_planted_groups_and_laws_hold(spark):
    rnd = random.Random(11)
    centres = [(-30.0, -51.0), (-25.4, -49.3), (-23.5, -46.6), (-22.9, -43.2)]
    rows = [(i, centres[i % 4][0] + rnd.gauss(0, 0.05), centres[i % 4][1] + rnd.gauss(0, 0.05))
            for i in range(200)]
    pts = spark.createDataFrame(rows, "id long, lat double, lon double")
    (res,) = km.fit_runs(pts, [4], n_starts=3, max_iter=100)
    assert np.allclose(res.centers, sorted(centres), atol=0.05)
    labelled = km.assign(pts, res).collect()
    xy = np.array([(r["lat"], r["lon"]) for r in labelled])
    lab = np.array([r["cluster"] for r in labelled])
    for c in range(4):
        assert np.allclose(xy[lab == c].mean(axis=0), res.centers[c])
    d = ((xy[:, None, :] - res.centers[None]) ** 2).sum(-1)
    assert np.allclose(d[np.arange(len(lab)), lab], d.min(axis=1))
    assert abs(d.min(axis=1).sum() - res.cost) < 1e-9


def test_inertia_is_sum_of_squares(spark):
    rows = [(1, 0.0, 0.0, 1), (2, 2.0, 0.0, 1), (3, 5.0, 5.0, 2)]
    pts = spark.createDataFrame(rows, "id long, lat double, lon double, g long")
    got = {r["g"]: r["inertia"] for r in km.group_inertia(pts, "g", "lat", "lon").collect()}
    assert got == {1: 2.0, 2: 0.0}


def test_elbow_and_peak_pick_smaller_k_on_ties(spark):
    sweep = spark.createDataFrame([(2, 100.0, 0.5), (3, 40.0, 0.6), (4, 20.0, 0.6), (5, 15.0, 0.4),
                                   (6, 10.0, 0.3)], "k int, inertia double, silhouette double")
    r = km.elbow_and_peak(sweep).first()
    assert (r["elbow_k"], r["silhouette_k"]) == (3, 3)


def test_sampled_scores_equal_those_of_all_points(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.gauss(i % 4, 0.5), rnd.gauss(0, 1), i % 4) for i in range(120)]
    pts = spark.createDataFrame(rows, "id long, lat double, lon double, g long")
    every = {r["id"]: r["s"] for r in sil.silhouettes(pts, ["g"], block_size=25).collect()}
    some = {r["id"]: r["s"] for r in sil.silhouettes(pts, ["g"], left=pts.where("id < 40"), block_size=15).collect()}
    assert len(every) == 120 and len(some) == 40 and all(abs(every[i] - s) < 1e-9 for i, s in some.items())


def test_centroids_are_means_of_their_stores(spark, sf01):
    stores = segmentation.store_clusters(spark, sf01).toPandas().groupby("cluster")
    rows = segmentation.kmeans_centroids(spark, sf01).collect()
    assert len(rows) == 4
    for r in rows:
        group = stores.get_group(r["cluster"])
        assert r["n_stores"] == len(group)
        assert math.isclose(r["centroid_latitude"], group["store_latitude"].mean())
        assert math.isclose(r["centroid_longitude"], group["store_longitude"].mean())
