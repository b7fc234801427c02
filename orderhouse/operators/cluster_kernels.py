"""NumPy kernels that run inside Spark tasks for clustering.

The module imports nothing from the package and is pickled by value, so
executors need only NumPy and pandas.  Each kernel consumes one partition's
Arrow batches and emits partial results that Spark then aggregates.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


def hash_uniform(ids: np.ndarray, *salts: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from integer ids and salts."""
    h = ids.astype(np.int64).view(np.uint64)
    for s in salts:
        h = _mix64(h ^ _mix64(np.full(h.shape, np.uint64(s & 0xFFFFFFFFFFFFFFFF), dtype=np.uint64)))
    h = _mix64(h)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * (1.0 / 9007199254740992.0)


def _concat(batches) -> pd.DataFrame | None:
    frames = [b for b in batches if len(b)]
    return pd.concat(frames, ignore_index=True) if frames else None


def _sq_dist(xy: np.ndarray, centers: np.ndarray) -> np.ndarray:
    d = xy[:, None, :] - centers[None, :, :]
    return np.einsum("nkd,nkd->nk", d, d)


def seeding_candidates(batches, centers: dict, needs: list, seed: int, step: int):
    """k-means++ step: per run, this partition's best next centre candidate.

    A point is drawn with probability proportional to its squared distance
    to the run's chosen centres (uniformly for the first centre) by an
    exponential race: the smallest ``-log(u) / w`` wins.
    """
    pdf = _concat(batches)
    if pdf is None:
        return
    ids = pdf["id"].to_numpy(dtype=np.int64)
    xy = pdf[["lat", "lon"]].to_numpy(dtype=float)
    out = []
    for run in needs:
        c = centers.get(run)
        w = np.ones(len(ids)) if c is None or len(c) == 0 else _sq_dist(xy, np.asarray(c)).min(axis=1)
        u = hash_uniform(ids, seed, run, step)
        with np.errstate(divide="ignore"):
            key = np.where(w > 0, -np.log(u) / w, np.inf)
        i = int(np.lexsort((ids, key))[0])
        out.append((run, float(key[i]), int(ids[i]), float(xy[i, 0]), float(xy[i, 1])))
    yield pd.DataFrame(out, columns=["run", "key", "id", "lat", "lon"])


def lloyd_partials(batches, centers: dict):
    """One Lloyd step: per (run, cluster) sums of assigned points and their cost."""
    pdf = _concat(batches)
    if pdf is None:
        return
    xy = pdf[["lat", "lon"]].to_numpy(dtype=float)
    rows = []
    for run, c in centers.items():
        c = np.asarray(c)
        d = _sq_dist(xy, c)
        lab = d.argmin(axis=1)
        best = d[np.arange(len(lab)), lab]
        k = len(c)
        cnt = np.bincount(lab, minlength=k)
        s_lat = np.bincount(lab, weights=xy[:, 0], minlength=k)
        s_lon = np.bincount(lab, weights=xy[:, 1], minlength=k)
        cost = np.bincount(lab, weights=best, minlength=k)
        for j in range(k):
            rows.append((run, j, float(s_lat[j]), float(s_lon[j]), int(cnt[j]), float(cost[j])))
    yield pd.DataFrame(rows, columns=["run", "cluster", "s_lat", "s_lon", "n", "cost"])


def _label_sums(dist: np.ndarray, left: pd.DataFrame, right: pd.DataFrame, labelings: list) -> list[pd.DataFrame]:
    """Per labeling, each left point's distances summed up by the labels of the right points."""
    ids = left["id"].to_numpy(dtype=np.int64)
    parts = []
    for li, name in enumerate(labelings):
        labels = right[name].to_numpy()
        keep = ~pd.isna(labels)
        if not keep.any():
            continue
        uniq, inv = np.unique(labels[keep].astype(np.int64), return_inverse=True)
        onehot = np.zeros((int(keep.sum()), len(uniq)))
        onehot[np.arange(len(inv)), inv] = 1.0
        sums = dist[:, keep] @ onehot
        parts.append(pd.DataFrame({"id": np.repeat(ids, len(uniq)), "labeling": li, "label": np.tile(uniq, len(ids)),
                                   "dist_sum": sums.reshape(-1)}))
    return parts


def block_distance_sums(left: pd.DataFrame, right: pd.DataFrame, labelings: list, both: bool) -> pd.DataFrame:
    """Sum of Euclidean distances from each left point to the right points of each label; with ``both``, the other way too.

    One distance matrix per block pair serves every labeling and both sides.
    """
    parts = []
    if not left.empty and not right.empty:
        a, b = (side[["lat", "lon"]].to_numpy(dtype=float) for side in (left, right))
        diff = a[:, None, :] - b[None, :, :]
        dist = np.sqrt(np.einsum("nkd,nkd->nk", diff, diff))
        parts = _label_sums(dist, left, right, labelings) + (_label_sums(dist.T, right, left, labelings) if both else [])
    return pd.concat(parts) if parts else pd.DataFrame(columns=["id", "labeling", "label", "dist_sum"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
