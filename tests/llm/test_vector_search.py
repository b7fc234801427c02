"""Neighbours equal those of a plain comparison with every vector."""

from __future__ import annotations

import math

import numpy as np

from orderhouse.llm.vector_search import best_of_block, neighbour_report
from tests.llm.tables import write_tables


def expected(rows, k=20):
    known = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in known if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items()
                        if i != q and len(v) == len(known[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_real_vectors_equal_plain_search(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, neighbour_report(spark, sf01).collect())) == expected(rows)


def test_ties_and_odd_rows(spark, tmp_path):
    rows = [(i, [0.5, -0.25]) for i in range(60)] + [(100, None), (120, [None, 1.0]), (140, [float("nan"), 1.0]), (160, []),
                                                    (180, [1.0]), (61, [float("inf"), 0.0]), (None, [1.0, 1.0]), (200, [0.0, 0.0])]
    write_tables(spark, tmp_path, embeddings=("vec_id long, embedding array<float>, score int", [(*r, 0) for r in rows]))
    assert sorted(map(tuple, neighbour_report(spark, str(tmp_path)).collect())) == expected(rows)
    write_tables(spark, tmp_path / "none", embeddings=("vec_id long, embedding array<float>", []))
    assert neighbour_report(spark, str(tmp_path / "none")).count() == 0


def test_early_stop_keeps_the_best():
    rng = np.random.default_rng(3)
    vectors = np.rint(rng.standard_t(2, (3000, 16)) * 5).astype(np.int64)
    rows, columns, scores = best_of_block(np.arange(50), vectors[:50], np.arange(3000), vectors, 10)
    full = vectors[:50] @ vectors.T
    np.fill_diagonal(full, -(1 << 40))
    best = np.lexsort((np.tile(np.arange(3000), (50, 1)), -full), axis=1)[:, :10]
    assert (columns.reshape(50, 10) == best).all() and (scores.reshape(50, 10) == np.take_along_axis(full, best, 1)).all()
