"""The quality model learns from labels and scores every kind of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderhouse.llm.quality import FEATURES, drop_low_quality, fit, quality_report, text_features
from tests.llm.tables import write_tables


def test_held_out_accuracy(spark, sf01):
    got = quality_report(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.quality is not None]
    assert len(held) > 50 and np.mean([r.predicted == r.quality for r in held]) > 0.93
    kept = [r.predicted for r in held if r.quality == 1]
    assert np.mean(kept) > 0.97


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x, y)
    assert ((model.score(x) > 0.5) == y).mean() > 0.95


def test_features_ignore_neighbours():
    texts = ["Abc def, 12!\n", "", None, "é" * 3000, "x", "Abc def, 12!\n"]
    together = text_features(pa.array(texts))
    alone = np.concatenate([text_features(pa.array([t], pa.string())) for t in texts])
    assert together.shape == (6, len(FEATURES)) and np.allclose(together, alone) and not together[1:3].any()


def test_odd_rows(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, "fine text here"), (3, "fine text here"), (None, "no id"), (4, "x" * 200000)]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, score string", [(*d, "s") for d in docs]),
                 labels=("doc_id long, quality int, toxic int", [(3, 1, 0), (3, 0, 0), (4, None, 1), (None, 1, 1), (2, 1, 0)]))
    rows = quality_report(spark, str(tmp_path)).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    read = {t: spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "labels")}
    assert drop_low_quality(read["documents"], read["labels"].limit(0)).count() == 6
    assert drop_low_quality(read["documents"].limit(0), read["labels"]).columns == ["doc_id", "text", "score"]
