"""Toxic passages: the scan equals a search of all segments, and held-out texts are told apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from orderhouse.llm import toxicity
from orderhouse.llm.toxicity import best_segments, fit_on_labels, toxicity_report, with_toxicity, words_of
from tests.conftest import data_root
from tests.llm.tables import write_tables


def all_segments(values):
    """The best segment first, then the best ones left and right of it."""
    best = max(((sum(values[a:b]), -a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, a, b = best[0], -best[1], best[2]
    return all_segments(values[:a]) + [(a, b, total)] + [(x + b, y + b, t) for x, y, t in all_segments(values[b:])]


@pytest.mark.parametrize("seed", range(40))
def test_segments_equal_search_of_all(seed):
    random = np.random.default_rng(seed)
    scores = np.where(random.random(40) < 0.4, random.random(40) * 4, -0.9)
    places = np.flatnonzero(scores > 0)
    got = [(places[a], places[b] + 1, t) for a, b, t in best_segments(places.tolist(), scores[places].tolist(), 0.9)]
    want = all_segments(scores.tolist())
    assert [g[:2] for g in got] == [w[:2] for w in want] and np.allclose([g[2] for g in got], [w[2] for w in want])


def test_held_out_accuracy(spark):
    folder = f"{data_root()}/sf0.1"
    got = toxicity_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.toxic is not None]
    assert np.mean([r.predicted for r in held if r.toxic]) > 0.85
    assert np.mean([r.predicted for r in held if not r.toxic]) < 0.05


def test_passages_are_cut_out(spark):
    """Made-up reviews; the insults are harmless stand-ins."""
    random = np.random.default_rng(3)
    plain = ["the", "food", "came", "late", "but", "warm", "and", "rider", "was", "kind", "soup", "rice"]
    texts = [" ".join(random.choice(plain, 60)) for _ in range(400)]
    rows = [(i, t.replace("soup", "you rotten turnip,", 1) if i % 4 == 0 else t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("turnip" in t)) for i, t in rows], "doc_id long, toxic int")
    model = fit_on_labels(documents, labels)
    new = spark.createDataFrame([(1, "é " * 40 + "what a rotten turnip, he said " + "rice " * 50), (2, "rice and soup " * 90)],
                                "doc_id long, text string")
    got = {r.document.doc_id: r for r in with_toxicity(new, model).collect()}
    assert got[1].passages == ["rotten turnip"] and got[1].score > 0.5 and got[2].passages == [] and got[2].score < 0.1


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "añb cd, efghijkl " * 500
    whole = list(words_of(pa.array(["x y", text])))
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 1000)
    pieces = [w for w in words_of(pa.array([text]))]
    assert len(pieces) > 5
    for k, name in enumerate(("places", "starts", "ends", "keys"), 1):
        assert (np.concatenate([p[k] for p in pieces]) == whole[-1][k][-1500:]).all(), name


def test_odd_rows(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, "fine text here"), (3, "fine text here"), (None, "no id"), (4, "x" * 200000), (5, "¿?! 7")]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, passages string", [(*d, "s") for d in docs]),
                 labels=("doc_id long, quality int, toxic int", [(3, 1, 0), (3, 0, 1), (4, None, 1), (None, 1, 1), (2, 1, 0), (1, 0, None)]))
    rows = toxicity_report(spark, str(tmp_path)).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    read = {t: spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "labels")}
    assert with_toxicity(read["documents"], fit_on_labels(read["documents"], read["labels"].limit(0))).count() == 7
    assert with_toxicity(read["documents"].limit(0), fit_on_labels(read["documents"].limit(0), read["labels"])).count() == 0
