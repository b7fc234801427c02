"""Languages are told apart on held-out documents."""

from __future__ import annotations

import numpy as np

from orderhouse.llm.languages import language_report, text_vectors
from tests.llm.tables import write_tables


def test_held_out_accuracy(spark, sf01):
    got = language_report(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = [r for r in got.collect() if r.held_out and r.lang]
    assert len(held) > 150 and np.mean([r.lang == r.lang_pred for r in held]) > 0.97


def test_vectors_do_not_depend_on_neighbours():
    texts = ["Hello there", "", "123 !!", "één twee drie " * 30000, "hello  THERE!", "a"]
    together = text_vectors(texts)
    assert np.allclose(together, np.concatenate([text_vectors([t]) for t in texts]), atol=1e-5)
    assert np.allclose(together[0], together[4], atol=1e-5) and not together[1:3].any() and together[5].any()


def test_odd_rows(spark, tmp_path):
    rows = [(1, "the cat and the dog", "en"), (2, "the cat and the dog", None), (3, None, "en"), (4, "12 %", "de"),
            (5, "", None), (None, "der Hund und die Katze", "de"), (6, "der Hund und die Katze", "de")]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, lang string, score int", [(*r, 1) for r in rows]))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_report(spark, str(tmp_path)).collect()}
    assert len(got) == 7 and all(0 <= s <= 1 for _, s in got.values())
    assert all(got[i] == ("und", 0) for i in (3, 4, 5)) and got[2][0] != "und"
    write_tables(spark, tmp_path / "none", documents=("doc_id long, text string, lang string", [(1, "some words", None)]))
    assert language_report(spark, str(tmp_path / "none")).first().lang_pred == "und"
