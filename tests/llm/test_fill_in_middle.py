"""Rearranged texts equal a plain slicing of the text and give it back."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderhouse.llm import fill_in_middle as fim
from tests.llm.tables import write_tables


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    sha = hashlib.sha256(text.encode()).hexdigest()
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, sha, sha
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if form == "spm" else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    return doc_id, n, form, a, b - a, hashlib.sha256(out.encode()).hexdigest(), sha


def test_documents_equal_plain_slicing(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r) for r in fim.fill_in_middle_report(spark, sf01).collect()}
    assert got == {r.doc_id: expected(*r) for r in rows}
    assert {r[2] for r in got.values()} == {"plain", "psm", "spm"}


def test_odd_rows(spark, tmp_path):
    """Made-up texts with line ends, parts of markers, whole markers and characters beyond 16 bits."""
    texts = [None, "", "a", "\r\n\n", "<<P<S>>", "a <P> b", "<<<>>>P>S>M", "é́\U0001f600 x\n", "$1\\z$2", "same", "same"]
    rows = [(i, t, "s") for k in range(12) for i, t in enumerate(texts, k * len(texts))] + [(None, "no id", "s"), (3, None, "s")]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, form string", rows))
    got = [tuple(r) for r in fim.fill_in_middle_report(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted((expected(i, t) for i, t, _ in rows), key=str)
    empty = fim.fill_in_middle(spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0))
    assert empty.count() == 0 and empty.columns == ["document", "n", "form", "output", "prefix_chars", "middle_chars"]


def test_long_texts_take_more_matches(monkeypatch):
    text = "añ\n" * 1000
    whole = [fim.rearrange(text, f"1:{i}") for i in range(30)]
    monkeypatch.setattr(fim, "MATCH_UNITS", 7)
    fim._units.cache_clear()
    try:
        assert len(fim.unit_ends(text)) == 429
        assert [fim.rearrange(text, f"1:{i}") for i in range(30)] == whole
    finally:
        monkeypatch.undo()
        fim._units.cache_clear()


def test_cuts_keep_units_whole(spark):
    words = r"\S+\s*|\s+"
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("one two  three four\nfive").alias("text"))
    for r in fim.fill_in_middle(rows, unit=words).withColumn("restored", fim.restored()).collect():
        assert r.n == 5 and r.restored == r.document.text
        assert r.form == "plain" or r.prefix_chars in (0, 4, 9, 15, 20, 24)
    with pytest.raises(ValueError, match="does not cover"):
        fim.unit_ends("ab1", "[a-z]")
