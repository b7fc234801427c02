"""Repeated strings equal those of a plain index of all strings."""

from __future__ import annotations

import hashlib
from collections import Counter

from orderhouse.llm.repeats import find_repeats, repeat_report
from tests.llm.tables import write_tables


def expected(rows, length=400):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in data for k in range(len(t) - length + 1))
    out = []
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_real_documents_equal_plain_index(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeat_report(spark, sf001).collect()), key=str) == expected(rows)


def test_borders_and_odd_rows(spark, tmp_path):
    """Made-up texts that share passages of 399, 400 and 401 bytes, overlap themselves or repeat as a whole."""
    text = "".join(f"{i * i % 9973}," for i in range(2000))
    rows = [(1, "a" + text[:399] + "b"), (2, "c" + text[:399] + "d"), (3, "e" + text[1000:1400] + "f"), (4, "g" + text[1000:1400]),
            (5, text[2000:2401]), (6, "é" + text[2000:2401] + "h"), (7, "x" * 401), (8, "ab" * 300), (9, None), (10, ""),
            (11, text[3000:3900]), (11, text[3000:3900]), (12, "same id"), (12, text[3100:3600] + "!"), (None, text[3050:3460]),
            (13, text[4000:4700] + "-" + text[4200:4900]), (14, "y" * 399)]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, spans int", [(*r, 0) for r in rows]))
    assert sorted(map(tuple, repeat_report(spark, str(tmp_path)).collect()), key=str) == expected(rows)
    assert find_repeats(spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)).count() == 0
