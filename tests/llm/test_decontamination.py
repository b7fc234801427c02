"""Benchmark passages are found exactly as a plain scan finds them."""

from __future__ import annotations

import hashlib
import re

from orderhouse.llm.decontamination import contamination_report, cut_passages, drop_contaminated, find_passages
from tests.llm.tables import write_tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        item_words = words(other)
        n = min(window, len(item_words))
        for k in range(len(item_words) - n + 1) if n else ():
            for i in range(len(doc) - n + 1):
                if doc[i:i + n] == item_words[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


LONG = "One two, three four FIVE six seven eight nine ten eleven twelve été 14"
ITEMS = [(2, LONG), (10, "Short item"), (3, None), (4, "..."), (5, "short ITEM"), (6, LONG)]
DOCS = [
    (1, "x " + LONG.replace(" ", " -- ") + " y"),
    (2, "one two three four five six seven eight nine"),
    (3, None), (4, ""), (5, "!!"), (6, "a short  item, a short item short item"),
    (7, "two three four five six seven eight nine ten eleven"), (7, "two three four five six seven eight nine ten eleven"),
    (8, "ten eleven twelve ÉTÉ 14"), (9, "word " * 30000 + LONG), (10, "one two three four five"),
    (11, "six seven eight nine ten eleven twelve"), (None, LONG),
]


def test_report_equals_plain_scan(spark, tmp_path):
    write_tables(spark, tmp_path, documents=("doc_id long, text string, n_hit string", [(*d, "clash") for d in DOCS]),
                 benchmark=("item_id long, text string", ITEMS))
    got = sorted(map(tuple, contamination_report(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *expected(t, ITEMS)) for i, t in DOCS), key=str)


def test_several_passes_find_the_same(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    one, many = (sorted(map(str, find_passages(docs, items, broadcast_bytes=b).collect())) for b in (1 << 20, 1))
    assert one == many


def test_documents_or_passages_go(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert kept == {2, 3, 4, 5, 8, 10, 11}
    cut = {r.doc_id: r.text for r in cut_passages(docs, items).collect()}
    assert cut[6] == "a , a " and cut[3] is None and cut[1] == "x  y" and cut[8] == DOCS[8][1]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:1], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).first().n_hit == 0
    assert find_passages(none.withColumnRenamed("item_id", "doc_id"), none).count() == 0
