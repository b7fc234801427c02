"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from orderhouse.llm.spellings import near_words, spelling_report, with_forms
from tests.llm.tables import write_tables


def expected(counts):
    """Near words by their deletion variants, then forms and roots one by one."""
    groups = defaultdict(set)
    for w in counts:
        for key in {(w, None), *((w[:k] + w[k + 1:], None) for k in range(len(w))), *((w[:k] + w[k + 1:], k) for k in range(len(w)))}:
            groups[key].add(w)
    near = defaultdict(set)
    for (text, place), members in groups.items():
        for a in members if place is not None or text in members else ():
            near[a] |= {b for b in members if a != b and (place is not None or text in (a, b))}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best is not None and counts[best] >= 10 * n else None
    out = []
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.append((w, n, len(near[w]), forms[w], counts[forms[w]] if forms[w] else None, root))
    return sorted(out)


def counted(rows):
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def results(df):
    return sorted(tuple(r) for r in df.select("word", "n", "n_near", "form", "form_n", "root").collect())


def test_documents_equal_all_pairs(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(counted(rows))
    assert results(spelling_report(spark, sf01)) == want and sum(1 for r in want if r[3]) > 20


def test_few_letters_make_many_neighbours(spark):
    """Words of two letters part everywhere, hold long runs and have chains of forms."""
    random.seed(5)
    words = {"".join(random.choices("aé", k=random.randint(7, 10))) for _ in range(500)}
    words |= {"b" * k for k in range(7, 15)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    counts = {w: random.choice([2, 3, 20, 30, 200, 300, 5000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert results(with_forms(table, near_words(table))) == expected(counts)


def test_odd_rows(spark, tmp_path):
    texts = [None, "", "×÷×÷×÷×÷", "Erreurs ERREURS erreurs", "Étudiants étudiants", "a" * 100000, "a" * 100000, "short words", "1234567"]
    rows = [(i if i != 4 else None, t, 0) for i, t in enumerate(texts)]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, word int", rows))
    assert results(spelling_report(spark, str(tmp_path))) == expected(counted([r[:2] for r in rows]))
    write_tables(spark, tmp_path / "none", documents=("doc_id long, text string", []))
    assert spelling_report(spark, str(tmp_path / "none")).count() == 0
