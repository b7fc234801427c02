"""Components equal those of a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from orderhouse.llm import near_duplicates
from orderhouse.llm.near_duplicates import (connected, drop_near_duplicates, estimate, near_duplicate_report, registers_of,
                                            shingle_sets)
from tests.llm.tables import write_tables


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    top = {i: i for i in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and min(len(x), len(y)) * 100 >= 75 * max(len(x), len(y)):
            common = len(x & y)
            if 100 * common >= 75 * (len(x) + len(y) - common):
                a, b = root(a), root(b)
                top[max(a, b)] = min(a, b)
    return {(i, len(sets[i]), root(i), root(i) == i) for i in sets}


def test_real_documents_equal_all_pairs(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in near_duplicate_report(spark, sf01).collect()} == expected(rows)


def test_chains_copies_and_odd_rows(spark, tmp_path):
    """Made-up texts: a chain of drifting copies, one text many times, a common line in different texts."""
    words = [f"w{i}" for i in range(400)]
    rows = [(100 - i, " ".join(words[i * 3:i * 3 + 60])) for i in range(40)]
    rows += [(200 + i, "The  same TEXT again, and again") for i in range(300)]
    common = " ".join(f"c{i}" for i in range(30))
    rows += [(600 + i, common + " " + " ".join(f"x{i}y{j}" for j in range(40))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE two"), (905, "one"), (906, "é " * 50000)]
    write_tables(spark, tmp_path, documents=("doc_id long, text string, band int", [(*r, 0) for r in rows]))
    assert {tuple(r) for r in near_duplicate_report(spark, str(tmp_path)).collect()} == expected(rows)
    kept = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    assert kept.columns == ["doc_id", "text", "band"]
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _, first in expected(rows) if first}


def test_large_group_of_near_copies(spark, tmp_path, monkeypatch):
    """Made-up texts: copies of one text, and copies of copies, with words replaced, left out or added."""
    rng = random.Random(4)
    rows = []
    for i in range(500):
        words = rows[rng.randrange(i)][1].split() if i > 300 and i % 5 == 0 else [f"w{k}" for k in range(150)]
        for k in range(rng.randrange(1, 4) if i > 300 and i % 5 == 0 else rng.randrange(9)):
            at = rng.randrange(len(words) - 1)
            words[at:at + rng.choice((1, 1, 1, 2, 0))] = rng.choice(([f"n{i}x{k}"], [f"n{i}x{k}"], [f"shared{k}"], []))
        rows.append((i, " ".join(words)))
    write_tables(spark, tmp_path, documents=("doc_id long, text string", rows))
    compared, links = [], near_duplicates._links

    def counted(pairs, *tables):
        compared.append(pairs.count())
        return links(pairs, *tables)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    assert {tuple(r) for r in near_duplicate_report(spark, str(tmp_path)).collect()} == expected(rows)
    assert compared[-1] < 0.1 * len(rows) * (len(rows) - 1) / 2


def test_rows_without_or_with_the_same_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "x y z"), (2, "x y z")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in drop_near_duplicates(docs).collect()) == [
        ("1", "a b c"), ("1", "x y z"), ("None", "a b c"), ("None", "a b c")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_estimates_follow_similarity():
    base = [f"w{i}" for i in range(1000)]
    for changed in (0, 20, 60):
        other = [f"v{i}" if changed and i % (1000 // changed) == 5 else w for i, w in enumerate(base)]
        _, _, owners, values = next(shingle_sets(pa.array([" ".join(base), " ".join(other)])))
        r = registers_of(owners, values, 2)
        x, y = shingles(" ".join(base)), shingles(" ".join(other))
        assert abs(estimate(r[:1], r[1:])[0] - len(x & y) / len(x | y)) < 0.12


def test_connected_follows_chains(spark):
    edges = [(i, i + 1) for i in range(0, 200) if i != 100] + [(500, 700), (600, 700)]
    got = dict(map(tuple, connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(101)}, **{i: 101 for i in range(101, 201)}, 500: 500, 600: 500, 700: 500}
    assert np.all([isinstance(k, int) for k in got])
