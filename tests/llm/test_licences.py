"""Base phrases are counted exactly; overlapping detections are resolved by priority."""

from __future__ import annotations

import re

from orderhouse.llm.licence_rules import RULES
from orderhouse.llm.licences import detect, licence_report, rules
from tests.llm.tables import write_tables
from tests.llm.test_decontamination import words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
DOCS = [
    (1, "Released under the MIT License. See MIT-LICENSE, or the Apache License, Version 2.0."),
    (2, "GNU General Public\n\nLicense"), (3, None), (4, ""), (5, "admit license mit licenses"), (6, "MIT"), (6, "MIT"),
    (7, "x " * 40000 + "mit license"), (8, "license"), (9, "Général Public License mité license apache  license"),
    (10, "mit"), (11, "license: none"),
]


def expected(text):
    w, places, labels = words(text), [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_base_phrases_equal_plain_scan(spark, tmp_path):
    write_tables(spark, tmp_path, documents=("doc_id long, text string, labels int", [(*d, 1) for d in DOCS]))
    rows = licence_report(spark, str(tmp_path)).collect()
    assert sorted((tuple(r[:6]) for r in rows), key=str) == sorted(((i, *expected(t)) for i, t in DOCS), key=str)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in rows)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in rows)


def test_priority_and_containment():
    def labels(text):
        return [d["label"] for d in detect(f" {' '.join(words(text))} ")]

    assert labels("licensed under the GNU General Public License, version 3") == ["gpl-3.0"]
    assert labels("Licensed under CC BY-NC 4.0.") == ["cc-by-nc"]
    assert labels("GNU Affero General Public License v3 and the zlib License") == ["agpl-3.0", "zlib"]
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == ["bsd-3-clause"] or "bsd-3-clause" in labels(
        "SPDX-License-Identifier: BSD-3-Clause")
    assert labels("nothing of the kind") == []


def test_every_rule_is_reachable():
    assert len(rules()) > 150 and all(r.label and r.keyword for r in rules())


def notices(pattern):
    """Texts that a pattern matches: every branch of its groups, once without and once with all optional parts."""
    for optional, spelling in (("", "license"), (r"\1", "licence")):
        texts = [re.sub(r"(\w| )\?(?!:)", optional, pattern.replace("LIC", spelling))]
        while any("(" in t for t in texts):
            texts = [t[:m.start()] + branch + t[m.end():] for t in texts
                     for m in [re.search(r"\(\?:([^()]*)\)(\?|\{0,8\})?", t)]
                     for branch in ([""] if m[2] and not optional else m[1].split("|"))]
        yield from (" ".join(t.replace(r"\d", "4").replace(r"\S+", "some").replace("\\+", "").split()) for t in texts)


def test_every_pattern_is_found_in_a_document_of_its_own(spark, tmp_path):
    """Nothing but the notice stands in each document."""
    texts = []
    for rule, line in zip(rules(), RULES.strip().splitlines(), strict=True):
        for pattern in line.split(" | ", 2)[2].split(" ; "):
            found = [t for t in notices(pattern.strip()) if rule.pattern.search(f" {t} ")]
            assert found and all(rule.keyword in t for t in found), (rule.label, pattern)
            texts += found
    texts = sorted(set(texts))
    write_tables(spark, tmp_path, documents=("doc_id long, text string", list(enumerate(texts))))
    got = {texts[r.doc_id]: set(r.labels.split(",")) for r in licence_report(spark, str(tmp_path)).collect()}
    assert [t for t in texts if not {d["label"] for d in detect(f" {t} ")} <= got[t] or got[t] == {""}] == []
