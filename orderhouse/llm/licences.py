"""Licence detection by ordered signature rules.

A rule's patterns run only on texts that hold its keyword.  Where detections
overlap, the rule listed first wins: a match inside the span of a kept match
is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.licence_rules import BASE_PHRASES, LIC, RULES
from orderhouse.llm.texts import ALPHANUMERIC, find_words, text_blocks
from orderhouse.sources.tables import read_table

DETECTIONS = "array<struct<label:string,first_word:long,n_words:long>>"


class Rule(NamedTuple):
    """``anchor`` is what a text is searched for first: "licen" if no match can do without it, or else the keyword."""

    label: str
    keyword: str
    anchor: str
    pattern: re.Pattern


def _always_holds(pattern: str, part: str) -> bool:
    """Whether ``part`` stands outside all groups, which may be optional or have other branches."""
    groups = 1
    while groups:
        pattern, groups = re.subn(r"\([^()]*\)", "|", pattern)
    return part in pattern


@cache
def rules() -> tuple[Rule, ...]:
    """The rules of ``RULES``, highest priority first."""
    out = []
    for line in RULES.strip().splitlines():
        label, keyword, patterns = (x.strip() for x in line.split(" | "))
        listed = [p.strip() for p in patterns.split(" ; ")]
        anchor = "licen" if all(_always_holds(p.replace("LIC", LIC), "licen") for p in listed) else keyword
        joined = "|".join(listed).replace("LIC", LIC)
        lead = f"(?:(?:licensed under|spdx {LIC} identifier) (?:the )?)?"
        out.append(Rule(label, keyword, anchor, re.compile(rf"(?<= ){lead}(?:{joined})(?= )")))
    return tuple(out)


@cache
def _base() -> tuple[Rule, ...]:
    return tuple(Rule(label, phrase, phrase, re.compile(rf"(?<= ){phrase}(?= )")) for phrase, label in BASE_PHRASES.items())


def _matches(text: str, rule: Rule) -> list[dict]:
    """Where a rule matches a text of spaced words, in words from 0."""
    if rule.keyword not in text:
        return []
    return [{"label": rule.label, "first_word": text.count(" ", 0, m.start()) - 1, "n_words": m[0].count(" ") + 1}
            for m in rule.pattern.finditer(text)]


def detect(text: str) -> list[dict]:
    """Detections that survive suppression, in the order of their places."""
    kept: list[dict] = []
    for rule in rules():
        for m in _matches(text, rule):
            if not any(k["first_word"] <= m["first_word"] and
                       m["first_word"] + m["n_words"] <= k["first_word"] + k["n_words"] for k in kept):
                kept.append(m)
    return sorted(kept, key=lambda m: (m["first_word"], m["label"]))


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for rule in (*rules(), *_base()):
        found.add_word(rule.anchor)
    found.make_automaton()
    return found


def _rows_with_anchors(codes: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Texts of a block in which an anchor occurs, with one space for whatever divides words."""
    kept = codes != 0
    kept[1:] |= kept[:-1].copy()
    places = np.concatenate([[0], np.cumsum(kept)])[offsets]
    spaced = codes[kept].tobytes().replace(b"\0", b" ").decode("latin-1")
    ends = np.array([end for end, _ in _anchors().iter(spaced)], np.int64)
    return np.unique(np.searchsorted(places, ends, "right") - 1).tolist()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = batch.num_rows
        n_words, base, detections = np.zeros(size, np.int64), [[] for _ in range(size)], [[] for _ in range(size)]
        for block in text_blocks(batch.column("text")):
            codes = ALPHANUMERIC[block.data]
            n_words[block.first:block.last] = np.diff(find_words(codes, block.offsets).bounds)
            for row in _rows_with_anchors(codes, block.offsets):
                words = codes[block.offsets[row]:block.offsets[row + 1]].tobytes().replace(b"\0", b" ").split()
                text = f" {b' '.join(words).decode()} "
                base[block.first + row] = [m for rule in _base() for m in _matches(text, rule)]
                detections[block.first + row] = detect(text)
        kind = batch.schema.field("base").type
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.nulls(size, batch.schema.field("text").type), pa.array(n_words),
             pa.array(base, kind), pa.array(detections, kind)], schema=batch.schema)


def find_licences(documents: DataFrame, *keep: str) -> DataFrame:
    """Find licence notices in every ``documents.text``, one row per row.

    Returns the columns named in ``keep`` and ``n_words``, ``base`` (every
    place of a base phrase) and ``detections`` (what the rules found, after
    suppression), both with the first word's number from 0 and the length.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A null or empty text has no words and no detections; repeated
    rows each get their row.
    """
    rows = documents.select(F.struct(*keep).alias("document"), "text", F.lit(0).cast("long").alias("n_words"),
                            F.array().cast(DETECTIONS).alias("base"), F.array().cast(DETECTIONS).alias("detections"))
    return rows.mapInArrow(_scan, rows.schema).select("document.*", "n_words", "base", "detections")


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences announced in each document of ``folder``.

    One row per document: ``doc_id, n_words``, the number of places of base
    phrases (``n_base``) with the first and last of them, the labels of base
    phrases, all labels, and ``score``: 0 without a detection, nearer to 1 the
    longer the longest matching signature is.
    """
    found = find_licences(read_table(spark, folder, "documents"), "doc_id")
    places, labels = F.col("base.first_word"), F.concat("base.label", "detections.label")
    longest = F.coalesce(F.array_max(F.concat("base.n_words", "detections.n_words")), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        (longest / (longest + 2)).alias("score"))
