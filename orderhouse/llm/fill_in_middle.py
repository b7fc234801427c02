"""Texts rearranged so that a model learns to fill a gap from both sides.

A text is cut into prefix, middle and suffix at two places drawn from its id.
One match of ``(unit)*`` over the whole text keeps where each unit ended, which
gives both the number of units and the offsets of the cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Per cent of texts that stay as they are, and of the others that put the suffix first.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20

CODE_POINT = "."

# Characters up to which one match covers a whole text; in longer ones, as many units are matched at a time.
MATCH_UNITS = 1 << 20


class Rearranged(NamedTuple):
    """A text after the transformation; the lengths are null where it stayed plain."""

    units: int
    form: str
    output: str
    prefix_chars: int | None
    middle_chars: int | None


@lru_cache
def _units(unit: str) -> tuple[regex.Pattern, regex.Pattern]:
    return regex.compile(f"({unit})*", regex.DOTALL), regex.compile(f"({unit}){{1,{MATCH_UNITS}}}+", regex.DOTALL)


def unit_ends(text: str, unit: str = CODE_POINT) -> list[list[int]]:
    """Where each unit of ``text`` ends; only a very long text has more than one list, all but the last of ``MATCH_UNITS``."""
    whole, piece = _units(unit)
    if len(text) <= MATCH_UNITS:
        found = whole.fullmatch(text)
        if found is None:
            raise ValueError(f"unit {unit!r} does not cover the text")
        return [found.ends(1)]
    lists, at = [], 0
    while at < len(text):
        found = piece.match(text, at)
        if found is None or found.end() == at:
            raise ValueError(f"unit {unit!r} does not cover the text from {at}")
        lists.append(found.ends(1))
        at = found.end()
    return lists


def rearrange(text: str | None, key: str, unit: str = CODE_POINT) -> Rearranged:
    """Cut and rearrange ``text`` by the first four numbers of the SHA-256 of ``key``.

    A null text is empty.  Empty texts and those that hold a marker stay plain.
    """
    text = text or ""
    ends = unit_ends(text, unit)
    n = sum(map(len, ends))
    digest = hashlib.sha256(key.encode()).digest()
    first, second, plain, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    if not text or plain % 100 >= 100 - PLAIN_SHARE or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return Rearranged(n, "plain", text, None, None)
    a, b = (ends[(k - 1) // MATCH_UNITS][(k - 1) % MATCH_UNITS] if k else 0
            for k in sorted((first % (n + 1), second % (n + 1))))
    before, middle, after = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        return Rearranged(n, "spm", f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}", a, b - a)
    return Rearranged(n, "psm", f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}", a, b - a)


def fill_in_middle(documents: DataFrame, seed: int = 1, unit: str = CODE_POINT) -> DataFrame:
    """``document`` (the columns of a row, as a struct), ``n``, ``form``, ``output``, ``prefix_chars``, ``middle_chars``.

    The cuts depend on ``seed`` and ``doc_id`` alone, so a repeated run or task
    gives the same rows; rows without an id share those of an empty one.
    ``unit`` is a pattern for what is never cut apart and must match all texts
    end to end; ``n`` counts units, the lengths are in code points.
    """
    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("document").field("text"), batch.column("key")
            # A batch may hold very long texts, so each row leaves as soon as a few million characters are waiting.
            first, size, rows = 0, 0, []
            for i in range(len(batch)):
                rows.append(rearrange(texts[i].as_py(), keys[i].as_py(), unit))
                size += len(rows[-1].output)
                if size > 1 << 22 or i == len(batch) - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), batch.schema.types[2:])]
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, len(rows)).columns[:2], *columns], schema=batch.schema)
                    first, size, rows = i + 1, 0, []

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = documents.select(F.struct("*").alias("document"), key.alias("key"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("n", "long"), ("form", "string"), ("output", "string"), ("prefix_chars", "long"), ("middle_chars", "long"))))
    return rows.mapInArrow(rearranged, rows.schema).drop("key")


def restored() -> Column:
    """The text rebuilt from ``output`` and ``form`` alone; both markers and order are undone by one replacement."""
    parts = "(.*)"
    psm = rf"(?s)\A{PREFIX}{parts}{SUFFIX}{parts}{MIDDLE}{parts}\z"
    spm = rf"(?s)\A{SUFFIX}{parts}{PREFIX}{parts}{MIDDLE}{parts}\z"
    return (F.when(F.col("form") == "psm", F.regexp_replace("output", psm, "$1$3$2"))
            .when(F.col("form") == "spm", F.regexp_replace("output", spm, "$2$3$1")).otherwise(F.col("output")))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each document of ``folder`` is rearranged, with checksums of the result and of the text rebuilt from it.

    Columns: ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``.
    """
    done = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
