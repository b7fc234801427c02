"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Shifting a letter's
vector by its place and multiplying the three binds a trigram, and adding up
its trigrams bundles a text into one vector.  A language's prototype is the sum
of its texts' unit vectors; a text belongs to the language whose prototype has
the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.sources.tables import read_table

DIMENSIONS = 1024
# Labelled texts that prototypes are learned from at most; those with the smallest hashed ids are taken.
FIT_ROWS = 20_000
UNDETERMINED = "und"

_BLOCK_CHARS = 1 << 18
_TRIGRAMS_AT_ONCE = 4096
_BLANK = 32
# Unit vectors are summed as integers, so that the order of tasks does not matter.
_UNIT = 1 << 24


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else _BLANK for c in range(0x110000)], np.uint32)


@cache
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _bind(trigrams: np.ndarray) -> np.ndarray:
    """One vector for each row of three letters."""
    codes, place = np.unique(trigrams, return_inverse=True)
    vectors = np.stack([_letter(int(c)) for c in codes])
    place = place.reshape(-1, 3)
    bound = np.roll(vectors, 2, axis=1)[place[:, 0]] * np.roll(vectors, 1, axis=1)[place[:, 1]] * vectors[place[:, 2]]
    return bound.astype(np.float32)


def text_vectors(texts: list[str]) -> np.ndarray:
    """The unit vector of each text; all zero without letters."""
    out, first = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _BLOCK_CHARS):
            size += len(texts[last]) + 1
            last += 1
        out[first:last] = _bundle(texts[first:last])
        first = last
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _bundle(texts: list[str]) -> np.ndarray:
    letters = _folded()[np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")]
    owners = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owners = np.concatenate([owners[:1], owners])
    kept = letters != _BLANK
    kept[1:] |= letters[:-1] != _BLANK
    letters, owners = letters[kept].astype(np.int64), owners[kept]
    letters = np.concatenate([[_BLANK], letters])  # the first word starts after a blank too
    middle = np.flatnonzero(letters[1:-1] != _BLANK)
    keys = (letters[middle] << 42) | (letters[middle + 1] << 21) | letters[middle + 2]
    owners = owners[middle]
    codes, distinct = pd.factorize(keys)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for a in range(0, len(distinct), _TRIGRAMS_AT_ONCE):
        part = distinct[a:a + _TRIGRAMS_AT_ONCE]
        inside = (codes >= a) & (codes < a + len(part))
        counts = np.bincount(owners[inside] * len(part) + codes[inside] - a, minlength=len(texts) * len(part))
        mask = (1 << 21) - 1
        vectors = _bind(np.column_stack([part >> 42, (part >> 21) & mask, part & mask]))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors
    return out


def learn_prototypes(documents: DataFrame, rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang``, from at most ``rows`` texts that have one."""
    known = documents.where("doc_id is not null and lang is not null and text is not null")
    taken = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(taken), "doc_id").select("lang", "text")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            vectors = np.rint(text_vectors(batch.column("text").to_pylist()) * _UNIT).astype(np.int64)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(sums.keys(), pa.string()), "total": pa.array(sums.values(), pa.list_(pa.int64()))})

    totals: dict[str, np.ndarray] = {}
    for lang, total in texts.repartition(16).mapInArrow(add_up, "lang string, total array<long>").collect():
        totals[lang] = totals.get(lang, 0) + np.array(total)
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(totals.items())}


def with_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, the predicted language ``lang_pred`` and its cosine ``score`` for each row.

    Only the text counts.  A null text, one without letters, and every text if
    no language is known get ``und`` and 0.  Equal cosines go to the first
    language by name.
    """
    names = np.array([*prototypes, UNDETERMINED], object)
    matrix = np.column_stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = text_vectors([t or "" for t in batch.column("text").to_pylist()])
            cosines = vectors @ matrix
            if len(prototypes):
                cosines[vectors.any(axis=1), -1] = -2
            best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document of ``folder``: ``doc_id, held_out, lang_pred, score``.

    A quarter of the documents, by a checksum of the id, is held out of learning.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = with_language(documents, learn_prototypes(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
