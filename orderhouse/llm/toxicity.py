"""Toxic passages of texts, and how toxic each text is as a whole.

Labelled texts give every word a log-odds of standing in a toxic text.  A
linear scan finds the passages where these sum up highest, and the number of
passages as high that harmless text of the same length would have by chance
turns their sums into evidence.

Words are known by their beginnings too: the Dirichlet prior of a longer
beginning is centred on the rates of the shorter one, so rare endings of a
word borrow from the common ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.stored import stored
from orderhouse.llm.texts import ALPHANUMERIC, BLOCK_BYTES, byte_hashes, find_words, mix, text_blocks
from orderhouse.sources.tables import read_table

# Labelled texts that the model is fitted on at most; those with the smallest hashed ids are taken.
FIT_ROWS = 20_000
TOXIC_FROM = 0.3

# Bytes of the beginnings that words are known by, besides the whole word.
STEMS = (4, 6, 8)
# Texts that the prior of a shortest beginning counts as, and at most that of a longer one.
ROOT_PRIOR, PRIOR = 2.0, 10.0
# Standard deviations that a rate is lowered by, so that chance finds among many rare words score nothing.
CAUTION = 3.0
# What each word costs: a passage ends after a few harmless words, and words that are only somewhat commoner in toxic texts count as such.
WORD_COST = 1.0
# A passage is reported if harmless text has fewer than this many as high.
SIGNIFICANT = 0.05

_WHOLE = np.uint64(0xA5A5A5A5A5A5A5A5)


class Words(NamedTuple):
    """Some words of a column: text and place in it, bytes in it, and fingerprints from short to long, 0 for none."""

    rows: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a very long text between words."""
    first = 0
    while len(data) - first > 2 * BLOCK_BYTES:
        gap = np.flatnonzero(ALPHANUMERIC[data[first + BLOCK_BYTES:]] == 0)[:1]
        last = first + BLOCK_BYTES + int(gap[0]) if len(gap) else len(data)
        yield first, last
        first = last
    yield first, len(data)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of all texts in order, about a million bytes at a time; null texts have none."""
    for block in text_blocks(texts):
        before = 0
        for first, last in _pieces(block.data) if block.last - block.first == 1 else [(0, len(block.data))]:
            codes = ALPHANUMERIC[block.data[first:last]]
            offsets = np.clip(block.offsets, first, last) - first
            words = find_words(codes, offsets)
            hashes, sizes = byte_hashes(codes), words.ends - words.starts
            keys = np.zeros((len(sizes), len(STEMS) + 1), np.uint64)
            for column, size in enumerate(STEMS):
                longer = sizes >= size
                keys[longer, column] = hashes(words.starts[longer], words.starts[longer] + size)
            keys[:, -1] = mix(hashes(words.starts, words.ends) ^ _WHOLE)
            row = np.repeat(np.arange(block.last - block.first), np.diff(words.bounds))
            shift = first - block.offsets[row]
            yield Words(block.first + row, before + np.arange(len(row)) - words.bounds[row], words.starts + shift,
                        words.ends + shift, keys)
            before += len(row)


def best_segments(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments of a sequence where ``places`` have ``scores`` above 0 and all others ``-cost``.

    Each result has the first and last index into ``places`` and the sum.  A
    segment is maximal if no part of it and nothing around it sums higher.
    Every candidate remembers the last one before it that starts from a lower
    running total, so the scan takes linear time.
    """
    firsts, lasts, lefts, rights, lower = [], [], [], [], []
    total, before = 0.0, -1
    for i, (place, score) in enumerate(zip(places, scores)):
        left = total - cost * (place - before - 1)
        total, before = left + score, place
        first, k = i, len(firsts) - 1
        while True:
            while k >= 0 and lefts[k] >= left:
                k = lower[k]
            if k < 0 or rights[k] >= total:
                break
            first, left, next_k = firsts[k], lefts[k], lower[k]
            for column in (firsts, lasts, lefts, rights, lower):
                del column[k:]
            k = next_k
        for column, value in zip((firsts, lasts, lefts, rights, lower), (first, i, left, total, k)):
            column.append(value)
    return [(a, b, right - left) for a, b, left, right in zip(firsts, lasts, lefts, rights)]


class Passage(NamedTuple):
    """First and last byte in the text, and the sum of log-odds."""

    start: int
    end: int
    total: float


class Lexicon(NamedTuple):
    """Log-odds by fingerprint, sorted; all words that share a beginning with a toxic one are in it."""

    keys: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its place."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return (self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)), at

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Passage]]]:
        """Each text's number of words and its best passages, in text order."""
        n_words, hits = np.zeros(len(texts), np.int64), []
        for words in words_of(texts):
            n_words += np.bincount(words.rows, minlength=len(texts))
            roots = np.where(words.keys[:, 0] != 0, words.keys[:, 0], words.keys[:, -1])
            at = np.flatnonzero(self.find(roots)[0])
            scores = np.zeros(len(at))
            for column in words.keys[at].T:
                known, place = self.find(column)
                scores[known] = self.scores[place[known]]
            kept = scores > WORD_COST
            at = at[kept]
            hits.append((words.rows[at], words.places[at], words.starts[at], words.ends[at], scores[kept] - WORD_COST))
        found: list[list[Passage]] = [[] for _ in range(len(texts))]
        if hits:
            rows, places, starts, ends, scores = map(np.concatenate, zip(*hits))
            edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                found[rows[a]] = [Passage(int(starts[a + i]), int(ends[a + j]), total) for i, j, total in
                                  best_segments(places[a:b].tolist(), scores[a:b].tolist(), WORD_COST)]
        return n_words, found


def log_odds(table: np.ndarray, toxic: float, clean: float) -> Lexicon:
    """Score the rows of ``table``: level, root, parent, key and the toxic and clean texts that have it, of so many in all.

    The prior of each row is a Dirichlet distribution around its parent's
    rates.  Roots without a word that counts are left out.
    """
    table = table[np.argsort(table["key"])]
    prior = (toxic + 1) / (toxic + clean + 2)
    shares, seen = np.full(len(table), prior), np.full(len(table), ROOT_PRIOR)
    for level in range(len(STEMS) + 1):
        at = np.flatnonzero(table["level"] == level)
        parents = np.minimum(np.searchsorted(table["key"], table["parent"][at]), len(table) - 1)
        has_parent = table["key"][parents] == table["parent"][at]
        centre = np.where(has_parent, shares[parents], prior)
        weight = np.where(has_parent, np.minimum(seen[parents], PRIOR), ROOT_PRIOR)
        seen[at] = table["toxic"][at] + table["clean"][at] + weight
        shares[at] = (table["toxic"][at] + weight * centre) / seen[at]
    lowest = np.clip(shares - CAUTION * np.sqrt(shares * (1 - shares) / seen), 1e-6, 1 - 1e-6)
    scores = np.log(lowest / (1 - lowest)) - np.log(prior / (1 - prior))
    kept = np.isin(table["root"], table["root"][scores > WORD_COST])
    return Lexicon(table["key"][kept], scores[kept])


class Model(NamedTuple):
    """In harmless text of n words, ``density * n * exp(-decay * x)`` passages sum to more than x by chance."""

    lexicon: Lexicon
    density: float
    decay: float
    base: float
    slope: float

    def by_chance(self, n_words: int, total: float) -> float:
        return self.density * n_words * float(np.exp(-self.decay * total))

    def evidence(self, n_words: int, totals: list[float]) -> float:
        """How surprising a text's significant passages are together, on a log scale."""
        chances = (self.by_chance(n_words, x) for x in totals)
        return float(np.log1p(-sum(np.log(max(c, 1e-300)) for c in chances if c < SIGNIFICANT)))

    def score(self, n_words: int, totals: list[float]) -> float:
        return float(1 / (1 + np.exp(-self.base - self.slope * self.evidence(n_words, totals))))


def calibrate(lexicon: Lexicon, texts: list[tuple[int, int, list[float]]]) -> Model:
    """Fit the chance of passages on harmless texts, then the probability of a toxic one on all.

    ``texts``: label, number of words, and sums of the passages that a lexicon
    learned from other texts finds.
    """
    harmless = [(n, totals) for label, n, totals in texts if not label]
    count = 1 + sum(len(totals) for _, totals in harmless)
    model = Model(lexicon, count / (1 + sum(n for n, _ in harmless)),
                  count / (1 + sum(sum(totals) for _, totals in harmless)), 0.0, 0.0)
    x = np.array([[1.0, model.evidence(n, totals)] for _, n, totals in texts]).reshape(-1, 2)
    y = np.array([label for label, _, _ in texts], float)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return model._replace(base=float(weights[0]), slope=max(float(weights[1]), 0.0))


def _seen_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label and half, in how many texts of a batch every beginning and word occurs."""
    for batch in batches:
        group = 2 * batch.column("half").to_numpy() + batch.column("label").to_numpy()
        once = [np.empty((0, 5), np.uint64)]
        for words in words_of(batch.column("text")):
            keys, rows = words.keys, words.rows.astype(np.uint64)
            parent = np.zeros(len(keys), np.uint64)
            root = np.where(keys[:, 0] != 0, keys[:, 0], keys[:, -1])
            for level in range(keys.shape[1]):
                has = keys[:, level] != 0
                table = np.stack([rows, np.full(len(rows), level, np.uint64), root, parent, keys[:, level]], axis=1)[has]
                _, first = np.unique(mix(table[:, 0]) ^ table[:, 4], return_index=True)
                once.append(table[first])
                parent = np.where(has, keys[:, level], parent)
        table = np.concatenate(once)
        table = table[np.unique(mix(table[:, 0]) ^ table[:, 4], return_index=True)[1]]
        _, first, which = np.unique(table[:, 4], return_index=True, return_inverse=True)
        counts = np.bincount(which * 4 + group[table[:, 0].astype(np.int64)], minlength=4 * len(first)).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c.view(np.int64)) for c in table[first, 1:].T.copy()), *map(pa.array, counts.T.copy())],
            names=["level", "root", "parent", "key", "clean0", "toxic0", "clean1", "toxic1"])


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit on the texts of at most ``rows`` documents that ``labels`` gives a ``toxic`` of 0 or 1.

    Null ids and labels are left out; a document labelled both ways counts as
    1.  Each half of the texts is scored by words learned from the other to
    calibrate the model; its lexicon then comes from both.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    half = F.pmod(F.hash("doc_id"), F.lit(2)).cast("long").alias("half")
    texts = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select(
        half, F.col("label").cast("long").alias("label"), "text")
    sizes = {(r["half"], r["label"]): r["count"] for r in texts.groupBy("half", "label").count().collect()}

    counts = ["clean0", "toxic0", "clean1", "toxic1"]
    seen = texts.mapInArrow(_seen_words, ", ".join(f"{c} long" for c in ("level", "root", "parent", "key", *counts))).groupBy(
        "level", "root", "parent", "key").agg(*(F.sum(c).alias(c) for c in counts))
    seen = stored(seen)
    clean, toxic = (sum(sizes.get((h, label), 0) for h in (0, 1)) for label in (0, 1))
    of_key = F.col("toxic0") + F.col("toxic1")
    by_chance = (of_key + F.col("clean0") + F.col("clean1")) * (toxic / max(toxic + clean, 1))
    toxic_roots = seen.where(of_key > 1 + by_chance + CAUTION * F.sqrt(by_chance)).select("root").distinct()
    table = seen.join(toxic_roots, "root", "left_semi").toArrow()

    def lexicon(halves: tuple[int, ...]) -> Lexicon:
        of = np.zeros(len(table), [*((c, np.uint64) for c in ("level", "root", "parent", "key")), ("toxic", float), ("clean", float)])
        for column in ("level", "root", "parent", "key"):
            of[column] = table[column].to_numpy().view(np.uint64)
        for h in halves:
            of["toxic"] += table[f"toxic{h}"].to_numpy()
            of["clean"] += table[f"clean{h}"].to_numpy()
        return log_odds(of, *(sum(sizes.get((h, label), 0) for h in halves) for label in (1, 0)))

    other = [lexicon((1,)), lexicon((0,))]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h in (0, 1):
                part = batch.filter(pc.equal(batch.column("half"), h))
                n_words, found = other[h].passages(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(n_words), pa.array(
                    [[p.total for p in passages] for passages in found], pa.list_(pa.float64()))], names=["label", "n", "totals"])

    scored = texts.mapInArrow(scanned, "label long, n long, totals array<double>").collect()
    return calibrate(lexicon((0, 1)), sorted(map(tuple, scored)))


def with_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``document`` (the columns of a row, as a struct), ``score`` from 0 to 1, and its toxic ``passages`` in text order.

    Null texts and those without words have no passages and the score of a
    harmless text.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column("document")
            texts = document.field("text")
            scores, passages = [], []
            for i, (n, found) in enumerate(zip(*model.lexicon.passages(texts))):
                scores.append(model.score(n, [p.total for p in found]))
                found = [p for p in found if model.by_chance(n, p.total) < SIGNIFICANT]
                data = texts[i].as_py().encode() if found else b""
                passages.append([data[p.start:p.end].decode() for p in found])
            yield pa.RecordBatch.from_arrays([document, pa.array(scores, pa.float64()), pa.array(
                passages, batch.schema.field("passages").type)], schema=batch.schema)

    rows = documents.select(F.struct("*").alias("document"), F.lit(None).cast("double").alias("score"),
                            F.lit(None).cast("array<string>").alias("passages"))
    return rows.mapInArrow(scored, rows.schema)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document of ``folder``: ``doc_id, held_out, score, predicted, n_passages``.

    A quarter of the documents, by a checksum of the id, is held out of fitting.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_on_labels(documents, read_table(spark, folder, "labels").where(~held_out))
    return with_toxicity(documents, model).select("document.doc_id", "score", "passages").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"))
