"""Quality scores from an additive model with pairwise interactions.

A text's features are cut into bins.  The model is one table of scores for
each feature and for some pairs of features; boosting goes round the tables
and adds a shallow tree to each in turn.  A text's score is the sum of its
bins' entries, so scoring is table lookups over whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.texts import NON_SPACE, find_words, text_blocks, word_hashes
from orderhouse.sources.tables import read_table

# Labelled texts that the model is fitted on at most; those with the smallest hashed ids are taken.
FIT_ROWS = 20_000
KEEP_FROM = 0.3

BINS = 32
ROUNDS = 150
PAIRS = 6
RATE = 0.1
SMOOTHING = 5.0

FEATURES = ("log_bytes", "mean_word", "distinct_words", "upper", "digits", "symbols", "stops", "lines", "non_ascii",
            "entropy")

_CLASSES = np.zeros((256, 6))
_CLASSES[65:91, 0] = 1
_CLASSES[48:58, 1] = 1
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?"], 2] = 1
_CLASSES[[ord(c) for c in ".,;:?"], 3] = 1
_CLASSES[10, 4] = 1
_CLASSES[128:, 5] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero for a null or empty one."""
    out = np.zeros((len(texts), len(FEATURES)))
    for block in text_blocks(texts):
        n, sizes = block.last - block.first, np.diff(block.offsets)
        rows = np.repeat(np.arange(n), sizes)
        bytes_of = np.bincount(rows * 256 + block.data, minlength=n * 256).reshape(n, 256)
        codes = NON_SPACE[block.data]
        words = find_words(codes, block.offsets)
        n_words = np.diff(words.bounds)
        pairs = np.stack([np.repeat(np.arange(n, dtype=np.uint64), n_words), word_hashes(codes, words)], axis=1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (pairs[order][1:] != pairs[order][:-1]).any(axis=1)
        distinct = np.bincount(pairs[order][new, 0].astype(np.int64), minlength=n)
        letters = np.bincount(np.repeat(np.arange(n), n_words), words.ends - words.starts, n)
        share = bytes_of / np.maximum(sizes, 1)[:, None]
        entropy = -(share * np.log2(share, where=share > 0, out=np.zeros_like(share))).sum(axis=1)
        out[block.first:block.last] = np.column_stack([
            np.log2(sizes + 1), letters / np.maximum(n_words, 1),
            distinct / np.maximum(n_words, 1), share @ _CLASSES, entropy])
    return out


class Model(NamedTuple):
    """``edges`` of each feature's bins, scores by bin, and scores of pairs by both bins."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)])

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for table, b in zip(self.tables, bins.T):
            total += table[b]
        for table, (i, j) in zip(self.pair_tables, self.pairs):
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.bins(features))))


def _gains(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


def _stump(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gains(left_g, left_h) + _gains(g.sum() - left_g, h.sum() - left_h)
    return float(gains.max()), int(gains.argmax()) + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values by bin of a tree with three leaves."""
    _, first = _stump(g, h)
    sides = [(a, b) for a, b in ((0, first), (first, len(g))) if b - a > 1]
    gain = {(a, b): _stump(g[a:b], h[a:b])[0] - _gains(g[a:b].sum(), h[a:b].sum()) for a, b in sides}
    a, b = max(gain, key=gain.get)
    cuts = sorted({0, first, a + _stump(g[a:b], h[a:b])[1], len(g)})
    out = np.empty(len(g))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + SMOOTHING)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a cut along the first axis with a cut of the second on either side."""
    best: tuple[float, np.ndarray] = (-1.0, g)
    for cut in range(4, len(g), 4):
        gain, out = 0.0, np.empty_like(g)
        for side in (slice(0, cut), slice(cut, None)):
            sg, sh = g[side].sum(axis=0), h[side].sum(axis=0)
            more, at = _stump(sg, sh)
            gain += more
            out[side, :at] = sg[:at].sum() / (sh[:at].sum() + SMOOTHING)
            out[side, at:] = sg[at:].sum() / (sh[at:].sum() + SMOOTHING)
        best = max(best, (gain, out), key=lambda x: x[0])
    return best


def fit(features: np.ndarray, labels: np.ndarray) -> Model:
    """Fit the model; without both labels it scores every text by the share of label 1."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for x in features.T]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    empty = Model(edges, float(np.log(rate / (1 - rate))), np.zeros((len(edges), BINS)), [], np.zeros((0, BINS, BINS)))
    if len(set(labels.tolist())) < 2:
        return empty
    bins = empty.bins(features)
    total = np.full(len(labels), empty.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, b in zip(empty.tables, bins.T):
            g, h = slopes()
            step = RATE * _tree(np.bincount(b, g, BINS), np.bincount(b, h, BINS))
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        at = bins[:, i] * BINS + bins[:, j]
        return tuple(np.bincount(at, x, BINS * BINS).reshape(BINS, BINS) for x in slopes())

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -_pair_tree(*grid(*p))[0])
    pairs, pair_tables = ranked[:PAIRS], np.zeros((PAIRS, BINS, BINS))
    for _ in range(ROUNDS // 5):
        for table, (i, j) in zip(pair_tables, pairs):
            step = RATE * _pair_tree(*grid(i, j))[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return empty._replace(pairs=pairs, pair_tables=pair_tables)


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit on the texts of at most ``rows`` documents that ``labels`` gives a ``quality`` of 0 or 1.

    Null ids and labels are left out; a document labelled both ways counts as 0.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.float64()), *map(pa.array, values.T)],
                                             names=["label", *FEATURES])

    schema = ", ".join(f"{c} double" for c in ("label", *FEATURES))
    found = np.array(sorted(map(tuple, texts.mapInArrow(features, schema).collect()))).reshape(-1, 1 + len(FEATURES))
    return fit(found[:, 1:], found[:, 0])


def with_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``document`` (the columns of a row, as a struct) and ``score``, from 0 to 1.

    Null and empty texts get the score of a text without any characters.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column("document")
            yield pa.RecordBatch.from_arrays([document, pa.array(model.score(text_features(document.field("text"))))],
                                             schema=batch.schema)

    rows = documents.select(F.struct("*").alias("document"), F.lit(None).cast("double").alias("score"))
    return rows.mapInArrow(score, rows.schema)


def drop_low_quality(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``documents`` that score at least ``keep_from``; all columns stay."""
    return with_quality(documents, fit_on_labels(documents, labels)).where(F.col("score") >= keep_from).select("document.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document of ``folder``: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, by a checksum of the id, is held out of fitting.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_on_labels(documents, read_table(spark, folder, "labels").where(~held_out))
    return with_quality(documents, model).select("document.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
