"""Removal of benchmark passages from training documents.

A document is contaminated where it repeats ``window`` consecutive words of a
test item.  The windows' fingerprints are broadcast as a hash set, every
document's word windows are looked up in it, and each hit is confirmed on the
words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.texts import ALPHANUMERIC, RunHashes, find_words, text_blocks, word_hashes
from orderhouse.sources.store import checkpoint_root
from orderhouse.sources.tables import read_table

WINDOW_WORDS = 10
# Text of test items that one broadcast holds; more items are scanned for in further passes.
BROADCAST_BYTES = 4 << 20

_FILTER_BITS = 20


class WindowSet:
    """The word windows of some test items."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        found: dict[int, list[np.ndarray]] = defaultdict(list)
        texts = pa.array([text for _, text in items], pa.string())
        for block in text_blocks(texts):
            codes = ALPHANUMERIC[block.data]
            words = find_words(codes, block.offsets)
            hashes = word_hashes(codes, words)
            for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:]), block.first):
                if length := int(min(window, b - a)):
                    found[length].append(RunHashes(hashes[a:b]).windows(length))
                    for i in range(a, b - length + 1):
                        phrase = codes[words.starts[i]:words.ends[i + length - 1]].tobytes()
                        self.owners[_spaced(phrase)].add(items[row][0])
        self.hashes = {length: np.unique(np.concatenate(x)) for length, x in found.items()}
        self.filters = {length: np.zeros(1 << _FILTER_BITS, bool) for length in found}
        for length, x in self.hashes.items():
            self.filters[length][x >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per window length, the words at which a known fingerprint starts."""
        runs = RunHashes(hashes)
        for length, known in self.hashes.items():
            if len(hashes) >= length:
                seen = runs.windows(length)
                at = np.flatnonzero(self.filters[length][seen >> np.uint64(64 - _FILTER_BITS)])
                place = np.minimum(np.searchsorted(known, seen[at]), len(known) - 1)
                yield length, at[known[place] == seen[at]]


def _spaced(phrase: bytes) -> bytes:
    """The phrase's words with one space between them."""
    return b" ".join(phrase.replace(b"\0", b" ").split())


def _passages(texts: pa.Array, known: WindowSet) -> Iterator[tuple[int, list[tuple[int, int]], int, set[str]]]:
    """Per text: its words, the byte spans of repeated words, their number, and the items they repeat."""
    for block in text_blocks(texts):
        codes = ALPHANUMERIC[block.data]
        words = find_words(codes, block.offsets)
        change = np.zeros(len(words.starts) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for length, starts in known.candidates(word_hashes(codes, words)):
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            whole = starts + length <= words.bounds[rows + 1]
            for i, row in zip(starts[whole].tolist(), rows[whole].tolist()):
                owners = known.owners.get(_spaced(codes[words.starts[i]:words.ends[i + length - 1]].tobytes()))
                if owners:
                    items[row] |= owners
                    change[i] += 1
                    change[i + length] -= 1
        hit = np.cumsum(change[:-1]) > 0
        for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if row not in items:
                yield int(b - a), [], 0, set()
                continue
            edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)).reshape(-1, 2) + a
            spans = np.stack([words.starts[edges[:, 0]], words.ends[edges[:, 1] - 1]], axis=1) - block.offsets[row]
            yield int(b - a), spans.tolist(), int(hit[a:b].sum()), items[row]


def _item_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items, a bounded number of bytes at a time."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").dropna()
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Find every word of ``documents.text`` that lies in a window of a test item.

    Returns one row per document row: ``document`` (its columns, as a struct),
    ``n_words``, ``n_hit``, ``spans`` (byte ranges of the repeated runs in the
    UTF-8 text) and ``items`` (ids of the repeated items, distinct and sorted).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  An item shorter than ``window`` is one window of all its
    words.  Null and empty texts have no words, items without words match
    nothing, items that share an id count once, and repeated documents each get
    their row.  A benchmark larger than ``broadcast_bytes`` is scanned for in
    several passes, with a checkpoint between them.
    """
    spark = documents.sparkSession
    found = documents.select(
        F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<struct<first:int,last:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for n, block in enumerate(_item_blocks(benchmark, broadcast_bytes)):
        if n:
            checkpoint_root(spark)
            found = found.checkpoint()
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(WindowSet(block, window))), found.schema)
    return found


def _scan(known):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column("document")
            n_words, n_hit, spans, items = [], [], [], []
            new = _passages(document.field("text"), known.value)
            earlier = zip(batch.column("n_hit").to_pylist(), batch.column("spans").to_pylist(),
                          batch.column("items").to_pylist())
            texts = document.field("text")
            for row, ((words, ranges, hits, names), (n, old, owners)) in enumerate(zip(new, earlier)):
                if old and ranges:
                    ranges, hits = _union(texts[row].as_py(), ranges + [[x["first"], x["last"]] for x in old])
                elif old:
                    ranges, hits = [[x["first"], x["last"]] for x in old], n
                n_words.append(words)
                n_hit.append(hits)
                spans.append([{"first": a, "last": b} for a, b in ranges])
                items.append(sorted(names.union(owners)))
            kinds = [batch.schema.field(c).type for c in ("n_words", "n_hit", "spans", "items")]
            yield pa.RecordBatch.from_arrays(
                [document, *(pa.array(x, k) for x, k in zip((n_words, n_hit, spans, items), kinds))], schema=batch.schema)
    return scan


def _union(text: str, ranges: list[list[int]]) -> tuple[list[list[int]], int]:
    """Join byte ranges that overlap or have no word between them, and count their words."""
    block = next(text_blocks(pa.array([text])))
    words = find_words(ALPHANUMERIC[block.data], block.offsets)
    hit = np.zeros(len(words.starts), bool)
    for a, b in ranges:
        hit |= (words.starts >= a) & (words.ends <= b)
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    return np.stack([words.starts[edges[:, 0]], words.ends[edges[:, 1] - 1]], axis=1).tolist(), int(hit.sum())


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that repeat a test item; all columns stay."""
    return find_passages(documents, benchmark, window).where("n_hit = 0").select("document.*")


def cut_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with the repeated passages cut out of ``text``; all columns and rows stay."""
    kept = F.expr("""
        array_join(transform(sequence(0, size(spans)), i -> decode(substring(
            encode(document.text, 'UTF-8'),
            if(i = 0, 0, spans[i - 1].last) + 1,
            if(i = size(spans), octet_length(document.text), spans[i].first) - if(i = 0, 0, spans[i - 1].last)
        ), 'UTF-8')), '')""")
    found = find_passages(documents, benchmark, window)
    text = F.when(F.size("spans") > 0, kept).otherwise(F.col("document.text"))
    return found.select(F.col("document").withField("text", text).alias("document")).select("document.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of ``folder`` repeat test items, and how many of their words do.

    One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256``
    (of the sorted item ids, comma-joined) and ``contaminated``.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
