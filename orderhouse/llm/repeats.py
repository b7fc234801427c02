"""Removal of long byte strings that occur more than once in a corpus.

Two places belong to one bucket if the same bytes start there.  Buckets of
short strings come first; an identifier of a string twice as long is made of
those of its halves, so every refinement reuses the last one.

Sorting all places would cost many times the corpus.  A string of ``LENGTH``
bytes is therefore filed under the smallest half-length identifier inside it,
its anchor, which all its occurrences share.  Neighbouring strings mostly have
the same anchor and form a run.  A run whose anchor is unique holds no repeat;
one that occurs elsewhere as a whole holds only repeats.  The others are refined
in the same way: into blocks of a few strings, filed under the bytes that these
have in common, and only at the edges of repeats into single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.prefilter import may_match, split_matches
from orderhouse.llm.stored import stored
from orderhouse.llm.texts import RunHashes, byte_hashes, mix, text_blocks
from orderhouse.sources.tables import read_table

LENGTH = 400
HALVINGS = 4
# Strings in a piece of a run, from one refinement to the next.
PIECES = (16, 1)
# Bytes of text whose identifiers fit into a processor's cache.
CACHED_BYTES = 1 << 17

# Bits of a place in its block, under the bits of an identifier: equal identifiers go to the first place.
_PLACE_BITS = 31

_KEY = ["row_a", "row_b"]

# Strings that start ``low`` to ``high`` bytes before ``place``; identifiers of what they share and of all their bytes.
_RANGES = "row_a long, row_b int, place int, low int, high int, common long, whole long"


def _half_identifiers(hashes: RunHashes, length: int) -> np.ndarray:
    """Bucket identifiers of all strings of half the length."""
    size = length >> HALVINGS
    ids = hashes.windows(size)
    while size < length // 2:
        ids = mix(ids[:-size] * np.uint64(0x9E3779B97F4A7C15) + ids[size:])
        size *= 2
    return ids


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:])


def _runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), CACHED_BYTES):
                if len(block.data) < length:
                    continue
                hashes = byte_hashes(block.data)
                half = _half_identifiers(hashes, length)
                places = np.arange(len(half), dtype=np.uint64)
                keyed = (half >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places
                anchors = (_sliding_least(keyed, length - length // 2 + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
                rows = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[:len(anchors)]
                inside = np.arange(len(anchors)) + length <= block.offsets[rows + 1]
                starts = np.flatnonzero(inside & np.concatenate(
                    [[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]))
                change = np.flatnonzero(np.concatenate(
                    [(anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | ~inside[1:], [True]]) & inside)
                row, place = rows[starts], anchors[starts]
                at = pa.array(row + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_a").take(at), batch.column("row_b").take(at),
                     *(pa.array(x.astype(np.int32)) for x in (place - block.offsets[row], place - change, place - starts)),
                     pa.array(half[place].view(np.int64)), pa.array(hashes(starts, change + length).view(np.int64))],
                    names=[*_KEY, "place", "low", "high", "common", "whole"])
    return runs


def _pieces(length: int, size: int):
    """Cut the listed ranges into pieces of ``size`` strings, at the same distances from ``place`` everywhere."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges")
            owners = np.repeat(np.arange(batch.num_rows), ranges.value_lengths().to_numpy())
            flat = ranges.flatten()
            place, low, high = (flat.field(c).to_numpy().astype(np.int64) for c in ("place", "low", "high"))
            for block in text_blocks(batch.column("text"), CACHED_BYTES):
                hashes = byte_hashes(block.data)
                own = np.arange(*np.searchsorted(owners, [block.first, block.last]))
                n = high[own] // size - low[own] // size + 1
                own, within = np.repeat(own, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                nearest = (low[own] // size + within) * size
                a, b = np.maximum(low[own], nearest), np.minimum(high[own], nearest + size - 1)
                at = block.offsets[owners[own] - block.first] + place[own]
                row = pa.array(owners[own])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_a").take(row), batch.column("row_b").take(row),
                     *(pa.array(x.astype(np.int32)) for x in (place[own], a, b)),
                     pa.array(hashes(at - nearest, at - nearest - size + 1 + length).view(np.int64)),
                     pa.array(hashes(at - b, at - a + length).view(np.int64)), flat.field("known").take(pa.array(own))],
                    names=[*_KEY, "place", "low", "high", "common", "whole", "known"])
    return pieces


def _compared(ranges: DataFrame) -> DataFrame:
    """Ranges that share bytes with others: ``repeated`` as a whole, or ``open`` and to be refined.

    Of ranges that are equal as a whole, those of one row stay open, as partners for the others.
    Their pieces are ``known`` to repeat and do not count as found again.
    """
    shared = stored(ranges.groupBy("common").count().where("count > 1").select("common"))
    ranges = may_match(ranges, shared, "common")
    classes = stored(ranges.groupBy("common", "whole").agg(F.count("*").alias("n"), F.min("row_a").alias("sample")))
    kinds = classes.groupBy("common").agg(F.sum("n").alias("rows"), F.count("*").alias("kinds")).where("rows > 1")
    return stored(ranges.join(classes.join(kinds, "common"), ["common", "whole"]).select(
        *_KEY, "place", "low", "high", (F.col("known") | (F.col("n") > 1)).alias("known"), (~F.col("known") & (F.col("n") > 1)).alias("repeated"),
        ((F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("row_a") == F.col("sample")))).alias("open")))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_bytes": [], "spans": [], "kept_sha256": []}
            for text, ranges in zip(batch.column("document").field("text").to_pylist(), batch.column("ranges").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for r in ranges or ():
                    change[r["first"]] += 1
                    change[r["last"] + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                out["n_bytes"].append(len(data))
                out["spans"].append([{"first": a, "last": b} for a, b in edges.tolist()])
                out["kept_sha256"].append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *(pa.array(v, batch.schema.field(c).type) for c, v in out.items()),
                 batch.column("ranges")], schema=batch.schema)
    return cut


def find_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Find all bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Returns one row per document row: ``document`` (its columns, as a struct),
    ``n_bytes``, ``spans`` (the repeated byte ranges of the UTF-8 text, merged)
    and ``kept_sha256`` of the bytes outside them.

    Strings lie inside one text; they may overlap, and the other start may be in
    the same text.  Repeated rows repeat each other.  A null text is empty, and
    texts shorter than ``length`` hold no repeats.  ``length`` is a multiple of 16.
    """
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_a"),
                             F.hash("doc_id", "text").alias("row_b"))
    texts = keyed.select(*_KEY, F.col("document.text").alias("text")).where(F.octet_length("text") >= length)
    compared = [_compared(stored(texts.mapInArrow(_runs(length), _RANGES)).withColumn("known", F.lit(False)))]
    for size in PIECES:
        unclear = compared[-1].where("open")
        listed = unclear.groupBy(*_KEY).agg(F.collect_set(F.struct("place", "low", "high", "known")).alias("ranges"))
        pieces = may_match(texts, unclear, "row_a").join(listed, _KEY).mapInArrow(
            _pieces(length, size), f"{_RANGES}, known boolean")
        compared.append(_compared(stored(pieces)))

    repeated = reduce(DataFrame.union, compared).where("repeated")
    ranges = repeated.groupBy(*_KEY).agg(F.collect_list(F.struct(
        (F.col("place") - F.col("high")).alias("first"), (F.col("place") - F.col("low")).alias("last"))).alias("ranges"))
    some, clean = split_matches(keyed, repeated, "row_a")
    rows = some.join(ranges, _KEY, "left").unionByName(clean, allowMissingColumns=True).select(
        "document", F.lit(0).cast("long").alias("n_bytes"), F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
        F.lit("").alias("kept_sha256"), "ranges")
    return rows.mapInArrow(_cut(length), rows.schema).drop("ranges")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated bytes of each document of ``folder``: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    found = find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
