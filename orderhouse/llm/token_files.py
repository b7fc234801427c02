"""Tokenized corpora as bit-packed id files.

A file set is a Parquet folder whose rows are blocks of whole documents.  A
block stores its ids with as many bits as the vocabulary needs, lowest bit
first, next to the length of each document, so that NumPy unpacks it in one
step and a reader finds any document or position without decoding others:

``part, first_id`` - the written partition and the ids before the block in it,
``doc_ids, lengths`` - the documents and their numbers of ids,
``bits, packed`` - the width of an id and the packed ids.

Documents stand in ascending order of ``doc_id``, across parts as well.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderhouse.sources.store import checkpoint_root
from orderhouse.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
CACHED_WORDS = 600_000

BLOCKS = "part int, first_id long, doc_ids array<long>, lengths array<long>, bits int, packed binary"
DOCUMENT_IDS = "doc_id long, start long, n_tokens long, ids_crc32 long"

TEXTS_AT_ONCE = 64

# ASCII punctuation but the apostrophe, which vocabularies may tie to letters.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Letters before this one have no combining forms and one lower case each.
_AFTER_LATIN = "\u0370"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after the other."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(wide, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """Ids number ``first`` to ``last``, exclusive, of a packed block."""
    a = first * bits
    data = np.frombuffer(packed, np.uint8)[a // 8:-(-last * bits // 8)]
    wide = np.unpackbits(data, bitorder="little")[a % 8:a % 8 + (last - first) * bits].reshape(-1, bits)
    filled = np.zeros((last - first, 32), np.uint8)
    filled[:, :bits] = wide
    return np.packbits(filled, axis=1, bitorder="little").view("<u4").ravel()


class _WordIds(dict):
    """The ids of words as bytes, found when a word is first asked for.

    Lower-cased Latin letters are one piece for the model, so they skip the
    tokenizer's pattern and normalizer.  Capitals and closing marks are looked up
    by their parts; any other word passes through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.added = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = {i: split(chr(i))[0][0] for i in range(ord(_AFTER_LATIN)) if chr(i).isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(_MARKS)
        lower = stem.lower()
        if not lower.isalpha() or max(stem) >= _AFTER_LATIN or any(x in text for x in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif lower == text:
            ids = [x.id for x in self.model.tokenize(text.translate(self.symbols))]
        else:
            marks = text[len(stem):]
            self[word] = found = self[lower.encode()] + (self[marks.encode()] if marks else b"")
            return found
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


class Encoder:
    """Encodes texts word by word and remembers the ids of words.

    This is right for vocabularies that drop white space and keep letters apart
    from punctuation (``words_apart``); others are encoded text by text.
    """

    def __init__(self, vocabulary: str, words_apart: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = _WordIds(self.tokenizer) if words_apart else None

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if self.known is None:
            return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, text.encode().split())), "<u4") for text in texts]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, words_apart: bool) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later ones know the words of earlier ones."""
    return Encoder(vocabulary, words_apart)


def _block(part: int, first_id: int, doc_ids: list, ids: list[np.ndarray], bits: int) -> dict:
    return {"part": part, "first_id": first_id, "doc_ids": doc_ids, "lengths": [len(x) for x in ids], "bits": bits,
            "packed": pack(np.concatenate(ids), bits)}


def write_token_files(documents: DataFrame, path: str, vocabulary_file: str, words_apart: bool = False,
                      end_id: int = END_ID) -> None:
    """Encode every ``documents.text`` and write the ids to a new folder ``path``.

    ``end_id`` follows each document; document bounds come from the stored
    lengths, so the id may also occur in texts.  A null or empty text is just
    ``end_id``.  Documents with the same ``doc_id`` are all written, ordered by
    text; those without one come first.  No documents give an empty file set.
    """
    spark = documents.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value, words_apart)
        bits = max(1, max(end_id, encoder.tokenizer.get_vocab_size() - 1).bit_length())
        end, part, first = np.array([end_id], "<u4"), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                encoded = encoder([text or "" for text in rows.column("text").to_pylist()])
                for doc_id, found in zip(rows.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate([found, end]))
                    size += len(ids[-1])
                    if size >= BLOCK_IDS:
                        yield pa.RecordBatch.from_pylist([_block(part, first, doc_ids, ids, bits)], schema)
                        first, doc_ids, ids, size = first + size, [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_block(part, first, doc_ids, ids, bits)], schema)

    schema = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("bits", pa.int32()), ("packed", pa.binary())])
    # A stated number of partitions is not merged to fill tasks with bytes: encoding is slow for its size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a file set with ``start``, the number of ids in all blocks before."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("part", F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("n")).groupBy("part").sum("n")
    before, total = [], 0
    for part, n in sorted(sizes.collect()):  # one row for each written partition
        before.append((part, total))
        total += n
    starts = F.broadcast(spark.createDataFrame(before, "part int, before long"))
    return blocks.join(starts, "part").withColumn("start", F.col("before") + F.col("first_id")).drop("before")


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop``, exclusive, of the whole corpus."""
    inside = read_blocks(spark, path).where(
        (F.col("start") < stop) & (F.col("start") + F.expr("aggregate(lengths, 0L, (a, n) -> a + n)") > start))
    found = [np.empty(0, "<u4")]
    for b in inside.orderBy("start").toLocalIterator():
        found.append(unpack(b.packed, b.bits, max(0, start - b.start), min(sum(b.lengths), stop - b.start)))
    return np.concatenate(found)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ends = np.cumsum(b["lengths"])
            ids = unpack(b["packed"], b["bits"], 0, int(ends[-1]))
            crcs = [zlib.crc32(x.tobytes()) for x in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(b["doc_ids"], pa.int64()), pa.array(ends - b["lengths"] + b["start"]),
                 pa.array(b["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_ids(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in a file set, with a checksum of them as read back."""
    return read_blocks(spark, path).select("doc_ids", "lengths", "bits", "packed", "start").mapInArrow(_digests, DOCUMENT_IDS)


def tokenize(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Write ``documents`` as a new file set in the shared folder and list its documents.

    ``vocabulary_file`` defaults to ``VOCABULARY`` in the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(documents, path, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), True)
    return document_ids(spark, path)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token positions, counts and checksums of the documents of ``folder``, read from new token files."""
    return tokenize(read_table(spark, folder, "documents"))
