"""Token files give back exactly what the tokenizer produced."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderhouse.llm.token_files import (END_ID, VOCABULARY, document_ids, pack, read_ids, token_file_report, unpack,
                                        write_token_files)
from tests.llm.tables import write_tables

DOCS = [(5, "Don't stop: \"it's\" — o'clock, naïve café!! ẖ H̱ ΑΣ."), (3, None), (4, ""), (-2, "first 12 €5"),
        (9, "word, Word\tword\nWORD " * 40000), (7, "same"), (7, "same"), (7, "other"), (None, "no id here \x1c!\x1c!"),
        (8, "<|endoftext|> # # a.b'c (d)'s ,x,'s é, ")]


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_report_equals_tokenizer(spark, tmp_path):
    write_tables(spark, tmp_path, documents=("doc_id long, text string, start string", [(*d, "x") for d in DOCS]))
    got = [tuple(r) for r in token_file_report(spark, str(tmp_path)).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected(DOCS)


def test_real_documents_equal_tokenizer(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = [tuple(r) for r in token_file_report(spark, sf001).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected(rows)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    packed = pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for a, b in ((0, 1001), (0, 0), (3, 4), (517, 1001)):
        assert (unpack(packed, bits, a, b) == ids[a:b]).all()


def test_random_access_and_empty_table(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.createDataFrame([(i, f"a b c {i}") for i in range(300)], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/t", vocabulary)
    whole = read_ids(spark, f"{tmp_path}/t", 0, 10**9)
    assert (whole == END_ID).sum() == 300 and (read_ids(spark, f"{tmp_path}/t", 700, 1203) == whole[700:1203]).all()
    write_token_files(docs.limit(0), f"{tmp_path}/none", vocabulary)
    assert document_ids(spark, f"{tmp_path}/none").count() == 0
