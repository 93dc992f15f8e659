"""Token records: frames against known values, and an exact round trip."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campuslens.llm import records


@pytest.fixture(scope="module")
def description():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], records.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def plain_crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def test_checksums():
    assert plain_crc32c(b"123456789") == 0xE3069283
    rng = np.random.default_rng(1)
    pieces = [b"123456789", b"", b"\0", b"ab", *[rng.bytes(n) for n in (3, 4, 511, 512, 513, 1024, 5000)]]
    plain = [plain_crc32c(p) for p in pieces]
    masked = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in plain]
    assert records.Crc32c().masked(pieces).tolist() == masked


def test_frames():
    framed = records.frames([b"ab", b""])
    assert framed[:8] == (2).to_bytes(8, "little") and framed[12:14] == b"ab" and len(framed) == 34
    assert records.unframed([framed[:18], framed[18:]]) == [b"ab", b""]
    for k in (0, 9, 12, 15):
        damaged = bytearray(framed[:18])
        damaged[k] ^= 1
        with pytest.raises(ValueError):
            records.unframed([bytes(damaged)])


TEXTS = [None, "", " ", "word", "two words", " lead", "trail ", "a  b", "a \n b\n\nc", "it's we'll 12,5 x_y", "Ünï çödé ñ 漢字 🙂 é",
         "a  b", "a  b", "a \x1cb", "x <|endoftext|> y", "x  <|endoftext|>y", "tab\t tab", "long " * 30_000, "z" * 5_000]


def test_words_are_encoded_as_in_the_whole_text(description):
    encode, tokenizer = records.Encoder(description), Tokenizer.from_str(description)
    for text in TEXTS[1:]:
        assert np.frombuffer(encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


@pytest.mark.parametrize("file_text", [records.FILE_TEXT, 50_000])
def test_round_trip(spark, description, file_text):
    tokenizer = Tokenizer.from_str(description)
    rows = [*[(k * 3, t, 7) for k, t in enumerate(TEXTS)], (3, "again", 7), (3, "again", 7), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    index = records.write_records(docs, tempfile.mkdtemp(prefix="run-") + "/records", description, file_text=file_text)
    back = records.read_records(index, "ids", "binary", lambda ids: ids.astype("<u4").tobytes())
    got = [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in back.orderBy("start").collect()]
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in rows]
    assert sorted((i or -1, ids) for i, _, ids in got) == sorted((i or -1, ids) for i, ids in want)
    assert [i for i, *_ in got] == sorted((i for i, *_ in rows), key=lambda i: -1 if i is None else i)
    assert all(n == len(ids) for _, n, ids in got)
    assert [r.start for r in index.orderBy("start").collect()] == np.cumsum([0, *[n for _, n, _ in got]])[:-1].tolist()
    assert (index.select("file").distinct().count() > 1) == (file_text == 50_000)
    chosen = back.where("n_tokens = 1").orderBy(F.desc("doc_id"))
    assert {r.doc_id for r in chosen.collect()} == {0, 3}


def test_no_documents(spark, description):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert records.write_records(docs, tempfile.mkdtemp(prefix="run-") + "/records", description).count() == 0


def test_report(spark, description):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(2, "b b"), (1, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    ids = Tokenizer.from_str(description).encode("b b", add_special_tokens=False).ids + [0]
    got = [tuple(r) for r in records.token_record_report(spark, folder).orderBy("doc_id").collect()]
    assert got == [(1, 0, 1, zlib.crc32(bytes(4))), (2, 1, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))]
