"""Token ids of documents as files of length-delimited binary records, with an index for shuffled reads.

A file is a sequence of frames: the length of the data as an unsigned 64-bit
integer, a masked checksum of that length, the data, and a masked checksum of
the data.  All integers are little-endian; checksums are CRC-32C, masked in the
way that is usual for such record files, so their common readers take these.
The data of a frame are the ids of one document, two bytes each if the
vocabulary allows it and four otherwise.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from campuslens.llm.common import stored, table
from campuslens.plans.shaping import scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Text that goes into one file, in bytes.  The word cache of a task works better in long files.
FILE_TEXT = 128 << 20
KNOWN_WORDS = 1_500_000
# A space that doesn't just part two words.
ODD_SPACE = re.compile(r" (?:\s|\Z)")
# How byte-level vocabularies write a space.
SPACE = "\u0120"
HEADER, FOOTER = 12, 4

BLOCK = 512
POLYNOMIAL, ALL_ONES, MASK_DELTA = 0x82F63B78, 0xFFFFFFFF, 0xA282EAD8


def _byte_table() -> np.ndarray:
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, state >> 1 ^ POLYNOMIAL, state >> 1).astype(np.uint32)
    return state


class Crc32c:
    """CRC-32C of many pieces of data at a time.

    Pieces are filled up in front to whole blocks.  All blocks are worked
    through side by side, and then the blocks of each piece are joined.
    """

    def __init__(self) -> None:
        after = [_byte_table()]  # the states after a byte and 0, 1, 2 or 3 zero bytes
        for _ in range(3):
            after.append(after[0][after[-1] & 255] ^ after[-1] >> 8)
        half = np.arange(65536)
        self.low = after[3][half & 255] ^ after[2][half >> 8]
        self.high = after[1][half & 255] ^ after[0][half >> 8]
        nothing = np.zeros((BLOCK // 4, 1), np.uint32)
        self.low_on, self.high_on = (self._run(nothing, (half << k).astype(np.uint32)) for k in (0, 16))
        # The state from which n zero bytes lead to the usual starting state.
        first = {int(v) >> 24: (i, int(v)) for i, v in enumerate(after[0])}
        self.before = [ALL_ONES]
        for _ in range(BLOCK):
            i, v = first[self.before[-1] >> 24]
            self.before.append(((self.before[-1] ^ v) << 8 | i) & ALL_ONES)

    def _run(self, words: np.ndarray, state: np.ndarray) -> np.ndarray:
        for row in words:
            state = state ^ row
            state = self.low[state & 65535] ^ self.high[state >> 16]
        return state

    def masked(self, pieces: list[bytes]) -> np.ndarray:
        sizes = np.array([len(p) for p in pieces], np.int64)
        blocks = np.maximum(-(-sizes // BLOCK), 1)
        fill = blocks * BLOCK - sizes
        data = b"".join(x for p, n in zip(pieces, fill.tolist()) for x in (bytes(n), p))
        words = np.frombuffer(data, "<u4").reshape(-1, BLOCK // 4)
        own = self._run(np.ascontiguousarray(words.T), np.zeros(len(words), np.uint32))
        state, ends = np.array(self.before, np.uint32)[fill], np.cumsum(blocks)
        longest_first = np.argsort(-blocks, kind="stable")
        counts = -blocks[longest_first]
        for k in range(int(blocks.max(initial=0))):
            rows = longest_first[:np.searchsorted(counts, -k)]
            at = state[rows]
            state[rows] = self.low_on[at & 65535] ^ self.high_on[at >> 16] ^ own[(ends - blocks)[rows] + k]
        state = ~state
        return (state >> 15 | state << 17) + np.uint32(MASK_DELTA)


def frames(pieces: list[bytes]) -> bytes:
    """The frames of some data, one after the other."""
    lengths = [len(p).to_bytes(8, "little") for p in pieces]
    checks = Crc32c().masked(lengths + pieces).astype("<u4").tobytes()
    of_data = 4 * len(pieces)
    return b"".join(x for k, (n, p) in enumerate(zip(lengths, pieces))
                    for x in (n, checks[4 * k:4 * k + 4], p, checks[of_data + 4 * k:of_data + 4 * k + 4]))


def unframed(framed: list[bytes]) -> list[bytes]:
    """The data of whole frames.  Raises ValueError if a length or checksum doesn't fit."""
    lengths, pieces = [f[:8] for f in framed], [f[HEADER:-FOOTER] for f in framed]
    stated = b"".join([f[8:HEADER] for f in framed] + [f[-FOOTER:] for f in framed])
    if (any(int.from_bytes(n, "little") != len(p) for n, p in zip(lengths, pieces))
            or Crc32c().masked(lengths + pieces).astype("<u4").tobytes() != stated):
        raise ValueError("damaged record")
    return pieces


class Encoder:
    """Texts to the bytes of their ids.

    A byte-level vocabulary with its usual pattern never joins a word to the
    space before the next one, so each word needs encoding only once.
    """

    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 65536 else "<u4"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words that follow a space, all in one text, and part the ids where a token opens with a space."""
        if not words:
            return
        joined = "".join(f" {word}" for word in words)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.kind)
        cuts, data = [*(np.flatnonzero(self.opens_word[ids]) * ids.itemsize).tolist(), ids.nbytes], ids.tobytes()
        self.words.update((word, data[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def __call__(self, text: str) -> bytes:
        if not self.by_word or ODD_SPACE.search(text) or any(s in text for s in self.special):
            return self.ids(text)
        first, *rest = text.split(" ")
        known = self.words
        self.learn(list(set(rest).difference(known)))
        whole = self.ids(first) + b"".join([known[word] for word in rest])
        if len(known) > KNOWN_WORDS:
            known.clear()
        return whole


def _files(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, file_text: int = FILE_TEXT) -> DataFrame:
    """Write the ids of every text of ``docs`` to record files in ``folder``, in the order of ``doc_id``, and return their index.

    ``folder`` is new and seen by all executors; ``tokenizer`` is the content of
    a tokenizer's JSON file.  ``end_id`` follows each document.  Index, also
    stored as Parquet: ``doc_id``, ``file``, ``offset`` and ``size`` of the
    frame, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``id_bytes`` (size of an id).

    Null texts count as empty, and give the end id alone.  Documents without an
    id come first, and those that share one follow each other in an order that
    depends on their texts only.  No documents give an empty index.  The index
    names only files that were written to their end: a task that is repeated
    after a failure writes a new file.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    destination = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = Encoder(sent.value), TaskContext.get().partitionId()
        width, offset, before = np.dtype(encode.kind).itemsize, 0, 0
        end = np.array([end_id], encode.kind).tobytes()
        system, path = _files(destination)
        system.create_dir(path)
        name, out = f"{part:06d}-{uuid.uuid4().hex}.records", None
        for batch in batches:
            if not len(batch):
                continue
            out = out or system.open_output_stream(f"{path}/{name}")
            pieces = [encode(text) + end for text in batch.column("text").to_pylist()]
            out.write(frames(pieces))
            tokens = np.array([len(p) for p in pieces], np.int64) // width
            sizes = tokens * width + HEADER + FOOTER
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array(np.full(len(batch), part)), "file": pa.array([name] * len(batch)),
                "offset": offset + np.cumsum(sizes) - sizes, "size": sizes, "start": before + np.cumsum(tokens) - tokens,
                "n_tokens": tokens, "id_bytes": pa.array(np.full(len(batch), width, np.int32))})
            offset, before = offset + int(sizes.sum()), before + int(tokens.sum())
        if out:
            out.close()

    order = ["doc_id", F.xxhash64("text")]
    written = stored(texts.repartitionByRange(max(1, -(-total // file_text)), *order).sortWithinPartitions(*order).mapInArrow(
        write, "doc_id long, part long, file string, offset long, size long, start long, n_tokens long, id_bytes int"), "records")
    # One row for each file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = written.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    index = written.join(F.broadcast(before), "part").select(
        "doc_id", F.concat(F.lit(f"{destination}/"), "file").alias("file"), "offset", "size",
        (F.col("start") + F.col("before")).alias("start"), "n_tokens", "id_bytes")
    return stored(index, "record-index")


def read_records(index: DataFrame, name: str, kind: str, make: Callable[[np.ndarray], object]) -> DataFrame:
    """``index`` with a column ``name`` of Arrow type ``kind``: ``make`` of each record's ids, read from its file.

    Reads just the records that ``index`` lists, in any order, so a shuffled or
    filtered index reads shuffled or chosen documents.  Damaged records fail.
    """
    columns = ["file", "offset", "size", "id_bytes"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, source = None, None
        for batch in batches:
            framed = []
            for file, offset, size, _ in zip(*(batch.column(c).to_pylist() for c in columns)):
                if file != at:
                    system, path = _files(file)
                    at, source = file, system.open_input_file(path)
                framed.append(source.read_at(size, offset))
            ids = [np.frombuffer(p, f"<u{w}") for p, w in zip(unframed(framed), batch.column("id_bytes").to_pylist())]
            made = pa.array([make(i) for i in ids], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, name])

    spark_kind = {"int64": "long", "binary": "binary"}[kind]
    return index.mapInArrow(read, f"{', '.join(f'{c} {k}' for c, k in index.dtypes)}, {name} {spark_kind}")


def ids_crc32(ids: np.ndarray) -> int:
    """Plain CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_record_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents of a folder as token records and describe each one as read back.

    The tokenizer is taken from ``tokenizer_dir``, or else from the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    index = write_records(table(spark, folder, "documents"), scratch_dir(spark, "token-records"), tokenizer)
    return read_records(index, "ids_crc32", "int64", ids_crc32).select("doc_id", "start", "n_tokens", "ids_crc32")
