"""Remove passages of 50 words and more that an earlier document already has.

Texts are never compared pair by pair.  Every window of 50 words is keyed by
the smallest hash among its ten-word grams; neighbouring windows mostly share
their key, and equal windows always do.  Windows in a row with one key form a
run, and only one row for each run of a document is shuffled.  Runs that recur
whole are settled by the smallest document that has them; where runs with one
key differ, their single windows are compared.  The recurring phrases found go
back to their documents, each of which compiles its own into an Aho-Corasick
automaton and streams its words through it to locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.common import stored, table

WINDOW = 50
GRAM = 10
_RUN_SCHEMA = "key long, run long, doc_id long, start long, n long"
# Word hashes that a task keeps between documents.
_KEPT_WORDS = 1_000_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers, so that all bits of a sum of products count."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(hashes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """The hash of every run of ``size`` word hashes, joined from runs of doubling length."""
    out, done, power, power_size = None, 0, hashes, 1
    while True:
        if size & power_size:
            if out is None:
                out = power
            else:
                n = len(hashes) - done - power_size + 1
                out = out[:n] * np.uint64(pow(factor, power_size, 1 << 64)) + power[done:done + n]
            done += power_size
        if done == size:
            return _mixed(out)
        power = power[:-power_size] * np.uint64(pow(factor, power_size, 1 << 64)) + power[power_size:]
        power_size *= 2


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - size + width], values[size - width:]) if width < size else values


def keyed_windows(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The key and the hash of every window of a document with at least ``size`` words."""
    gram = min(GRAM, size)
    return (_lowest(rolling(hashes, gram, 0x9E3779B97F4A7C15), size - gram + 1),
            rolling(hashes, size, 0xD1342543DE82EF95))


def runs_of(keys: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key, one for each different run: key, hash, start and number of windows.

    A run is cut where its first and last window would no longer touch, so the
    hashes of these two and their distance stand for all its words.
    """
    starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
    lengths = np.diff(np.r_[starts, len(keys)])
    if lengths.max() > size:
        starts = np.concatenate([np.arange(a, a + n, size) for a, n in zip(starts, lengths)])
        lengths = np.diff(np.r_[starts, len(keys)])
    hashes = _mixed(windows[starts] * np.uint64(3) + windows[starts + lengths - 1] * np.uint64(5) + lengths.astype(np.uint64))
    _, one = np.unique(hashes, return_index=True)
    return keys[starts[one]], hashes[one], starts[one], lengths[one]


def _hashed_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    known = _WordHashes()
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))

        def each(texts=texts):
            for row, text in enumerate(texts):
                words = words_of(text.as_py())
                yield row, np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

        yield batch, each()


def _columns(names: str, parts: list[tuple]) -> pa.RecordBatch:
    empty = np.empty(0, np.int64)
    columns = zip(*parts) if parts else [[empty]] * len(names.split())
    return pa.RecordBatch.from_pydict({
        name: np.concatenate(c).astype(np.uint64, copy=False).view(np.int64) for name, c in zip(names.split(), columns)})


def _runs(size: int):
    def run(batches):
        for batch, documents in _hashed_documents(batches):
            ids, parts = batch.column("doc_id").to_pylist(), []
            for row, hashes in documents:
                if len(hashes) >= size and ids[row] is not None:
                    key, value, start, n = runs_of(*keyed_windows(hashes, size), size)
                    parts.append((key, value, np.full(len(key), ids[row]), start, n))
            yield _columns("key run doc_id start n", parts)

    return run


def _windows(size: int):
    """The single windows of the runs listed in column ``runs``."""
    def run(batches):
        for batch, documents in _hashed_documents(batches):
            ids, runs, parts = batch.column("doc_id").to_pylist(), batch.column("runs").to_pylist(), []
            for row, hashes in documents:
                keys, windows = keyed_windows(hashes, size)
                at = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in runs[row]])
                _, one = np.unique(windows[at], return_index=True)
                at = at[one]
                parts.append((keys[at], windows[at], np.full(len(at), ids[row]), at, np.ones(len(at), np.int64)))
            yield _columns("key run doc_id start n", parts)

    return run


def covered(words: list[bytes], phrases: list[dict], size: int) -> np.ndarray:
    """Which words lie in any occurrence of the phrases; each is given by one place where it stands."""
    inside = np.zeros(len(words), bool)
    if phrases:
        number: dict[bytes, int] = {}
        text = tuple([number.setdefault(w, len(number)) for w in words])
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for p in phrases:
            automaton.add_word(text[p["start"]:p["start"] + p["n"] + size - 1], p["n"] + size - 1)
        automaton.make_automaton()
        for end, length in automaton.iter(text):
            inside[end + 1 - length:end + 1] = True
    return inside


def _first_and_others(rows: DataFrame) -> DataFrame:
    """Rows of documents that are not the first to have their ``key`` and ``run``."""
    first = rows.groupBy("key", "run").agg(F.min("doc_id").alias("first"))
    return rows.join(first, ["key", "run"]).where("first < doc_id")


def recurring_phrases(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``phrases``: places (``start``: word, ``n``: windows) of the different phrases
    of a document, all windows of which a document with a smaller id has too."""
    runs = stored(docs.select("doc_id", "text").mapInArrow(_runs(size), _RUN_SCHEMA), "runs")
    # Most keys occur in one document only; their runs need no further look.
    shared = (runs.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("key"))
    runs = stored(runs.join(shared, "key", "left_semi"), "shared-runs")
    # The first document of each run stands for all with the same one.
    firsts = (runs.groupBy("key", "run").agg(F.min(F.struct("doc_id", "start", "n")).alias("at"))
              .select("key", "run", "at.*"))
    unlike = (firsts.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("key"))
    open_runs = (firsts.join(unlike, "key", "left_semi").groupBy(F.col("doc_id").alias("of"))
                 .agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    windows = stored(docs.select("doc_id", "text").join(open_runs, F.col("doc_id") == F.col("of"))
                     .select("doc_id", "text", "runs").mapInArrow(_windows(size), _RUN_SCHEMA), "windows")
    return (_first_and_others(runs).unionByName(_first_and_others(windows))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("phrases")))


def remove_recurring_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``text`` (the kept words joined by one space) and its
    ``kept_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    A word goes if a window of ``size`` words around it also starts in a
    document with a smaller id.  Null and empty texts have no words; shorter
    texts stay.  Rows without an id stay whole and make no other row lose
    words; rows that repeat an id count as one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, phrases in zip(batch.column("text"), batch.column("phrases")):
                words = words_of(text.as_py())
                inside = covered(words, phrases.as_py() or [], size)
                kept = b" ".join([w for w, gone in zip(words, inside.tolist()) if not gone])
                made.append((len(words), int(inside.sum()), kept.decode("utf-8", "replace"), hashlib.sha256(kept).hexdigest()))
            n_words, n_removed, kept, digests = zip(*made) if made else [()] * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                "text": pa.array(kept, pa.string()), "kept_sha256": pa.array(digests, pa.string())})

    phrases = recurring_phrases(docs, size).withColumnRenamed("doc_id", "of")
    return (docs.select(F.col("doc_id").cast("long"), "text").join(phrases, F.col("doc_id") == F.col("of"), "left")
            .select("doc_id", "text", "phrases")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many were removed as repeated, and a digest of the rest."""
    return remove_recurring_passages(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
